"""Cohort reports on small made-up tables with missing years, NULL groups and planted errors."""

from itertools import product

from edulake.plans import cohorts as C

FLOW = (
    "arquivo string, CO_CURSO long, NU_ANO_INGRESSO int, NU_ANO_REFERENCIA int, CO_REGIAO int, CO_CINE_AREA_GERAL int, TP_MODALIDADE_ENSINO int, "
    "QT_INGRESSANTE long, QT_PERMANENCIA long, QT_CONCLUINTE long, QT_DESISTENCIA long, QT_FALECIDO long, TAP double, TCA double, TDA double, TCAN double, TADA double"
)


def year(course, entry, ref, place=(1, 2, 1), counts=(10, 8, 0, 2, 0), rates=(None,) * 5, book="a"):
    return (book, course, entry, ref, *place, *counts, *rates)


def test_cube_equals_separate_sums(spark):
    rows = [
        year(1, 2014, 2014), year(1, 2014, 2015, (3, None, 1), (10, 5, 3, None, 0)), year(2, 2014, 2014, (None, 2, 2), (None, 1, 1, 1, 1)),
        year(3, 2015, 2015, (1, 2, 1), (0, 0, 0, 0, 0)), year(4, None, None, (1, 2, None)), year(None, 2014, 2016, (None, None, None)),
    ]
    got = C.outcome_cube(spark.createDataFrame(rows, FLOW)).collect()
    by_cohort = {}
    for r in rows:
        by_cohort.setdefault((r[1], r[2]), []).append(r)
    want = {}
    for (_, entry), years in by_cohort.items():
        last = max(years, key=lambda r: r[3] or 0)
        counts = [1, last[7] or 0, last[8] or 0, *[sum(r[i] or 0 for r in years) for i in (9, 10, 11)]]
        for chosen in product([False, True], repeat=3):
            key = (entry, *chosen, *[v if on else None for v, on in zip(last[4:7], chosen)])
            want[key] = [a + b for a, b in zip(want.get(key, [0] * 6), counts)]
    assert {tuple(r)[:7]: list(r)[7:13] for r in got} == want and len(got) == len(want)
    for r in got:
        assert r.completion_percent == (100 * r.graduates / r.entrants if r.entrants else None)


def test_planted_rates_and_gaps(spark):
    right = (80.0, 0.0, 20.0, 0.0, 20.0)
    rows = [
        year(1, 2014, 2014, rates=right), year(1, 2014, 2015, counts=(10, 5, 1, 2, 0), rates=(50.0, 10.0, 41.0, 10.0, 20.0005)),  # TDA should be 40
        year(1, 2014, 2017, counts=(10, 1, 1, 1, 0), rates=(10.0, 99.0, 99.0, 11.0, 10.0)),  # 2016 is missing: only TCAN is judged wrong
        year(2, 2014, 2014, counts=(10, 8, None, 2, 0), rates=right), year(2, 2014, 2015, counts=(10, 5, 1, 2, 0), rates=(50.0, 99.0, 40.0, 10.0, 20.0)),
        year(3, 2014, 2013, rates=(80.0, 99.0, 99.0, 1.0, 20.0)), year(3, 2014, 2014, rates=right),  # a year before entry counts for no sum
        year(4, 2014, 2014, counts=(0, 8, 0, 2, 0), rates=(1.0,) * 5), year(None, 2014, 2014, rates=(1.0,) * 5),
    ]
    got = {tuple(r) for r in C.rate_audit(spark.createDataFrame(rows, FLOW)).collect()}
    assert got == {(1, 2014, 2015, "TDA", 41.0, 40.0), (1, 2014, 2017, "TCAN", 11.0, 10.0), (3, 2014, 2013, "TCAN", 1.0, 0.0)}


def test_balance(spark):
    rows = [
        year(1, 2014, 2014), year(1, 2014, 2015, counts=(10, 5, 1, 1, 0), book="b"), year(1, 2014, 2017, counts=(10, 0, 0, 0, 0)),
        year(2, 2014, 2014, counts=(11, 8, 0, 2, 0)), year(2, 2014, 2015, counts=(11, None, 0, 2, 0)), year(2, 2014, 2016, counts=(11, 3, 0, 2, 0)),
        year(3, 2014, 2013), year(3, 2014, 2014),
    ]
    got = {tuple(r) for r in C.balance_audit(spark.createDataFrame(rows, FLOW)).collect()}
    assert got == {(1, 2014, 2015, 8, 7, "b", "a"), (2, 2014, 2014, 11, 10, "a", None)}
