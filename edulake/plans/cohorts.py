"""Cohorts of students followed over the years: outcomes, dropout over time, and checks of the published figures.

A cohort is a programme and an entry year. The flow table has a row for each year in which it was
followed; all jobs take these rows as ``flow.current_rows`` gives them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edulake.plans.flow import CURRENT_FLOW_ROWS_SQL, current_flow

COHORT = ["CO_CURSO", "NU_ANO_INGRESSO"]
YEAR = "NU_ANO_REFERENCIA"
DIMENSIONS = {"by_region": "CO_REGIAO", "by_field": "CO_CINE_AREA_GERAL", "by_modality": "TP_MODALIDADE_ENSINO"}
COUNTS = ["QT_PERMANENCIA", "QT_CONCLUINTE", "QT_DESISTENCIA", "QT_FALECIDO"]

#: Published values may differ by so many percentage points from exact ones.
RATE_TOLERANCE = 0.001


def cohorts(current: DataFrame, last: list[str]) -> DataFrame:
    """One row per cohort: the columns ``last`` as of its last year, and its ``graduates``, ``dropouts`` and
    ``deaths`` over all years, NULL counts as 0. A cohort without years in its rows has the NULL year as its last."""
    totals = {"graduates": "QT_CONCLUINTE", "dropouts": "QT_DESISTENCIA", "deaths": "QT_FALECIDO"}
    sums = [F.coalesce(F.sum(c), F.lit(0)).alias(name) for name, c in totals.items()]
    return current.groupBy(*COHORT).agg(F.max(F.struct(YEAR, *last)).alias("last"), *sums).select(*COHORT, *[F.col(f"last.{c}") for c in last], *totals)


def outcome_cube(current: DataFrame) -> DataFrame:
    """What became of each entry year's students, by every combination of region, field and modality, subtotals included.

    The flags ``by_...`` tell which dimensions a row is about, so a NULL value stays apart from a subtotal. Cohorts
    are summed at the finest level first; the subtotals are built from these few rows.
    """
    dimensions = list(DIMENSIONS.values())
    each = cohorts(current, [*dimensions, "QT_INGRESSANTE", "QT_PERMANENCIA"])
    measures = {"entrants": "QT_INGRESSANTE", "still_enrolled": "QT_PERMANENCIA", "graduates": "graduates", "dropouts": "dropouts", "deaths": "deaths"}
    finest = each.groupBy("NU_ANO_INGRESSO", *dimensions).agg(F.count(F.lit(1)).alias("cohorts"), *[F.coalesce(F.sum(c), F.lit(0)).alias(name) for name, c in measures.items()])
    subsets = [[d for i, d in enumerate(dimensions) if chosen >> i & 1] for chosen in range(1 << len(dimensions))]
    cube = finest.groupingSets([["NU_ANO_INGRESSO", *s] for s in subsets], "NU_ANO_INGRESSO", *dimensions).agg(
        *[(F.grouping(c) == 0).alias(flag) for flag, c in DIMENSIONS.items()], *[F.sum(m).alias(m) for m in ["cohorts", *measures]]
    )
    percent = [F.when(F.col("entrants") != 0, 100 * F.col(n) / F.col("entrants")).alias(name) for name, n in (("completion_percent", "graduates"), ("dropout_percent", "dropouts"))]
    return cube.select("NU_ANO_INGRESSO", *DIMENSIONS, *dimensions, "cohorts", *measures, *percent)


def known_years(current: DataFrame) -> DataFrame:
    """Rows whose programme, entry year and reference year are all known."""
    return current.dropna(subset=[*COHORT, YEAR])


def rate_audit(current: DataFrame, tolerance: float = RATE_TOLERANCE) -> DataFrame:
    """Published rates that disagree with those recomputed from the head counts.

    Yearly rates need the counts of their year, cumulative ones those of every year since entry. A rate is not
    judged when a count it needs is NULL, a year is missing or there are no entrants.
    """
    since_entry = F.col(YEAR) >= F.col("NU_ANO_INGRESSO")
    until_now = Window.partitionBy(*COHORT).orderBy(YEAR).rowsBetween(Window.unboundedPreceding, 0)
    no_gap = since_entry & (F.count_if(since_entry).over(until_now) == F.col(YEAR) - F.col("NU_ANO_INGRESSO") + 1)

    def cumulative(count: str) -> Column:
        whole = no_gap & (F.count_if(since_entry & F.col(count).isNull()).over(until_now) == 0)
        return F.when(whole, F.sum(F.when(since_entry, F.col(count))).over(until_now))

    counts = {"TAP": F.col("QT_PERMANENCIA"), "TCAN": F.col("QT_CONCLUINTE"), "TADA": F.col("QT_DESISTENCIA"), "TCA": cumulative("QT_CONCLUINTE"), "TDA": cumulative("QT_DESISTENCIA")}
    entrants = F.when(F.col("QT_INGRESSANTE") != 0, F.col("QT_INGRESSANTE"))
    rates = [F.struct(F.lit(rate).alias("rate"), F.col(rate).alias("published"), (100 * n / entrants).alias("recomputed")) for rate, n in counts.items()]
    judged = known_years(current).select(*COHORT, YEAR, F.array(*rates).alias("rates"))
    return judged.select(*COHORT, YEAR, F.inline("rates")).filter(F.abs(F.col("published") - F.col("recomputed")) > tolerance)


def balance_audit(current: DataFrame) -> DataFrame:
    """Cohort years that account for more or fewer students than were enrolled the year before.

    In the entry year these are the entrants. Years with a NULL count or without the year before are not judged.
    """
    years = Window.partitionBy(*COHORT).orderBy(YEAR)
    entry, follows = F.col(YEAR) == F.col("NU_ANO_INGRESSO"), (F.col(YEAR) > F.col("NU_ANO_INGRESSO")) & (F.lag(YEAR).over(years) == F.col(YEAR) - 1)
    before = F.when(entry, F.col("QT_INGRESSANTE")).when(follows, F.lag("QT_PERMANENCIA").over(years))
    accounted = sum((F.col(c) for c in COUNTS[1:]), F.col(COUNTS[0]))
    checked = known_years(current).select(*COHORT, YEAR, before.alias("enrolled_before"), accounted.alias("accounted"), "arquivo", F.when(~entry, F.lag("arquivo").over(years)).alias("arquivo_before"))
    return checked.filter(F.col("enrolled_before") != F.col("accounted"))


def timing_curves(current: DataFrame) -> DataFrame:
    """In which year of study students drop out, by field and modality.

    ``dropout_hazard`` is the share of those enrolled when the year began; ``staying``, the share not yet dropped
    out, is its Kaplan-Meier product, which treats cohorts followed for fewer years fairly.
    """
    group = ["CO_CINE_AREA_GERAL", "TP_MODALIDADE_ENSINO"]
    rows = current.withColumn("study_year", F.col(YEAR) - F.col("NU_ANO_INGRESSO")).filter("study_year >= 0").dropna(subset=COUNTS)
    at_risk = sum((F.col(c) for c in COUNTS[1:]), F.col(COUNTS[0]))
    years = rows.groupBy(*group, "study_year").agg(F.sum(at_risk).alias("at_risk"), F.sum("QT_DESISTENCIA").alias("dropouts"), F.sum("QT_CONCLUINTE").alias("graduates"))
    hazard = years.filter("at_risk > 0").withColumn("dropout_hazard", F.col("dropouts") / F.col("at_risk"))
    until_now = Window.partitionBy(*group).orderBy("study_year").rowsBetween(Window.unboundedPreceding, 0)
    return hazard.withColumn("staying", F.product(1 - F.col("dropout_hazard")).over(until_now))


def institution_benchmark(current: DataFrame) -> DataFrame:
    """Each institution's dropouts beside those expected from its mix of programmes at everybody's rates.

    The mix is one of entry year, field, degree and modality. Cohorts are summed by institution and stratum first, so
    a stratum's rate is taken over one row per institution.
    """
    strata = ["NU_ANO_INGRESSO", "CO_CINE_AREA_GERAL", "TP_GRAU_ACADEMICO", "TP_MODALIDADE_ENSINO"]
    each = cohorts(current, ["CO_IES", *strata[1:], "QT_INGRESSANTE"]).filter("QT_INGRESSANTE <> 0")
    own = each.groupBy("CO_IES", *strata).agg(F.count(F.lit(1)).alias("cohorts"), F.sum("QT_INGRESSANTE").alias("entrants"), F.sum("dropouts").alias("dropouts"))
    everybody = Window.partitionBy(*strata)
    expected = F.col("entrants") * F.sum("dropouts").over(everybody) / F.sum("entrants").over(everybody)
    out = own.withColumn("expected", expected).groupBy("CO_IES").agg(*[F.sum(c).alias(c) for c in ("cohorts", "entrants", "dropouts", "expected")])
    return out.withColumn("ratio", F.when(F.col("expected") != 0, F.col("dropouts") / F.col("expected")))


# --------------------------------------------------------------------------- reports


def cohort_outcome_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outcomes of the students of each entry year, with all subtotals."""
    return outcome_cube(current_flow(spark, source_dir, [*DIMENSIONS.values(), "QT_INGRESSANTE", *COUNTS]))


def published_rate_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Published rates that the head counts do not bear out."""
    return rate_audit(current_flow(spark, source_dir, ["QT_INGRESSANTE", *COUNTS, "TAP", "TCA", "TDA", "TCAN", "TADA"]))


def cohort_balance_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cohort years whose head counts do not follow from the year before."""
    return balance_audit(current_flow(spark, source_dir, ["QT_INGRESSANTE", *COUNTS]))


def dropout_timing_curves(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dropout by year of study, field and modality."""
    return timing_curves(current_flow(spark, source_dir, ["CO_CINE_AREA_GERAL", "TP_MODALIDADE_ENSINO", *COUNTS]))


def institution_dropout_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dropouts of each institution beside the number expected."""
    return institution_benchmark(current_flow(spark, source_dir, ["CO_IES", "CO_CINE_AREA_GERAL", "TP_GRAU_ACADEMICO", "TP_MODALIDADE_ENSINO", "QT_INGRESSANTE", *COUNTS]))


# --------------------------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables registered as views under their names.

# One row per cohort with its last year's row and its totals.
COHORTS_SQL = f"""
SELECT * EXCLUDE (n), n FROM (
  SELECT *, row_number() OVER (PARTITION BY CO_CURSO, NU_ANO_INGRESSO ORDER BY NU_ANO_REFERENCIA DESC NULLS LAST) AS n,
         coalesce(sum(QT_CONCLUINTE) OVER c, 0) AS graduates, coalesce(sum(QT_DESISTENCIA) OVER c, 0) AS dropouts, coalesce(sum(QT_FALECIDO) OVER c, 0) AS deaths
  FROM ({CURRENT_FLOW_ROWS_SQL}) WINDOW c AS (PARTITION BY CO_CURSO, NU_ANO_INGRESSO)) WHERE n = 1
"""

OUTCOME_CUBE_SQL = f"""
SELECT *, CASE WHEN entrants <> 0 THEN 100.0 * graduates / entrants END AS completion_percent, CASE WHEN entrants <> 0 THEN 100.0 * dropouts / entrants END AS dropout_percent
FROM (SELECT NU_ANO_INGRESSO, grouping(CO_REGIAO) = 0 AS by_region, grouping(CO_CINE_AREA_GERAL) = 0 AS by_field, grouping(TP_MODALIDADE_ENSINO) = 0 AS by_modality,
             CO_REGIAO, CO_CINE_AREA_GERAL, TP_MODALIDADE_ENSINO, count(*) AS cohorts,
             coalesce(sum(QT_INGRESSANTE), 0)::BIGINT AS entrants, coalesce(sum(QT_PERMANENCIA), 0)::BIGINT AS still_enrolled,
             sum(graduates)::BIGINT AS graduates, sum(dropouts)::BIGINT AS dropouts, sum(deaths)::BIGINT AS deaths
      FROM ({COHORTS_SQL}) GROUP BY NU_ANO_INGRESSO, CUBE (CO_REGIAO, CO_CINE_AREA_GERAL, TP_MODALIDADE_ENSINO))
"""

# Each judged row joined with all years of its cohort since entry.
RATE_AUDIT_SQL = f"""
WITH f AS (SELECT * FROM ({CURRENT_FLOW_ROWS_SQL}) WHERE CO_CURSO IS NOT NULL AND NU_ANO_INGRESSO IS NOT NULL AND NU_ANO_REFERENCIA IS NOT NULL),
c AS (SELECT a.CO_CURSO, a.NU_ANO_INGRESSO, a.NU_ANO_REFERENCIA,
             CASE WHEN count(b.QT_CONCLUINTE) = a.NU_ANO_REFERENCIA - a.NU_ANO_INGRESSO + 1 THEN sum(b.QT_CONCLUINTE) END AS graduated,
             CASE WHEN count(b.QT_DESISTENCIA) = a.NU_ANO_REFERENCIA - a.NU_ANO_INGRESSO + 1 THEN sum(b.QT_DESISTENCIA) END AS dropped
      FROM f a JOIN f b ON a.CO_CURSO = b.CO_CURSO AND a.NU_ANO_INGRESSO = b.NU_ANO_INGRESSO AND b.NU_ANO_REFERENCIA BETWEEN a.NU_ANO_INGRESSO AND a.NU_ANO_REFERENCIA
      GROUP BY a.CO_CURSO, a.NU_ANO_INGRESSO, a.NU_ANO_REFERENCIA),
r AS (SELECT f.*, graduated, dropped, nullif(QT_INGRESSANTE, 0)::DOUBLE AS q FROM f LEFT JOIN c USING (CO_CURSO, NU_ANO_INGRESSO, NU_ANO_REFERENCIA)),
u AS (SELECT CO_CURSO, NU_ANO_INGRESSO, NU_ANO_REFERENCIA, unnest([
        {{'rate': 'TAP', 'published': TAP, 'recomputed': 100 * QT_PERMANENCIA / q}}, {{'rate': 'TCAN', 'published': TCAN, 'recomputed': 100 * QT_CONCLUINTE / q}},
        {{'rate': 'TADA', 'published': TADA, 'recomputed': 100 * QT_DESISTENCIA / q}}, {{'rate': 'TCA', 'published': TCA, 'recomputed': 100 * graduated / q}},
        {{'rate': 'TDA', 'published': TDA, 'recomputed': 100 * dropped / q}}]) AS x FROM r)
SELECT CO_CURSO, NU_ANO_INGRESSO, NU_ANO_REFERENCIA, x.rate, x.published, x.recomputed FROM u WHERE abs(x.published - x.recomputed) > {RATE_TOLERANCE}
"""

BALANCE_AUDIT_SQL = f"""
WITH f AS (SELECT *, QT_PERMANENCIA + QT_CONCLUINTE + QT_DESISTENCIA + QT_FALECIDO AS accounted FROM ({CURRENT_FLOW_ROWS_SQL}))
SELECT CO_CURSO, NU_ANO_INGRESSO, NU_ANO_REFERENCIA, QT_INGRESSANTE, accounted, arquivo, NULL FROM f WHERE NU_ANO_REFERENCIA = NU_ANO_INGRESSO AND CO_CURSO IS NOT NULL AND QT_INGRESSANTE <> accounted
UNION ALL
SELECT a.CO_CURSO, a.NU_ANO_INGRESSO, a.NU_ANO_REFERENCIA, b.QT_PERMANENCIA, a.accounted, a.arquivo, b.arquivo
FROM f a JOIN f b ON a.CO_CURSO = b.CO_CURSO AND a.NU_ANO_INGRESSO = b.NU_ANO_INGRESSO AND b.NU_ANO_REFERENCIA = a.NU_ANO_REFERENCIA - 1
WHERE a.NU_ANO_REFERENCIA > a.NU_ANO_INGRESSO AND b.QT_PERMANENCIA <> a.accounted
"""

TIMING_CURVES_SQL = f"""
WITH y AS (SELECT CO_CINE_AREA_GERAL, TP_MODALIDADE_ENSINO, NU_ANO_REFERENCIA - NU_ANO_INGRESSO AS study_year,
                  sum(QT_PERMANENCIA + QT_CONCLUINTE + QT_DESISTENCIA + QT_FALECIDO)::BIGINT AS at_risk, sum(QT_DESISTENCIA)::BIGINT AS dropouts, sum(QT_CONCLUINTE)::BIGINT AS graduates
           FROM ({CURRENT_FLOW_ROWS_SQL})
           WHERE NU_ANO_REFERENCIA >= NU_ANO_INGRESSO AND QT_PERMANENCIA + QT_CONCLUINTE + QT_DESISTENCIA + QT_FALECIDO IS NOT NULL GROUP BY ALL HAVING at_risk > 0)
SELECT *, dropouts / at_risk AS dropout_hazard, product(1 - dropouts / at_risk) OVER (PARTITION BY CO_CINE_AREA_GERAL, TP_MODALIDADE_ENSINO ORDER BY study_year) AS staying FROM y
"""

INSTITUTION_BENCHMARK_SQL = f"""
WITH c AS (SELECT * FROM ({COHORTS_SQL}) WHERE QT_INGRESSANTE <> 0),
e AS (SELECT *, QT_INGRESSANTE * sum(dropouts) OVER s / sum(QT_INGRESSANTE) OVER s AS expected FROM c
      WINDOW s AS (PARTITION BY NU_ANO_INGRESSO, CO_CINE_AREA_GERAL, TP_GRAU_ACADEMICO, TP_MODALIDADE_ENSINO))
SELECT CO_IES, count(*), sum(QT_INGRESSANTE)::BIGINT, sum(dropouts)::BIGINT, sum(expected), CASE WHEN sum(expected) <> 0 THEN sum(dropouts) / sum(expected) END FROM e GROUP BY CO_IES
"""
