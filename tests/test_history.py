"""Versions over time and the join on the latest one, against plain Python."""

import json
import random
from datetime import datetime, timedelta

from edulake.operators.asof import as_of_join
from edulake.plans.history import municipality_versions

START = datetime(2024, 1, 1)


def test_join_equals_brute_force(spark):
    """A hot key, ties in time, keys without versions, NULL keys and times, repeated rows, clashing names."""
    rng = random.Random(4)
    keys = [None, 1, 1, 1, 1, 1, 2, 3, 9]
    rows = [(rng.choice(keys), None if i % 40 == 0 else START + timedelta(days=rng.randint(0, 30)), i % 90) for i in range(900)]
    versions = [(k, START + timedelta(days=d), f"{k}-{d}", d) for k in (1, 2, 3) for d in range(3 + k, 28, 4)]
    left = spark.createDataFrame(rows, "key int, at timestamp_ntz, version int").repartition(5)
    right = spark.createDataFrame(versions, "key int, since timestamp_ntz, name string, row int")

    def latest(key, at, early):
        own = sorted(v[1:] for v in versions if v[0] == key)
        before = [v for v in own if at is not None and v[0] <= at]
        if before:
            return (*before[-1][1:], *([False] if early else []))
        return (*own[0][1:], True) if early and own else (None, None, *([None] if early else []))

    for early in (None, "early"):
        got = as_of_join(left, right, "key", "at", "since", early, splits=3)
        assert got.columns == ["key", "at", "version", "name", "row", *([early] if early else [])]
        assert sorted(map(repr, map(tuple, got.collect()))) == sorted(repr((*r, *latest(r[0], r[1], early))) for r in rows)


def test_values_that_return_make_a_new_version(spark):
    def answer(i, month, *records, status=200):
        body = json.dumps([{"id": n, "nome": name, "microrregiao": micro and {"id": micro}, "regiao-imediata": {"id": 5}} for n, name, micro in records])
        return (i, "municipios", "u", datetime(2024, month, 1), status, body)

    answers = [
        answer(1, 1, (7, "A", 1), (8, "X", None)), answer(2, 2, (7, "B", 1)), answer(3, 3, (7, "A", 1), (8, "X", None)), answer(4, 4, (7, "A", 1), (7, "A", None)),
        answer(5, 5, (7, "Z", 1), status=503), answer(7, 6, (7, "C", 1)), answer(6, 6, (7, "A", None)), (9, "estados", "u", datetime(2024, 1, 1), 200, '[{"id":7}]'),
    ]
    random.Random(1).shuffle(answers)
    frame = spark.createDataFrame(answers, "response_id long, feed string, url string, requested_at timestamp_ntz, status_code int, body string")
    got = sorted((r.municipio_id, r.version, r.nome, r.microrregiao_id, r.valid_from.month, r.valid_to and r.valid_to.month) for r in municipality_versions(frame).collect())
    assert got == [(7, 1, "A", 1, 1, 2), (7, 2, "B", 1, 2, 3), (7, 3, "A", 1, 3, 4), (7, 4, "A", None, 4, 6), (7, 5, "C", 1, 6, None), (8, 1, "X", None, 1, None)]
