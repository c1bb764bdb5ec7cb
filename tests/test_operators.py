"""Generic transform and exploration operators on small made-up frames."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edulake.operators import explore
from edulake.operators.latest import alone_and_shared, latest_per_key
from edulake.operators.transform import (
    broadcast_if_small,
    decode_labels,
    flatten_structs,
    left_enrich,
    sanitize_names,
    select_rename,
)
from edulake.sources.tables import spread


def test_select_rename_and_flatten(spark):
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("regiao-imediata", T.StructType([T.StructField("id", T.LongType()), T.StructField("nome", T.StringType())]))])
    df = spark.createDataFrame([(1, (10, "a")), (2, None)], schema)
    safe = sanitize_names(df, retype={"regiao_imediata": T.StructType([T.StructField("id", T.IntegerType()), T.StructField("nome", T.StringType())])})
    assert safe.schema["regiao_imediata"].dataType["id"].dataType == T.IntegerType()
    flat = flatten_structs(safe).collect()
    assert [tuple(r) for r in flat] == [(1, 10, "a"), (2, None, None)]
    assert select_rename(safe, {"id": "code"}).columns == ["code"]


def test_decode_and_enrich(spark):
    fact = spark.createDataFrame([(1, 11), (2, None), (3, 99), (6, 11)], "code int, uf int")
    dim = spark.createDataFrame([(11, "A"), (11, "A2")], "id int, name string")
    out = left_enrich(fact, [(broadcast_if_small(dim, 10), "uf", "id", ["name"])])
    assert out.count() == 6
    labels = fact.select(decode_labels("code", {1: "one", 3: "three"}, "other").alias("l")).collect()
    assert [r.l for r in labels] == ["one", "other", "three", "other"]


def test_latest_per_key_is_order_free(spark):
    rows = [(1, "2025", "a", 1, "old"), (1, "2026", "a", 2, "new"), (None, "2025", "b", 1, "n1"), (None, "2025", "b", 1, "n1"), (2, "2025", "a", 3, "x")]
    df = spark.createDataFrame(rows, "k int, t string, f string, l int, v string")
    got = {r.k: r.v for r in latest_per_key(df, ["k"], ["t", "f", "l"]).collect()}
    again = {r.k: r.v for r in latest_per_key(df.repartition(3).orderBy(F.rand(1)), ["k"], ["t", "f", "l"]).collect()}
    assert got == again == {1: "new", None: "n1", 2: "x"}


def test_explore_operators(spark):
    df = spark.createDataFrame([(1, "A"), (1, "A"), (2, "A"), (None, "A"), (3, None), (4, "Computação")], "c int, n string")
    assert explore.null_rows(df, "n").count() == 1
    assert explore.codes_for_name(df, "c", "n", "A").count() == 3
    assert explore.filter_like(df, "n", "%Comp%").count() == 1
    assert explore.row_count(df, F.col("c").isNull()).first().rows == 1
    assert {(r.c, r.qtde) for r in explore.group_count(df, ["c"]).collect()} == {(1, 2), (2, 1), (None, 1), (3, 1), (4, 1)}
    assert {r.is_null: r.rows for r in explore.null_split(df, "c").collect()} == {True: 1, False: 5}
    amb = {r.n: r.cnt for r in explore.ambiguous_names(df, "c", "n").collect()}
    assert amb == {"A": 3}
    assert [r.c for r in explore.sort_rows(df, ["c"]).collect()][0] is None
    assert [r.c for r in explore.sort_rows(df, ["c"], nulls_last=True).collect()][-1] is None
    prev = explore.preview(df, 2, [F.col("c").asc_nulls_first(), F.col("n").asc_nulls_first()]).collect()
    assert [r.position for r in prev] == [1, 2] and prev[0].c is None
    rare = explore.rarest_names(df, "c", "n", "%", 5).collect()
    assert [(r.rank, r.n, r.cnt) for r in rare] == [(1, "Computação", 1), (2, "A", 3)]


def test_broadcast_only_below_bound(spark):
    big = spark.range(50)
    plan_small = broadcast_if_small(big, 100).join(spark.range(10), "id")._jdf.queryExecution().optimizedPlan().toString()
    plan_big = broadcast_if_small(big, 10).join(spark.range(10), "id")._jdf.queryExecution().optimizedPlan().toString()
    assert "broadcast" in plan_small.lower()
    assert "broadcast" not in plan_big.lower()


def test_rows_alone_stay_apart_from_shared_keys(spark):
    rows = [(k, "a", i) for i, k in enumerate([*range(3000), *range(0, 3000, 100), None, None])]
    df = spark.createDataFrame(rows, "k int, f string, v int")
    alone, shared = alone_and_shared(df, ["k", F.upper("f")])
    assert alone.columns == shared.columns == df.columns
    assert sorted(r.v for r in alone.union(shared).collect()) == list(range(len(rows)))
    several = {None, *range(0, 3000, 100)}
    assert not several & {r.k for r in alone.collect()}
    assert alone.count() > 2900
    assert alone_and_shared(df.limit(0), ["k"])[0].count() == 0


def test_spread_leaves_tables_with_almost_enough_partitions(spark):
    df = spark.range(100)
    assert spread(df.repartition(7), ["id"], 8).rdd.getNumPartitions() == 7
    assert spread(df.repartition(2), ["id"], 8).rdd.getNumPartitions() == 8
