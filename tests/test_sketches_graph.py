"""Approximate summaries, sampling and connected components against exact brute force."""

import random

from pyspark.sql import functions as F

from edulake.operators.graph import bipartite_components
from edulake.operators.sketches import bernoulli_sample, heavy_hitters


def test_heavy_hitters_bounds(spark):
    rng = random.Random(3)
    # Made-up skewed keys: one key holds a third of the rows.
    values = [1] * 3000 + [2] * 150 + [3] * 95 + [4] * 80 + [rng.randrange(100, 5000) for _ in range(5675)]
    rng.shuffle(values)
    df = spark.createDataFrame([(v,) for v in values], "k long").repartition(7)
    got = {r.k: r.approx_share for r in heavy_hitters(df, "k", 0.01).collect()}
    n = len(values)
    true = {k: values.count(k) / n for k in set(values)}
    for k, share in true.items():
        if share >= 0.011:
            assert k in got
        if share < 0.009:
            assert k not in got
    for k, est in got.items():
        assert abs(est - true[k]) <= 0.001


def test_sample_is_reproducible_and_bounded(spark):
    df = spark.range(200000).select(F.col("id").alias("a"), (F.col("id") % 3).alias("s"))
    one = bernoulli_sample(df, ["a"], 0.01, 5)
    two = bernoulli_sample(df.repartition(13), ["a"], 0.01, 5)
    assert sorted(r.a for r in one.collect()) == sorted(r.a for r in two.collect())
    for s, cnt in one.groupBy("s").count().collect():
        n = 200000 / 3
        assert abs(cnt - n * 0.01) <= 4 * (n * 0.01 * 0.99) ** 0.5 + 1


def test_components_match_union_find(spark):
    rng = random.Random(11)
    edges = [(rng.randrange(60), f"n{rng.randrange(40)}") for _ in range(70)]
    edges += [(100 + i, f"chain{i}") for i in range(12)] + [(101 + i, f"chain{i}") for i in range(12)]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for code, name in edges:
        parent[find(("c", code))] = find(("n", name))
    groups = {}
    for code, _ in edges:
        groups.setdefault(find(("c", code)), set()).add(code)
    want = {c: (min(g), len(g)) for g in groups.values() for c in g}
    want[999] = (999, 1)
    df = spark.createDataFrame(edges, "code long, name string")
    nodes = spark.createDataFrame([(c,) for c, _ in edges] + [(999,)], "code long")
    got = {r.node: (r.component, r.component_size) for r in bipartite_components(df, "code", "name", nodes=nodes).collect()}
    assert got == want


def test_long_chain_is_one_component(spark):
    # 400 codes linked through names two by two, the smallest code at the far end
    chain = [*range(1, 400), 0]
    rows = [(code, f"name{k + side}") for k, code in enumerate(chain) for side in (0, 1)]
    got = bipartite_components(spark.createDataFrame(rows, "code int, name string"), "code", "name").collect()
    assert len(got) == 400 and {(r.component, r.component_size) for r in got} == {(0, 400)}


def test_heavy_hitters_of_an_empty_table(spark):
    assert heavy_hitters(spark.createDataFrame([], "k bigint"), "k", 0.1).count() == 0
