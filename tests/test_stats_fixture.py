"""Statistics operators on a small made-up table with known answers (pandas and NumPy agree)."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from edulake.operators import stats

ROWS = [(1, 1, 2, 7), (1, 2, 1, 7), (1, 3, None, 7), (2, 4, 5, 7), (2, 5, 4, 7), (2, 100, 9, 7), (None, 6, 7, 7), (3, None, 3, 7)]


@pytest.fixture(scope="module")
def df(spark):
    return spark.createDataFrame(ROWS, "g long, x long, y long, k long")


def by_col(rows, key="column_name"):
    return {r[key]: r for r in rows}


def test_null_and_distinct_counts(df):
    n = by_col(stats.null_counts(df).collect())
    assert {c: n[c].nulls for c in "gxyk"} == {"g": 1, "x": 1, "y": 1, "k": 0}
    d = by_col(stats.distinct_counts(df).collect())
    assert {c: d[c].distinct_values for c in "gxyk"} == {"g": 3, "x": 7, "y": 7, "k": 1}
    a = by_col(stats.approx_distinct_counts(df).collect())
    assert {c: a[c].approx_distinct for c in "gxyk"} == {"g": 3.0, "x": 7.0, "y": 7.0, "k": 1.0}


def test_frequencies(df):
    f = {r.value: r for r in stats.frequencies(df, ["g"]).collect()}
    assert {v: (r["count"], r.total) for v, r in f.items()} == {"1": (3, 7), "2": (3, 7), "3": (1, 7)}
    assert sum(r.share for r in f.values()) == pytest.approx(1.0)


def test_describe(df):
    d = by_col(stats.describe(df, ["x"]).collect())["x"]
    assert d["count"] == 7
    assert d.mean == pytest.approx(17.285714, abs=1e-6)
    assert d.std == pytest.approx(36.513533, abs=1e-6)
    assert (d["min"], d.q25, d.q50, d.q75, d["max"]) == (1.0, 2.5, 4.0, 5.5, 100.0)
    empty = by_col(stats.describe(df.filter("x > 1000"), ["x"]).collect())["x"]
    assert empty["count"] == 0 and empty.mean is None and empty.std is None and empty.q50 is None


def test_correlation(df):
    r = {(row.x, row.y): row for row in stats.correlation_matrix(df, ["g", "x", "y", "k"]).collect()}
    assert r[("x", "y")].r == pytest.approx(0.733914, abs=1e-6) and r[("x", "y")].n == 6
    assert r[("g", "x")].r == pytest.approx(0.474574, abs=1e-6)
    assert r[("y", "x")].r == r[("x", "y")].r
    assert all(r[(c, "k")].r is None for c in "gxyk")
    assert r[("x", "x")].r == 1.0
    pdf = pd.DataFrame(ROWS, columns=list("gxyk"), dtype="float64")
    expect = pdf.corr()
    for a in "gxy":
        for b in "gxy":
            assert r[(a, b)].r == pytest.approx(expect.loc[a, b], abs=1e-9)


def test_fences_boxes_and_outliers(df):
    o = by_col(stats.outlier_summary(df, ["x"]).collect())["x"]
    assert (o.lower, o.upper, o.outliers) == (-2.0, 10.0, 1)
    b = by_col(stats.box_stats(df, ["x"]).collect())["x"]
    assert (b.lower_whisker, b.upper_whisker, b.outliers) == (1.0, 6.0, 1)
    rows = stats.outlier_rows(df, "x", keep=["g"]).collect()
    assert [r.value for r in rows] == [100]


def test_grouped_boxes(df):
    g = {r.group_value: r for r in stats.grouped_box_stats(df, ["x"], ["g"]).collect()}
    assert set(g) == {1, 2}
    assert (g[1].q1, g[1].median, g[1].q3) == (1.5, 2.0, 2.5)
    assert (g[2].q1, g[2].median, g[2].q3) == (4.5, 5.0, 52.5)
    assert g[1].outliers == 0 and g[2].outliers == 0


def test_group_share(df):
    s = {r.g: r for r in stats.group_share(df, "x", "g").collect()}
    assert {k: v.total for k, v in s.items()} == {1: 6, 2: 109, 3: 0}
    assert s[1].percent == pytest.approx(600 / 115)
    m = stats.group_shares(df, ["x", "y"], ["g"]).collect()
    assert sum(r.percent for r in m if r.measure == "x") == pytest.approx(100.0)


def test_histogram_and_density(df):
    h = sorted((r.bin, r.lower, r.upper, r.rows) for r in stats.histogram(df, ["x"], 3).collect())
    assert [x[3] for x in h] == [6, 0, 1]
    assert [x[1] for x in h] == [1.0, 34.0, 67.0] and h[-1][2] == 100.0
    const = stats.histogram(df, ["k"], 3).collect()
    assert sorted((r.bin, r.rows) for r in const) == [(1, 8), (2, 0), (3, 0)]
    dens = stats.pair_density(df, ["x", "y"], 3).collect()
    assert sum(r.rows for r in dens) == 6


def test_quartiles_match_numpy(spark):
    rng = np.random.default_rng(7)
    values = rng.integers(0, 50, 501).astype(float)
    values[rng.random(501) < 0.1] = np.nan
    df = spark.createDataFrame([(None if np.isnan(v) else float(v),) for v in values], "v double")
    d = stats.describe(df, ["v"]).first()
    clean = values[~np.isnan(values)]
    assert (d.q25, d.q50, d.q75) == tuple(np.quantile(clean, [0.25, 0.5, 0.75]))
    approx = stats.approx_quartiles(df, ["v"]).first()
    n = len(clean)
    for p, v in zip((0.25, 0.5, 0.75), (approx.q25, approx.q50, approx.q75)):
        assert (clean < v).sum() <= p * n + 0.01 * n and (clean <= v).sum() >= p * n - 0.01 * n
    assert df.select(F.count("v")).first()[0] == n


def test_exact_quartiles_of_groups_of_all_sizes(spark):
    import numpy as np

    rng = np.random.default_rng(5)
    groups = {n: rng.integers(0, 1 + n // 2, n).astype(float) for n in range(1, 45)} | {100: rng.normal(size=30_000), 101: np.repeat([1.0, 2.0], 8_000), 102: rng.integers(0, 9, 20_001).astype(float)}
    rows = [(g, float(v)) for g, values in groups.items() for v in values]
    got = {r.g: r.q for r in stats.exact_quartiles(spark.createDataFrame(rows, "g int, value double"), ["g"]).collect()}
    for g, values in groups.items():
        assert np.allclose(got[g], np.percentile(values, [25, 50, 75]), rtol=0, atol=1e-12), g
