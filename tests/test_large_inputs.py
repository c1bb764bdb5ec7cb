"""What keeps jobs on large inputs within memory and disk."""

import time

from pyspark.sql import functions as F

from edulake.operators import stats
from edulake.operators.latest import latest_per_key
from edulake.sources.tables import stored


def _shuffle_files(spark) -> set[str]:
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {f for f in disk.getAllFiles().mkString("\n").split("\n") if "/shuffle_" in f}


def test_stored_steps_leave_no_shuffle_files(spark):
    before = _shuffle_files(spark)
    step = stored(spark.range(1000).groupBy((F.col("id") % 10).alias("k")).count(), "counts")
    for _ in range(50):
        left = _shuffle_files(spark) - before
        if not left:
            break
        time.sleep(0.1)
    assert not left and step.count() == 10


def test_latest_rows_are_sorted_only_after_the_shuffle(spark, capsys):
    rows = spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (2, 1, "c")], "k int, at int, v string")
    latest = latest_per_key(rows, ["k"], ["at"])
    latest.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and plan.index("Exchange") > plan.rindex("Sort")
    assert sorted(map(tuple, latest.collect())) == [(1, 2, "b"), (2, 1, "c")]


def test_statistics_store_each_value_once(spark, monkeypatch):
    sizes = []
    monkeypatch.setattr(stats, "stored", lambda df, purpose: sizes.append(df.count()) or stored(df, purpose))
    got = stats.describe(spark.range(10_000).select((F.col("id") % 4).alias("v")), ["v"]).first()
    assert (got["count"], got.mean, got.min, got.q25, got.q50, got.q75, got.max) == (10_000, 1.5, 0, 0.75, 1.5, 2.25, 3)
    assert abs(got.std - (10_000 / 9_999 * 1.25) ** 0.5) < 1e-12 and max(sizes) == 4
