"""A stored profile of every workbook, so that a new one updates the lake's profile without reading the others again.

For each workbook and sheet column the store keeps the exact numbers of rows and missing values, a sketch of
the distinct values and one of the quantiles: some kilobytes, however large the workbook. Sketches of several
workbooks merge into one of all their rows with the same bounds on its error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edulake import schemas as S
from edulake.plans.flow import bronze_flow, sheet_rows
from edulake.sources.releases import Draft, current
from edulake.sources.tables import run_dir

#: Size of the sketches: distinct counts are off by some 1 % (2**14 registers), ranks by some 0.2 %.
DISTINCT_BITS = 14
QUANTILE_SIZE = 2048


def profiles(rows: DataFrame) -> DataFrame:
    """``arquivo, column_name, rows, missing, distinct, quantiles``: the profile of each workbook in typed ``rows``.

    The last two are sketches; text columns have none of quantiles. Rows are summarised where they lie and only
    sketches are shuffled.
    """

    def column(name: str, kind: str):
        c = F.col(name)
        countable = c.cast("string") if kind == "double" else c
        ranked = F.kll_sketch_agg_double(c.cast("double"), QUANTILE_SIZE) if kind != "string" else F.lit(None).cast("binary")
        return F.struct(
            F.lit(name).alias("column_name"), F.count(F.lit(1)).alias("rows"), F.count_if(c.isNull()).alias("missing"),
            F.hll_sketch_agg(countable, DISTINCT_BITS).alias("distinct"), ranked.alias("quantiles"),
        ).alias(name)

    wide = rows.groupBy("arquivo").agg(*[column(n, t) for n, t in S.SHEET_COLUMNS])
    return wide.select("arquivo", F.inline(F.array(*S.SHEET_NAMES)))


def add_workbooks(rows: DataFrame, root: str) -> str:
    """Put the workbooks in typed ``rows`` into the profile store at ``root``; return the folder of its profiles.

    A workbook that the store has already is replaced, so loading it twice counts it once. Only profiles of
    other workbooks are read, never their rows.
    """
    spark = rows.sparkSession
    before = current(spark, root)
    with Draft(spark, root) as draft:
        added = draft.write("profiles", profiles(rows), root)
        if before:
            new = spark.read.parquet(added)
            kept = spark.read.parquet(before.tables["profiles"]).join(new.select("arquivo").distinct(), "arquivo", "left_anti")
            added = draft.write("profiles", kept.unionByName(new), root)
        draft.publish(keep=2)
    return added


def merged(stored: DataFrame) -> DataFrame:
    """The profile of all workbooks together, with NULL as ``arquivo``."""
    sums = [F.sum(c).alias(c) for c in ("rows", "missing")]
    sketches = F.hll_union_agg("distinct").alias("distinct"), F.kll_merge_agg_double("quantiles").alias("quantiles")
    return stored.groupBy("column_name").agg(*sums, *sketches).withColumn("arquivo", F.lit(None).cast("string"))


def estimates(stored: DataFrame) -> DataFrame:
    """Profiles with their sketches read out: ``approx_distinct``, and the quartiles of numeric columns with values."""
    ranked = F.col("column_name").isin(S.NUMERIC_COLUMNS) & (F.col("rows") > F.col("missing"))
    quartiles = [F.when(ranked, F.kll_sketch_get_quantile_double("quantiles", F.lit(p / 100))).alias(f"q{p}") for p in (25, 50, 75)]
    return stored.select("arquivo", "column_name", "rows", "missing", F.hll_sketch_estimate("distinct").cast("double").alias("approx_distinct"), *quartiles)


def workbook_profile_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile all landed workbooks and return the profiles of each and of all together."""
    stored = spark.read.parquet(add_workbooks(bronze_flow(sheet_rows(spark, source_dir)), run_dir(spark, "workbook-profiles")))
    return estimates(stored.unionByName(merged(stored)))
