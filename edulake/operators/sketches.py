"""Bounded-memory summaries and reproducible sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edulake.sources.tables import stored

# 2**53: hash values are cut to 53 bits so that they map exactly onto doubles in [0, 1).
_UNIT = float(2**53)


def hash_uniform(cols: Sequence[str], seed: int) -> Column:
    """A pseudo-random number in [0, 1) determined by the row's ``cols`` and ``seed`` only.

    Unlike ``rand()``, it does not depend on partitioning or on the order rows arrive in, so a
    task retried after an executor loss, or a rerun on differently split input, makes the same
    choices.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_UNIT)


def bernoulli_sample(df: DataFrame, key: Sequence[str], fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``, decided by a hash of its ``key``.

    Applied to every row, this is also a stratified sample with the same fraction in every stratum.
    """
    return df.filter(hash_uniform(key, seed) < F.lit(fraction))


def _misra_gries(capacity: int):
    """Per-partition Misra-Gries summary of one column (runs inside tasks)."""

    def run(batches):
        import numpy as np
        import pyarrow as pa

        keys = np.empty(0, dtype="int64")
        counts = np.empty(0, dtype="int64")
        seen = 0
        for batch in batches:
            col = batch.column(0)
            seen += batch.num_rows
            values = col.drop_null().to_numpy() if hasattr(col, "drop_null") else np.asarray(col.to_pylist())
            if values.size == 0:
                continue
            u, c = np.unique(values.astype("int64"), return_counts=True)
            allk = np.concatenate([keys, u])
            allc = np.concatenate([counts, c])
            order = np.argsort(allk, kind="stable")
            allk, allc = allk[order], allc[order]
            starts = np.r_[0, np.flatnonzero(np.diff(allk)) + 1]
            keys, counts = allk[starts], np.add.reduceat(allc, starts)
            if keys.size > capacity:
                cut = np.partition(counts, keys.size - capacity - 1)[keys.size - capacity - 1]
                counts = counts - cut
                keep = counts > 0
                keys, counts = keys[keep], counts[keep]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.r_[keys, 0].astype("int64")), pa.array(np.r_[counts, 0].astype("int64")), pa.array(np.r_[np.zeros(keys.size, dtype="int64"), seen])],
            names=["key", "count", "rows"],
        )

    return run


def heavy_hitters(df: DataFrame, col: str, threshold: float, capacity: int = 2000) -> DataFrame:
    """Values of ``col`` (integral, NULL excluded) holding at least ``threshold`` of all rows.

    One pass with bounded memory: every task keeps a Misra-Gries summary of at most ``capacity``
    counters, which undercounts any value by at most ``rows / (capacity + 1)``; the summaries are
    added up by value in one small aggregation (at most ``capacity`` rows per task). With
    ``eps = 1 / (capacity + 1)`` the reported ``approx_share`` is the summed count over all rows
    plus ``eps / 2``, within ``eps / 2`` of the true share, and a value is reported when that
    estimate reaches ``threshold``: every value with share ``>= threshold + eps / 2`` appears and
    none below ``threshold - eps / 2`` does.

    Output ``<col>, approx_share``.
    """
    eps = 1.0 / (capacity + 1)
    summaries = df.select(F.col(col).cast("bigint")).mapInArrow(_misra_gries(capacity), "key bigint, count bigint, rows bigint")
    parts = stored(summaries, "heavy-hitters")
    n = parts.agg(F.sum("rows")).scalar()
    summed = parts.filter(F.col("rows") == 0).groupBy("key").agg(F.sum("count").alias("count"))
    est = summed.select(F.col("key").alias(col), (F.try_divide(F.col("count"), n) + F.lit(eps / 2)).alias("approx_share"))
    return est.filter(F.col("approx_share") >= F.lit(threshold))
