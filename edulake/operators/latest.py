"""Keep the latest version of each key: the upsert rule of a slowly refreshed fact table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Keys that several rows have are marked among 2**28 bits, kept in blocks of 64 numbers of 64 bits: 32 MB at most.
MARK_BITS = 28


def latest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``key`` (NULL key parts group together): the row with the largest ``order`` tuple.

    Implemented as one aggregation of ``max(struct(order..., columns...))``. Most keys have one or two rows, so rows are
    dealt out by key first: they are sorted once, in partitions that stay small however large the input's are. Ties
    on the whole ``order`` tuple are broken by the remaining columns, so the result does not
    depend on input order or partitioning.

    Output columns: ``key``, then ``columns`` (default: every other column) in input order.
    """
    key = list(key)
    order = list(order)
    if columns is None:
        columns = [c for c in df.columns if c not in key]
    carried = [c for c in columns if c not in order]
    packed = [F.col(c).alias(f"o{i}") for i, c in enumerate(order)] + [F.col(c).alias(f"v{i}") for i, c in enumerate(carried)]
    best = df.repartition(*key).groupBy(*key).agg(F.max(F.struct(*packed)).alias("__best"))
    pick = {c: F.col("__best").getField(f"o{i}") for i, c in enumerate(order)}
    pick.update({c: F.col("__best").getField(f"v{i}") for i, c in enumerate(carried)})
    return best.select(*[F.col(k) for k in key], *[pick[c].alias(c) for c in columns])


def alone_and_shared(df: DataFrame, key: Sequence[Column | str]) -> tuple[DataFrame, DataFrame]:
    """``df`` in two parts: rows that have their ``key`` (columns or expressions) to themselves, and all others.

    What has to bring the rows of a key together is then needed for the second part only. Of the whole of ``df`` only
    hashes of the keys are shuffled; those that occur more than once are marked in a bitmap that goes to every task. As
    marks may coincide, a few rows of the second part are alone, too.
    """
    hashed = F.xxhash64(*key)
    at = F.shiftrightunsigned("__hash", 64 - MARK_BITS)
    word, bit = at.bitwiseAND(F.lit(4095)).cast("int"), at.bitwiseAND(F.lit(63)).cast("int")
    word = F.shiftright(word, 6)
    repeated = df.select(hashed.alias("__hash")).groupBy("__hash").agg(F.count(F.lit(1)).alias("rows")).filter("rows > 1")
    one = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    words = repeated.groupBy(F.shiftright(at, 12).alias("__block"), word.alias("word")).agg(F.bit_or(one).alias("bits"))
    held = words.groupBy("__block").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("held"))
    blocks = held.select("__block", F.transform(F.sequence(F.lit(0), F.lit(63)), lambda i: F.coalesce(F.try_element_at("held", i), F.lit(0).cast("long"))).alias("__bits"))
    told = df.withColumn("__hash", hashed).withColumn("__block", F.shiftright(at, 12)).join(F.broadcast(blocks), "__block", "left")
    shared = F.coalesce(F.getbit(F.get("__bits", word), bit) == 1, F.lit(False))
    return told.filter(~shared).select(df.columns), told.filter(shared).select(df.columns)
