"""Joins on the latest version before a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of_join(rows: DataFrame, versions: DataFrame, key: str, time: str, since: str, early: str | None = None, splits: int = 16) -> DataFrame:
    """``rows`` with the columns of the latest of ``versions`` whose ``since`` is not after their ``time``.

    Both have a column ``key``. With ``early``, rows before the first version take that one and are marked in a
    column of this name (NULL without any version). Rows without a match stay, with NULLs. Of versions with equal key and
    ``since`` one counts, the largest by their columns in order.

    Both sides are sorted together by time and the last version is carried forward. The rows of a key are dealt
    over ``splits`` groups, each with all versions of the key, so a key with most rows is no task's alone;
    there should be far fewer versions than rows.
    """
    kept = [c for c in versions.columns if c not in (key, since)]
    version = F.struct(F.col(since).alias("since"), *[F.col(c).alias(f"v{i}") for i, c in enumerate(kept)])
    right = versions.filter(F.col(key).isNotNull()).select(F.col(key).alias("key"), F.explode(F.sequence(F.lit(0), F.lit(splits - 1))).alias("part"), F.col(since).alias("at"), version.alias("version"), F.lit(None).cast(rows.schema).alias("row"))
    row = F.struct(*[F.col(c) for c in rows.columns])
    left = rows.select(F.col(key).alias("key"), F.pmod(F.xxhash64(*_plain(rows)), F.lit(splits)).cast("int").alias("part"), F.col(time).alias("at"), F.lit(None).cast(right.schema["version"].dataType).alias("version"), row.alias("row"))
    together = Window.partitionBy("key", "part").orderBy("at", F.col("row").isNotNull(), "version")
    found = F.last("version", ignorenulls=True).over(together.rowsBetween(Window.unboundedPreceding, 0))
    first = F.first("version", ignorenulls=True).over(together.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    joined = right.union(left).select("row", found.alias("found"), *([first.alias("first")] if early else [])).filter(F.col("row").isNotNull())
    taken = F.coalesce("found", "first") if early else F.col("found")
    marked = [F.when(taken.isNotNull(), F.col("found").isNull()).alias(early)] if early else []
    return joined.select("row.*", *[taken.getField(f"v{i}").alias(c) for i, c in enumerate(kept)], *marked)


def _plain(rows: DataFrame) -> list[str]:
    """Columns that can be hashed."""
    return [c for c, kind in rows.dtypes if "map<" not in kind and "variant" not in kind]
