"""Exploration operators: filters, distinct listings, group counts, ordering and previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def null_rows(df: DataFrame, col: str) -> DataFrame:
    """The distinct whole rows in which ``col`` is NULL (NULL equals NULL when removing repeats)."""
    return df.filter(F.col(col).isNull()).distinct()


def filter_like(df: DataFrame, col: str, pattern: str) -> DataFrame:
    """Rows whose ``col`` matches the SQL ``LIKE`` pattern, sensitive to case and accents; NULL never matches."""
    return df.filter(F.col(col).like(pattern))


def codes_for_name(df: DataFrame, code: str, name: str, value: str) -> DataFrame:
    """The distinct ``(code, name)`` pairs whose name equals ``value`` exactly."""
    return df.filter(F.col(name) == F.lit(value)).select(code, name).distinct()


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """The distinct values or tuples of ``cols``; NULL is a value."""
    return df.select(*cols).distinct()


def row_count(df: DataFrame, where: Column | None = None, name: str = "rows") -> DataFrame:
    """One row: the number of rows, or of rows matching ``where``."""
    agg = F.count(F.lit(1)) if where is None else F.count_if(where)
    return df.agg(agg.alias(name))


def group_count(df: DataFrame, keys: Sequence[str], name: str = "qtde") -> DataFrame:
    """Rows per key, keeping the NULL group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def null_split(df: DataFrame, col: str) -> DataFrame:
    """Rows split by whether ``col`` is NULL: ``is_null``, ``rows``."""
    return df.groupBy(F.col(col).isNull().alias("is_null")).agg(F.count(F.lit(1)).alias("rows"))


def ambiguous_names(df: DataFrame, code: str, name: str) -> DataFrame:
    """Names carried by more than one distinct ``(code, name)`` pair: ``name``, ``cnt``.

    Counts distinct pairs rather than ``count(DISTINCT code)``, so a NULL code counts as one;
    a NULL name is a group too.
    """
    pairs = df.select(code, name).distinct()
    return pairs.groupBy(name).agg(F.count(F.lit(1)).alias("cnt")).filter(F.col("cnt") > 1)


def sort_rows(df: DataFrame, cols: Sequence[str], nulls_last: bool = False) -> DataFrame:
    """Sort ascending; NULL first (Spark's default) or last (the pandas default)."""
    return df.orderBy(*[F.col(c).asc_nulls_last() if nulls_last else F.col(c).asc_nulls_first() for c in cols])


def preview(df: DataFrame, n: int, order_by: Sequence[Column], position: str = "position") -> DataFrame:
    """The first ``n`` rows in a stated total order, numbered from 1.

    Spark plans ``orderBy().limit()`` as a top-k (``TakeOrderedAndProject``): each task keeps its
    own best ``n`` and only those reach the final merge.
    """
    top = df.orderBy(*order_by).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order_by)).alias(position), *df.columns)


def rarest_names(df: DataFrame, code: str, name: str, pattern: str, k: int) -> DataFrame:
    """The ``k`` names matching ``pattern`` with the fewest distinct ``(code, name)`` pairs.

    Output ``rank, <name>, cnt`` ordered by ``cnt``, then name by code point.
    """
    pairs = df.select(code, name).distinct().filter(F.col(name).like(pattern))
    counts = pairs.groupBy(name).agg(F.count(F.lit(1)).alias("cnt"))
    order = [F.col("cnt").asc(), F.col(name).asc_nulls_first()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), name, "cnt")
