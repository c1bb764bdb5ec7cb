"""When a table may go to every task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of a few numbers or short strings that are sent to every task at most.
MOST_ROWS = 1_000_000


def sendable(rows: DataFrame, most: int = MOST_ROWS) -> DataFrame:
    """``rows``, which must be stored and narrow, marked for a broadcast join if there are at most ``most``.

    A larger table stays unmarked and Spark joins it by a shuffle, with the same result.
    """
    return F.broadcast(rows) if rows.count() <= most else rows
