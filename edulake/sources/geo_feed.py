"""The geography feed: validation of HTTP responses and parsing of their JSON arrays.

Responses are rows (``response_id, feed, url, requested_at, status_code, body``). Validation and
parsing are built-in expressions (``from_json``), so
the driver never holds a payload.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: Reader options: texts of any length within a body, and only what the JSON standard allows.
WHOLE = {"maxStringLen": str(2**31 - 1), "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def rejection_reason(status_col: str = "status_code", body_col: str = "body") -> Column:
    """Why a response cannot be loaded, or NULL when it can.

    ``status``: the HTTP status is not 200; ``unparsable``: the body is NULL or not complete JSON;
    ``not_array``: the body parses but is not an array of objects (an empty array is valid).
    """
    body = F.col(body_col)
    # an array of the body and its hash has exactly these two elements only if the body is one complete value
    mark = F.xxhash64(body).cast("string")
    parsed = F.from_json(F.concat(F.lit("["), body, F.lit(',"'), mark, F.lit('"]')), "array<string>", WHOLE)
    complete = (F.size(parsed) == 2) & (F.get(parsed, F.lit(1)) == mark)
    # elements other than objects, null included, read as NULL or fail the whole array
    elements = F.from_json(body, "array<struct<id:string>>", WHOLE)
    is_array_of_objects = body.rlike(r"^\s*\[") & F.coalesce(F.forall(elements, lambda x: x.isNotNull()), F.lit(False))
    status = F.col(status_col)
    return (
        F.when(status.isNull() | (status != F.lit(200)), F.lit("status"))
        .when(~F.coalesce(complete, F.lit(False)), F.lit("unparsable"))
        .when(~is_array_of_objects, F.lit("not_array"))
    )


def with_validity(responses: DataFrame) -> DataFrame:
    """Add ``reason`` (see :func:`rejection_reason`) and ``valid`` to each response."""
    return responses.withColumn("reason", rejection_reason()).withColumn("valid", F.col("reason").isNull())


def latest_valid(responses: DataFrame, by: Sequence[str], what: str) -> DataFrame:
    """Per group ``by`` the valid response with the latest ``requested_at`` (ties: larger ``response_id``).

    Output: ``by`` columns, ``response_id``, ``requested_at``, ``body``. A group without a valid
    response fails the job when the rows are computed (``raise_error``), so nothing downstream is
    written from a failed fetch. An empty ``by`` treats all responses as one group.
    """
    v = with_validity(responses)
    candidate = F.when(F.col("valid"), F.struct("requested_at", "response_id", "body"))
    grouped = v.groupBy(*by) if by else v.groupBy()
    best = grouped.agg(F.max(candidate).alias("best"))
    subject = F.concat_ws("/", *[F.col(b).cast("string") for b in by]) if by else F.lit("the feed")
    label = F.concat(F.lit(f"no valid {what} response for "), subject)
    checked = F.when(F.col("best").isNull(), F.raise_error(label)).otherwise(F.col("best"))
    return best.select(*by, checked.alias("best")).select(
        *by,
        F.col("best.response_id").alias("response_id"),
        F.col("best.requested_at").alias("requested_at"),
        F.col("best.body").alias("body"),
    )


def ranked_valid(responses: DataFrame, by: Sequence[str]) -> DataFrame:
    """Valid responses numbered per group ``by`` from the latest (``rank`` 1) backwards."""
    v = with_validity(responses).filter(F.col("valid"))
    w = Window.partitionBy(*by).orderBy(F.col("requested_at").desc(), F.col("response_id").desc())
    return v.withColumn("rank", F.row_number().over(w))


def json_records(df: DataFrame, body_col: str, record: T.StructType, keep: Sequence[str] = ()) -> DataFrame:
    """One row per element of the JSON array in ``body_col``, read under the declared ``record`` schema.

    Unknown keys are dropped, missing keys and JSON null give NULL, numbers in text fields become
    their text and escapes are decoded. ``keep`` columns of the response ride along.
    """
    parsed = F.from_json(F.col(body_col), T.ArrayType(record), WHOLE)
    return df.select(*keep, F.explode(parsed).alias("__r")).select(*keep, "__r.*")
