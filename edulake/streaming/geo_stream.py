"""Streaming validation of geography feed responses, with a quarantine table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edulake.sources.geo_feed import with_validity
from edulake.sources.tables import run_dir
from edulake.streaming.common import merge_writer, read_merged, run_until_caught_up, table_glob, table_stream

_QUARANTINE_SCHEMA = "response_id bigint, feed string, url string, status_code int, reason string"
_COUNTS_SCHEMA = "feed string, accepted bigint, rejected bigint, records bigint"


def start_validation(spark: SparkSession, responses: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None):
    """Start validating the response stream: rejected responses are merged into ``<out_dir>/quarantine``, one row
    each, and the counts per feed into ``<out_dir>/counts``. No state store is needed, as each table notes the
    last batch that it holds."""
    counted = ["accepted", "rejected", "records"]
    quarantine = merge_writer(f"{out_dir}/quarantine", checkpoint, ["response_id"], lambda rows: rows.dropDuplicates(["response_id"]))
    counts = merge_writer(f"{out_dir}/counts", checkpoint, ["feed"], lambda rows: rows.groupBy("feed").agg(*[F.sum(c).alias(c) for c in counted]), buckets=1)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        quarantine(batch.filter(~F.col("valid")).select("response_id", "feed", "url", "status_code", "reason"), batch_id)
        valid = F.col("valid")
        records = F.coalesce(F.sum(F.when(valid, F.json_array_length("body"))), F.lit(0)).cast("bigint")
        counts(batch.groupBy("feed").agg(F.count_if(valid).alias("accepted"), F.count_if(~valid).alias("rejected"), records.alias("records")), batch_id)
        batch.unpersist()

    writer = with_validity(responses).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def validation_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Accepted and rejected responses per feed, and the records of the accepted ones."""
    return read_merged(spark, f"{out_dir}/counts", T._parse_datatype_string(_COUNTS_SCHEMA))


def quarantined(spark: SparkSession, out_dir: str) -> DataFrame:
    """The rejected responses with the reason."""
    return read_merged(spark, f"{out_dir}/quarantine", T._parse_datatype_string(_QUARANTINE_SCHEMA))


def geo_stream_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate the feed responses as a stream; return accepted, rejected and records per feed."""
    base = run_dir(spark, "geo-stream")
    responses = table_stream(spark, table_glob(source_dir, "geo_responses"))
    run_until_caught_up(start_validation(spark, responses, base, f"{base}/checkpoint"))
    return validation_counts(spark, base)
