"""Streaming tracking of the archive link offered by each portal URL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edulake.plans.portal import first_links
from edulake.sources.tables import run_dir
from edulake.streaming.common import largest, merge_writer, read_merged, run_until_caught_up, table_glob, table_stream, use_rocksdb_state

_LATEST_SCHEMA = "url string, best struct<fetched_at:timestamp_ntz,page_id:bigint,href:string>"


def start_link_tracking(spark: SparkSession, pages: DataFrame, table_dir: str, checkpoint: str, trigger: dict | None = None):
    """Start tracking, per URL, the most recent fetch (``fetched_at``, then ``page_id``) that offers
    an archive link. Fetches without a link never enter the state, so they cannot remove a link."""
    use_rocksdb_state(spark)
    links = first_links(pages).select("url", F.struct("fetched_at", "page_id", "href").alias("best"))
    state = links.groupBy("url").agg(F.max("best").alias("best"))
    writer = state.writeStream.outputMode("update").foreachBatch(merge_writer(table_dir, checkpoint, ["url"], largest("url", "best"))).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def tracked_links(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per URL the link of its latest fetch that offered one."""
    best = read_merged(spark, table_dir, T._parse_datatype_string(_LATEST_SCHEMA))
    return best.select("url", "best.page_id", "best.fetched_at", "best.href")


def portal_link_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the fetched portal pages; return per URL the link of its latest fetch offering one."""
    base = run_dir(spark, "portal-stream")
    pages = table_stream(spark, table_glob(source_dir, "portal_pages"))
    run_until_caught_up(start_link_tracking(spark, pages, f"{base}/links", f"{base}/checkpoint"))
    return tracked_links(spark, f"{base}/links")
