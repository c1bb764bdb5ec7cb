"""Benchmark decontamination, in DataFrame operations only: short test items inside long documents.

Items and documents are compared by shingles of five words; a shorter item is one shingle of all its words.
An item counts as contained in a document if the document has at least a given share of the item's
distinct shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edulake.llm.sending import sendable
from edulake.sources.tables import read_table, spread, stored

SHINGLE = 5


def words_of(text: str) -> Column:
    """The words of a text: runs of letters and digits in lower case; NULL has none."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def windows(words: str, sizes: list[int]) -> Column:
    """``at, hash`` of the words from each word on, as many as each of ``sizes`` says; near the end there may be fewer."""

    def of(size: int) -> Column:
        return F.transform(words, lambda w, i: F.struct(i.alias("at"), F.xxhash64(w, *(F.get(words, i + k) for k in range(1, size))).alias("hash")))

    return F.concat(*[of(size) for size in sizes])


def item_shingles(items: DataFrame, key: str, text: str) -> DataFrame:
    """``item, shingle, size, hash, n``: the distinct shingles of each distinct item text, of ``size`` words each, and
    their number.

    ``item`` is a hash of the words, so texts listed twice are searched once. Items without words have no shingle.
    """
    words = items.select(words_of(text).alias("words")).filter(F.size("words") > 0).withColumn("size", F.least(F.size("words"), F.lit(SHINGLE)))
    runs = F.transform(F.sequence(F.lit(1), F.size("words") - F.col("size") + 1), lambda i: F.slice("words", i, F.col("size")))
    runs = words.select(F.xxhash64("words").alias("item"), "size", F.array_distinct(runs).alias("runs")).distinct()
    each = runs.select("item", "size", F.size("runs").alias("n"), F.explode("runs").alias("run"))
    return each.select("item", F.array_join("run", " ").alias("shingle"), "size", F.xxhash64(*(F.get("run", F.lit(k)) for k in range(SHINGLE))).alias("hash"), "n")


def item_sketches(shingles: DataFrame, least: float) -> DataFrame:
    """The MinHash sketch of each item: its ``m`` shingles of smallest hash, ``item, hash``.

    Items are partitioned by size, doubling from one to the next. A document with the share ``least`` of an
    item's shingles lacks at most the rest, so ``m`` is one more than the rest of the largest item in the
    partition: at least one shingle of the sketch must then be in the document, and no contained item is
    missed.
    """
    largest = F.pow(F.lit(2), F.floor(F.log2("n")) + 1) - 1
    m = (F.floor((1 - least) * largest + 1e-9) + 1).cast("int")
    hashes = shingles.groupBy("item").agg(F.max("n").alias("n"), F.sort_array(F.collect_set("hash")).alias("all"))
    return hashes.select("item", F.explode(F.slice("all", F.lit(1), m)).alias("hash"))


def contained_items(documents: DataFrame, items: DataFrame, least: float = 0.8, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """``key, item_key, containment`` of every document and test item it contains, ``containment`` from
    ``least`` to 1.

    Documents that share a shingle with an item's sketch are candidates; for these the exact share of the
    item's shingles is counted, word by word. Texts without words contain nothing and are contained nowhere. Other columns are not read; items listed twice, or with equal words, are each
    reported.
    """
    shingles = stored(item_shingles(items, item_key, item_text), "item-shingles")
    sketches = stored(item_sketches(shingles, least).select("hash").distinct(), "item-sketches")
    sizes = sorted(r[0] for r in shingles.select("size").distinct().collect()) or [SHINGLE]
    texts = documents.select(F.col(key).alias("doc"), F.col(text).alias("content"))
    seen = texts.select("doc", words_of("content").alias("words")).select("doc", F.explode(windows("words", sizes)["hash"]).alias("hash"))
    candidates = stored(seen.join(sendable(sketches), "hash").select("doc").distinct(), "leak-candidates")
    words = texts.join(sendable(candidates), "doc", "left_semi").select("doc", words_of("content").alias("words"))
    found = words.select("doc", "words", F.inline(windows("words", sizes))).join(sendable(shingles), "hash")
    same = F.array_join(F.slice("words", F.col("at") + 1, F.col("size")), " ") == F.col("shingle")
    shares = found.filter(same).groupBy("doc", "item", "n").agg(F.count_distinct("shingle").alias("common")).filter(F.col("common") >= least * F.col("n") - 1e-9)
    named = items.select(F.col(item_key).alias("name"), F.xxhash64(words_of(item_text)).alias("item")).distinct()
    return shares.join(named, "item").select(F.col("doc").alias(key), F.col("name").alias(item_key), (F.col("common") / F.col("n")).alias("containment"))


def document_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the share of it that is there."""
    documents = spread(read_table(spark, source_dir, "documents").select("doc_id", "text"), ["doc_id"])
    return contained_items(documents, read_table(spark, source_dir, "benchmark"))
