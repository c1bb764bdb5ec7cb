"""Ranked lexical search of a corpus: documents by the weights of the terms that they share with a query."""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edulake.llm.inverted_index import MOST_DOCS, STORED, Best, Shard, search
from edulake.llm.textbytes import LOWER, map_texts, pieces, span_hashes, text_bytes, word_spans
from edulake.sources.tables import read_table, spread, stored

#: Postings of a shard, and documents read at a time: what a task holds in memory.
MOST_POSTINGS = 2_000_000
STEP = 4096

#: Terms of all queries that are sent to every task at once; more queries are searched in several blocks.
SENT_TERMS = 1_000_000


def postings(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Number of terms of each text; then, for each text and term in it: the term's hash, the text, its frequency.

    Terms are runs of digits, ASCII letters and characters beyond ASCII; only A-Z are lower-cased.
    """
    data, starts = text_bytes(column)
    data = LOWER[data]
    begin, end = word_spans(data, starts)
    text = np.searchsorted(starts, begin, side="right") - 1
    terms, which = np.unique(span_hashes(data, begin, end), return_inverse=True)
    pair, times = np.unique(text * max(1, len(terms)) + which, return_counts=True)
    text_of, which = np.divmod(pair, max(1, len(terms)))
    return np.bincount(text, minlength=len(column)), terms[which], text_of, times


def index(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """An inverted index of all whole texts: one row for each shard, with ``n_docs`` and ``n_terms`` of the texts
    that hold a term.

    ``key`` must be an integer; rows without one are left out. NULL and empty texts have no terms. Terms are known
    by 64-bit hashes.
    """

    def shards(batches):
        def shard() -> pa.RecordBatch:
            lengths = np.concatenate([h[1] for h in held])
            before = np.cumsum([0, *(len(h[1]) for h in held)])
            docs = np.concatenate([h[3] + n for h, n in zip(held, before)])
            own = Shard.build(np.concatenate([h[0] for h in held]), lengths, np.concatenate([h[2] for h in held]), docs, np.concatenate([h[4] for h in held]))
            row = {"n_docs": int((lengths > 0).sum()), "n_terms": int(lengths.sum())} | own.packed()
            return pa.RecordBatch.from_pylist([row], schema=pa.schema([("n_docs", pa.int64()), ("n_terms", pa.int64()), *((p, pa.binary()) for p in STORED)]))

        held: list[tuple] = []
        for batch in batches:
            ids, column = batch.column(0).to_numpy(zero_copy_only=False), batch.column(1)
            steps = [(a, min(a + STEP, end)) for at, end in pieces(column) for a in range(at, end, STEP)]
            for at, end in steps:
                held.append((ids[at:end], *postings(column.slice(at, end - at))))
                if sum(len(h[2]) for h in held) > MOST_POSTINGS or sum(len(h[0]) for h in held) + STEP > MOST_DOCS:
                    yield shard()
                    held = []
        if held:
            yield shard()

    rows = documents.filter(F.col(key).isNotNull()).select(F.col(key).cast("bigint"), text)
    return rows.mapInArrow(shards, "n_docs bigint, n_terms bigint, " + ", ".join(f"{p} binary" for p in STORED))


def query_terms(queries: DataFrame, key: str, text: str) -> DataFrame:
    """``key, terms, times``: the hashed terms of each query and how often each stands in it."""

    def count(column: pa.Array) -> dict[str, object]:
        _, terms, text_of, times = postings(column)
        offsets = pa.array(np.searchsorted(text_of, np.arange(len(column) + 1)), pa.int32())
        return {name: pa.ListArray.from_arrays(offsets, pa.array(values.astype(np.int64))) for name, values in {"terms": terms.view(np.int64), "times": times}.items()}

    return map_texts(queries.select(key, text), count, f"`{key}` {dict(queries.dtypes)[key]}, terms array<bigint>, times array<bigint>")


def document_frequencies(shards: DataFrame, terms: np.ndarray) -> np.ndarray:
    """In how many documents of the index each of the hashed ``terms`` stands."""
    sent = shards.sparkSession.sparkContext.broadcast(terms)

    def count(batches):
        total = np.zeros(len(sent.value), np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                shard = Shard.unpacked({p: row.get(p, b"") for p in STORED})
                at = shard.find(sent.value)
                total[at >= 0] += shard.document_counts(at[at >= 0])
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["term", "df"])

    # the lists themselves are not needed to count them
    counted = shards.select("terms", "first", "size").mapInArrow(count, "term bigint, df bigint").groupBy("term").agg(F.sum("df").alias("df")).toArrow()
    out = np.zeros(len(terms), np.int64)
    out[counted["term"].to_numpy()] = counted["df"].to_numpy()
    return out


def ranked(queries: DataFrame, documents: DataFrame, most: int = 20, key: str = "doc_id", text: str = "text", query_key: str = "item_id", query_text: str = "text") -> DataFrame:
    """``query_key, rank, doc_id, score``: the ``most`` highest-scoring documents of each query, best first.

    A term that stands in few documents weighs more, further occurrences in a document add ever less, and long
    documents score lower than short ones. Equal scores go by the smaller ``doc_id``. Only documents that
    share a term of some weight with the query are listed. Of several queries with one key that with the smallest text
    counts. Queries of any number are searched in blocks that fit into a task.
    """
    shards = stored(index(documents, key, text), "text-index")
    total = shards.agg(F.sum("n_docs").alias("docs"), F.sum("n_terms").alias("terms")).first()
    asked = queries.groupBy(query_key).agg(F.min(query_text).alias("__text"))
    asked = stored(query_terms(asked, query_key, "__text").filter(F.size("terms") > 0), "query-terms")
    blocks = -(-(asked.agg(F.sum(F.size("terms"))).first()[0] or 0) // SENT_TERMS)
    kind = dict(queries.dtypes)[query_key]
    if not total.terms or not blocks:
        return queries.sparkSession.createDataFrame([], f"`{query_key}` {kind}, rank int, doc_id bigint, score bigint")
    parts = [found_in(shards, asked.filter(F.pmod(F.xxhash64(query_key), F.lit(blocks)) == i), query_key, kind, total.docs, total.terms, most) for i in range(blocks)]
    order = Window.partitionBy(query_key).orderBy(F.col("score").desc(), "doc_id")
    merged = reduce(DataFrame.union, parts).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)
    return merged.select(query_key, "rank", "doc_id", "score")


def found_in(shards: DataFrame, asked: DataFrame, query_key: str, kind: str, n_docs: int, n_terms: int, most: int) -> DataFrame:
    """The best documents of every task's shards for the queries ``asked``, which each task holds in memory."""
    table = asked.toArrow().combine_chunks()
    names = table[query_key].combine_chunks() if table.num_rows else pa.array([])
    lists = [(np.array(t, np.int64).view(np.uint64), np.array(n, np.int64)) for t, n in zip(table["terms"].to_pylist(), table["times"].to_pylist())]
    terms = np.unique(np.concatenate([t for t, _ in lists])) if lists else np.zeros(0, np.uint64)
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in document_frequencies(shards, terms).tolist()], np.int64)
    sent = asked.sparkSession.sparkContext.broadcast((names, [(t, n * weight[np.searchsorted(terms, t)]) for t, n in lists]))

    def norm_of(lengths: np.ndarray) -> np.ndarray:
        return 75 + 25 * lengths * n_docs // n_terms

    def scan(batches):
        names, lists = sent.value
        best = [Best(most) for _ in lists]
        for batch in batches:
            for row in batch.to_pylist():
                shard = Shard.unpacked(row)
                norms = norm_of(shard.lengths)
                for (terms, weights), own in zip(lists, best):
                    search(shard, norms, norm_of, terms, weights, own)
        which = np.repeat(np.arange(len(best)), [len(b.ids) for b in best])
        ids, scores = (np.concatenate([np.zeros(0, np.int64), *(getattr(b, part) for b in best)]) for part in ("ids", "scores"))
        yield pa.RecordBatch.from_arrays([names.take(pa.array(which)), pa.array(ids), pa.array(scores)], [query_key, "doc_id", "score"])

    return shards.select(*STORED).mapInArrow(scan, f"`{query_key}` {kind}, doc_id bigint, score bigint")


def benchmark_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents that resemble each benchmark item most, to see where it may come from."""
    documents = spread(read_table(spark, source_dir, "documents"), ["doc_id"])
    return ranked(read_table(spark, source_dir, "benchmark"), documents)
