"""Near-duplicate embeddings by a pigeonhole join over blocks of rotated coordinates.

Unit vectors of cosine ``c`` are at squared distance ``2 - 2c``. That distance is the sum of the
distances within blocks of coordinates, whatever the rotation, so two vectors within a total
budget are within its own share of the budget in at least one block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edulake.llm.bk_forest import merge_labels
from edulake.operators.graph import connected_components
from edulake.sources.tables import read_table, stored

BLOCKS = 4

#: Vectors that the rotation is learned from, at most about; any rotation gives the same result.
SAMPLE = 4000

#: Vectors of one range that are compared by one task with as many others.
TILE = 1024

#: Allowance for rounding, far above it and far below any budget.
SLACK = 1e-9


def learn_rotation(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A rotation to principal axes dealt out to the blocks in turn, and each block's share of the spread.

    So every block begins with an axis of large spread, along which its range join separates best.
    """
    size = vectors.shape[1]
    spread, axes = np.linalg.eigh(vectors.T @ vectors / max(1, len(vectors)) + 1e-9 * np.eye(size))
    order = np.argsort(-spread, kind="stable")
    dealt = [order[b::BLOCKS] for b in range(min(BLOCKS, size))]
    share = np.array([spread[d].sum() for d in dealt])
    return axes[:, np.concatenate(dealt)], share / share.sum()


def block_edges(size: int) -> np.ndarray:
    """Where each block begins among ``size`` rotated coordinates, and where the last one ends."""
    return np.cumsum([0, *(len(range(b, size, BLOCKS)) for b in range(min(BLOCKS, size)))])


def compare(left: np.ndarray, right: np.ndarray, block: int, budgets: np.ndarray, rotation: np.ndarray, cosine: float, rows: int = 32):
    """Yield pairs (places in ``left`` and ``right``) whose cosine reaches ``cosine`` and whose first block
    within budget is ``block``.

    Candidates are those within budget in this block. As a pair may be within budget in several blocks, only
    the first one reports it.
    """
    edges = block_edges(left.shape[1])
    own = slice(edges[block], edges[block + 1])
    x, y = left @ rotation, right @ rotation
    norm = (y[:, own] ** 2).sum(axis=1)
    for begin in range(0, len(x), rows):
        part = x[begin : begin + rows, own]
        a, b = np.nonzero((part**2).sum(axis=1)[:, None] + norm - 2 * part @ y[:, own].T <= budgets[block] + SLACK)
        a += begin
        near = np.einsum("ij,ij->i", left[a], right[b]) >= cosine
        a, b = a[near], b[near]
        if len(a):
            inside = np.add.reduceat((x[a] - y[b]) ** 2, edges[:-1], axis=1) <= budgets + SLACK / 2
            first = inside.argmax(axis=1) == block
            yield a[first], b[first]


def unit_vectors(column: pa.Array) -> np.ndarray:
    """Rows of a list column of equal lengths as unit vectors in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    vectors = column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True))


def rotations(known: DataFrame, vector: str) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """For each length of vectors, the rotation learned from a sample of about ``SAMPLE`` of them."""
    counts = {r["size"]: r["n"] for r in known.groupBy(F.size(vector).alias("size")).agg(F.count(F.lit(1)).alias("n")).collect()}
    found = {}
    for size, n in counts.items():
        chosen = known.filter((F.size(vector) == size) & (F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < F.lit(min(1.0, SAMPLE / n) * (1 << 30))))
        sample = chosen.select(vector).toArrow().column(0)
        found[size] = learn_rotation(unit_vectors(sample) if len(sample) else np.zeros((0, size)))
    return found


def link_vectors(known: DataFrame, cosine: float) -> DataFrame:
    """``a, b, links`` for vectors of the same ``kind`` whose cosine is at least ``cosine``.

    ``known`` has distinct vectors ``id, kind, vector, n``, where ``n`` says how many rows have this one. Per
    task and vector ``a`` there is a row with the number of ``links`` found there, copies counted, and some
    ``b`` that it is connected to; over all tasks these connect what all links would.

    Within a block, vectors in range lie in the same or in neighbouring bins along its first axis, so each
    vector goes to its own bin and, as a guest, to the next one. A full bin is dealt out in tiles.
    """
    sent = known.sparkSession.sparkContext.broadcast((rotations(known, "vector"), 2 - 2 * cosine))

    def place(batches):
        for batch in batches:
            turn, budget = sent.value
            sizes = pa.compute.list_value_length(batch.column(2)).to_numpy(zero_copy_only=False)
            for size in np.unique(sizes):
                rows = batch.filter(pa.array(sizes == size))
                rotation, share = turn[size]
                turned = unit_vectors(rows.column(2)) @ rotation
                for block, at in enumerate(block_edges(size)[:-1]):
                    bins = np.floor(turned[:, at] / np.sqrt(budget * share[block] + SLACK)).astype(np.int64)
                    for guest in (0, 1):
                        columns = [np.full(len(rows), int(size)), np.full(len(rows), block), bins + guest, np.full(len(rows), bool(guest))]
                        yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), *map(pa.array, columns)], ["id", "kind", "size", "block", "bin", "guest"])

    kind = dict(known.dtypes)["kind"]
    bin_key = ["kind", "size", "block", "bin"]
    placed = stored(known.select("id", "kind", "vector").mapInArrow(place, f"id long, kind {kind}, size long, block long, bin long, guest boolean"), "vector-bins")
    full = placed.groupBy(*bin_key).agg(F.ceil(F.count(F.lit(1)) / TILE).cast("int").alias("parts"), F.min("guest").alias("idle")).filter("not idle")
    own = F.pmod(F.xxhash64("id"), "parts").cast("int")
    tiles = placed.join(full, bin_key).withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    tiles = tiles.select("id", *bin_key, "guest", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))

    def match(table: pa.Table) -> pa.Table:
        turn, budget = sent.value
        size, block, low, high = (table.column(c)[0].as_py() for c in ("size", "block", "low", "high"))
        rotation, share = turn[size]
        vectors, ids, guest, part, n = unit_vectors(table.column("vector")), *(table.column(c).to_numpy() for c in ("id", "guest", "own", "n"))
        left, right = np.flatnonzero(part == low), np.flatnonzero(part == high)
        links, labels = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for a, b in compare(vectors[left], vectors[right], block, budget * share, rotation, cosine):
            a, b = left[a], right[b]
            fresh = ~(guest[a] & guest[b]) & ((a < b) | (low != high))
            a, b = a[fresh], b[fresh]
            links += np.bincount(a, n[b], len(ids)).astype(np.int64) + np.bincount(b, n[a], len(ids)).astype(np.int64)
            labels = merge_labels(labels, a, b)
        found = np.flatnonzero(links)
        return pa.table({"a": ids[found], "b": ids[labels[found]], "links": links[found]})

    rows = tiles.join(known.select("id", "vector", "n"), "id")
    return rows.groupBy(*bin_key, "low", "high").applyInArrow(match, "a long, b long, links long")


def near_duplicates(embeddings: DataFrame, cosine: float = 0.93, key: str = "vec_id", vector: str = "embedding", kind: str = "label") -> DataFrame:
    """``key, n_links, component_id, kept`` of every row.

    Rows link if they have the same ``kind``, not NULL, and vectors of equal length whose cosine is at least
    ``cosine``. ``n_links`` counts the other rows linked directly, ``component_id`` is the smallest key (a
    unique integer) reachable over links, the row's own included, and ``kept`` says whether that is the row
    itself. Vectors that are NULL, empty or zero, or hold a NULL, NaN or infinite component, link with
    nothing. Other columns are not read.

    Equal vectors are compared once, with the number of rows that have them.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    usable = F.col(kind).isNotNull() & F.coalesce(finite, F.lit(False)) & F.coalesce(F.exists(vector, lambda x: x != 0), F.lit(False))
    rows = embeddings.select(F.col(key).cast("long").alias("row"), F.when(usable, F.col(kind)).alias("kind"), F.col(vector).alias("vector"))
    known = stored(rows.filter("kind is not null").groupBy("kind", "vector").agg(F.min("row").alias("id"), F.count(F.lit(1)).alias("n")), "vectors")
    links = stored(link_vectors(known, cosine), "vector-links")
    counts = links.groupBy("a").agg(F.sum("links").alias("links"))
    groups = connected_components(links, "a", "b")
    named = known.join(counts, F.col("id") == F.col("a"), "left").join(groups, F.col("id") == F.col("node"), "left")
    named = named.select("kind", "vector", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    component = F.coalesce("component_id", "row")
    return rows.join(named, ["kind", "vector"], "left").select(F.col("row").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("row")).alias("kept"))


def embedding_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group the embeddings of each label that have a cosine of at least 0.93."""
    return near_duplicates(read_table(spark, source_dir, "embeddings"))
