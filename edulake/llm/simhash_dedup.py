"""Near-duplicate texts by SimHash fingerprints, searched with BK-trees."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from edulake.llm.bk_forest import BkForest, merge_labels
from edulake.llm.textbytes import map_texts
from edulake.operators.graph import connected_components
from edulake.sources.tables import read_table, spread, stored

SEED = 42
LANES = np.uint64(0x0101010101010101)


def fingerprints(texts: list[bytes], words: int = 3) -> np.ndarray:
    """The 64-bit SimHash of each text over all its shingles of ``words`` words, repeats included.

    Words are what stands between ASCII white space, ASCII capitals as small letters. A text of fewer words is
    one shingle; one without a word has fingerprint 0. A bit is set if over half the shingles' hashes have it.
    """
    hashes, counts = [], np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts):
        found = text.lower().split()
        if found:
            runs = map(b" ".join, zip(*(found[k:] for k in range(words)))) if len(found) > words else [b" ".join(found)]
            hashes.append(np.fromiter(map(xxh64_intdigest, runs, repeat(SEED)), np.uint64))
            counts[i] = len(hashes[-1])
    out = np.zeros(len(texts), np.uint64)
    if not hashes:
        return out
    every, used = np.concatenate(hashes), np.flatnonzero(counts)
    begin = np.cumsum(counts[used]) - counts[used]
    # eight counters share one integer, each a byte wide: they are added over runs of at most 255 hashes
    blocks = -(-counts[used] // 255)
    first = np.cumsum(blocks) - blocks
    starts = np.repeat(begin - 255 * first, blocks) + 255 * np.arange(blocks.sum())
    for shift in range(8):
        lanes = np.add.reduceat((every >> np.uint64(shift)) & LANES, starts).view(np.uint8).reshape(-1, 8)
        totals = np.add.reduceat(lanes.astype(np.int64), first)
        out[used] |= ((2 * totals > counts[used][:, None]).astype(np.uint64) << np.arange(shift, 64, 8, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
    return out


def block_keys(fingerprint: str, radius: int) -> Column:
    """For each pair of bit blocks a code of both blocks' bits.

    There are two blocks more than ``radius``, so fingerprints at most ``radius`` bits apart agree in two
    blocks at least and share a key.
    """
    edges = [64 * i // (radius + 2) for i in range(radius + 3)]
    blocks = [F.shiftrightunsigned(fingerprint, a).bitwiseAND(F.lit((1 << (b - a)) - 1)) for a, b in zip(edges, edges[1:])]
    pairs = [(i, j) for i in range(len(blocks)) for j in range(i)]
    return F.array(*(F.xxhash64(F.lit(n), blocks[i], blocks[j]) for n, (i, j) in enumerate(pairs)))


def link_fingerprints(known: DataFrame, radius: int, shard: int = 4096) -> DataFrame:
    """Links ``a, b`` between the ids of fingerprints at most ``radius`` bits apart.

    ``known`` has distinct ``fingerprint`` values, each with an ``id``. Within a task, links that join ids
    already joined are left out, so their number stays below that of the rows. Fingerprints that share a key
    are searched in BK-trees of about ``shard`` codes: a larger group is split over several trees, which go to
    different tasks, and all its codes visit each of them.
    """
    keys = known.select("id", "fingerprint", F.explode(block_keys("fingerprint", radius)).alias("key"))
    shared = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    trees = F.ceil(F.col("n") / shard).cast("int")
    visits = (
        keys.join(shared, "key")
        .select("key", "id", "fingerprint", trees.alias("trees"), F.explode(F.sequence(F.lit(0), trees - 1)).alias("tree"))
        .select("key", "tree", (F.col("tree") != F.pmod(F.xxhash64("fingerprint"), "trees")).alias("guest"), "fingerprint", "id")
    )

    def search(batches):
        kept = None
        for batch in batches:
            table = pa.table(batch) if kept is None else pa.concat_tables([kept, pa.table(batch)])
            key, tree, guest, code, ids = (table.column(i).to_numpy() for i in range(5))
            code = code.view(np.uint64)
            group = np.cumsum(np.append(False, (key[1:] != key[:-1]) | (tree[1:] != tree[:-1])))
            host = np.flatnonzero(~guest)
            _, within = np.unique(group[host], return_inverse=True)
            forest = BkForest(code[host], within)
            # a group's hosts come first, so every group here has a tree unless it has guests only
            asked = np.flatnonzero(np.isin(group, group[host]))
            asked = asked[asked >= (0 if kept is None else len(kept))]
            labels = np.arange(len(code))
            for a, b in forest.search(code[asked], np.searchsorted(np.unique(group[host]), group[asked]), radius):
                labels = merge_labels(labels, asked[a], host[b])
            moved = np.flatnonzero(labels != np.arange(len(labels)))
            yield pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[labels[moved]])], ["a", "b"])
            kept = table.filter(pa.array((group == group[-1]) & ~guest)) if len(code) else None

    rows = visits.repartition("key", "tree").sortWithinPartitions("key", "tree", "guest")
    return rows.mapInArrow(search, "a long, b long")


def near_duplicates(documents: DataFrame, words: int = 3, radius: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, fingerprint, component_id`` of every text.

    ``fingerprint`` is the SimHash over shingles of ``words`` words, as 16 hexadecimal digits. Texts whose
    fingerprints differ in at most ``radius`` bits are linked; ``component_id`` is the smallest key (an
    integer) reachable over links, the text's own included. A NULL text counts as empty; texts without words
    all have fingerprint 0 and are linked like others. Other columns of ``documents`` are not read.

    Equal fingerprints are searched once, so groups of copies cost nothing beyond their first.
    """

    def score(column: pa.Array) -> dict[str, object]:
        return {"fingerprint": fingerprints([t or b"" for t in column.cast(pa.large_binary()).to_pylist()], words).view(np.int64)}

    rows = stored(map_texts(documents.select(F.col(key).cast("long").alias(key), text), score, f"`{key}` long, fingerprint long"), "fingerprints")
    known = rows.groupBy("fingerprint").agg(F.min(key).alias("id"))
    groups = connected_components(link_fingerprints(known, radius), "a", "b")
    named = known.join(groups, F.col("id") == F.col("node"), "left").select(F.col("fingerprint").alias("code"), F.coalesce("component", "id").alias("component_id"))
    return rows.join(named, F.col("fingerprint") == F.col("code")).select(key, F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def document_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint every document over three-word shingles and group those at most three bits apart."""
    return near_duplicates(spread(read_table(spark, source_dir, "documents"), ["doc_id"]))
