"""Alignment of two tokenizers: which tokens of one cover the same bytes as which of the other.

A column of texts is aligned at once, in Arrow and numpy: token lists are flattened, the byte at which each
token ends is a cumulative sum within its text, and a hash join of both tokenizers on text and end finds the
places where both end a token.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edulake.llm.bpe_codec import Codec
from edulake.llm.bpe_vocabulary import parse, read_source
from edulake.llm.piece_codec import codec as piece_codec
from edulake.llm.piece_model import read_model
from edulake.llm.textbytes import map_texts, ranges, text_bytes
from edulake.sources.tables import read_table, spread, stored

#: Pairs of tokens whose counts may go to every task, at some 20 bytes each; the rarer ones are joined by a shuffle.
SENT_PAIRS = 1_000_000

#: Tokens of a group from which on repeated ones are counted rather than listed.
LARGE_GROUP = 64

#: What stands behind a token in the text form of groups.
SIGNS = ",|;"


@lru_cache(maxsize=1)
def tokenizers(vocabulary: str, model: bytes) -> tuple:
    """Both tokenizers, and the text of every token id with each sign behind it."""
    first, second = Codec(parse(vocabulary)), piece_codec(model)
    most = max(len(first.length), len(second.length))
    return first, second, pa.array([f"{i}{sign}" for i in range(most) for sign in [*SIGNS, ""]], pa.large_string())


def token_bytes(ids: np.ndarray, place: np.ndarray, length: np.ndarray, data: np.ndarray) -> np.ndarray:
    """The bytes of the tokens, back to back."""
    return data[ranges(place[ids], length[ids])[0]]


def ends(tokens: pa.ListArray, length: np.ndarray) -> pa.Table:
    """For every token its text with the byte at which it ends there, as one key, and its place among all tokens."""
    flat, parent = pc.list_flatten(tokens), pc.list_parent_indices(tokens)
    run = pc.cumulative_sum(pc.take(pa.array(length), flat))
    before = pc.take(pa.concat_arrays([pa.array([0], run.type), run]), tokens.offsets)
    end = pc.subtract(run, pc.take(before, parent))
    return pa.table({"end": pc.add(pc.shift_left(parent.cast(pa.int64()), 40), end), "at": pa.array(np.arange(len(flat)))})


def counted(group: np.ndarray, ids: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Groups, ids and numbers of tokens, in order of groups; in large groups each id comes once."""
    large = size[group] > LARGE_GROUP
    if not large.any():
        return group, ids, np.ones(len(ids), np.int64)
    both, times = np.unique(np.stack([group[large], ids[large]]), axis=1, return_counts=True)
    group, ids, times = np.append(group[~large], both[0]), np.append(ids[~large], both[1]), np.append(np.ones((~large).sum(), np.int64), times)
    order = np.argsort(group, kind="stable")
    return group[order], ids[order], times[order]


def as_lists(values: object, offsets: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, kind))


def aligned(column: pa.Array, vocabulary: str, model: bytes) -> dict[str, object]:
    """The alignment of every text of a column; see ``align``."""
    first, second, names = tokenizers(vocabulary, model)
    data, starts = text_bytes(column)
    texts = [" " + (t or "") for t in column.to_pylist()]
    a_lists = first.encoding.encode_ordinary_batch(texts, num_threads=1)
    a, a_at = np.fromiter(chain.from_iterable(a_lists), np.int64), np.cumsum([0, *map(len, a_lists)])
    b, b_at, _, _ = second.encode(column)

    # a text whose bytes the tokens do not give back is left without tokens
    a_bytes, b_bytes = token_bytes(a, first.begin, first.length, first.bytes).tobytes(), token_bytes(b, second.place, second.length, second.surface).tobytes()
    a_ends, b_ends = np.append(0, np.cumsum(first.length[a]))[a_at].tolist(), np.append(0, np.cumsum(second.length[b]))[b_at].tolist()
    raw = [t.encode() for t in texts]
    whole = np.array([len(t) > 1 and t == a_bytes[i:j] == b_bytes[k:m] for t, i, j, k, m in zip(raw, a_ends, a_ends[1:], b_ends, b_ends[1:])], bool)
    n_a, n_b = np.diff(a_at) * whole, np.diff(b_at) * whole
    a, b = a[np.repeat(whole, np.diff(a_at))], b[np.repeat(whole, np.diff(b_at))].astype(np.int64)
    a_at, b_at = np.append(0, np.cumsum(n_a)), np.append(0, np.cumsum(n_b))

    common = ends(as_lists(a, a_at, pa.int64()), first.length).join(ends(as_lists(b, b_at, pa.int64()), second.length), "end", join_type="inner", right_suffix="_b", use_threads=False)
    a_last, b_last = np.sort(common["at"].to_numpy()), np.sort(common["at_b"].to_numpy())
    a_size, b_size = np.diff(a_last, prepend=-1), np.diff(b_last, prepend=-1)
    a_group, b_group = np.repeat(np.arange(len(a_size)), a_size), np.repeat(np.arange(len(b_size)), b_size)
    n_groups = np.diff(np.searchsorted(a_last, a_at))

    # tokens of both, group by group, each with the sign that follows it
    sign = np.zeros(len(a) + len(b), np.int64)
    a_place, b_place = np.arange(len(a)) + (b_last - b_size + 1)[a_group], np.arange(len(b)) + (a_last + 1)[b_group]
    sign[a_place[a_last]], sign[b_place[b_last]] = 1, 2
    sign[(a_at + b_at)[1:][whole] - 1] = 3
    ids = np.empty(len(sign), np.int64)
    ids[a_place], ids[b_place] = a, b
    written = pc.take(names, pa.array(ids * (len(SIGNS) + 1) + sign))
    _, offsets, letters = written.buffers()
    groups = pa.LargeStringArray.from_buffers(len(column), pa.py_buffer(np.frombuffer(offsets, np.int64)[a_at + b_at]), letters)

    # every token of a group with every one of the other side
    left, a_ids, a_times = counted(a_group, a, a_size)
    right, b_ids, b_times = counted(b_group, b, b_size)
    begin = np.searchsorted(right, np.arange(len(a_size) + 1))
    size = np.diff(begin)[left]
    other = ranges(begin[left], size)[0]
    text = np.searchsorted(a_at, a_last, side="right")[left] - 1
    linked = pa.table({"text": np.repeat(text, size), "pair": np.repeat(a_ids << 32, size) | b_ids[other], "links": np.repeat(a_times, size) * b_times[other]})
    pairs = linked.group_by(["text", "pair"], use_threads=False).aggregate([("links", "sum")]).sort_by("text")
    bounds = np.searchsorted(pairs["text"].to_numpy(), np.arange(len(column) + 1))
    links = pairs["links_sum"].to_numpy()
    return {
        "n_a": n_a, "n_b": n_b, "n_groups": n_groups, "n_links": np.diff(np.append(0, np.cumsum(links))[bounds]), "groups": groups.cast(pa.string()),
        "pairs": as_lists(pairs["pair"].to_numpy(), bounds, pa.int64()), "links": as_lists(links, bounds, pa.int64()),
    }


def align(documents: DataFrame, vocabulary: str | None = None, model: str | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Align the tokens of every whole text by a byte-level BPE vocabulary (A) with those by a SentencePiece model (B).

    Both see the text with a space in front, and special strings as plain text. Where tokens of both end, the
    text is cut into groups. Result: ``key``; the numbers ``n_a`` and ``n_b`` of tokens, ``n_groups`` and ``n_links``,
    the pairs of tokens that share a group; ``groups`` as text, the ids of A and B in each (``1,2|3;4|5,6``); and
    ``pairs``, each linked pair of ids once (A's times 2**32, plus B's), with its number of ``links``. NULL and empty
    texts, and those that the tokens do not give back byte by byte, have no tokens.
    """
    sent = documents.sparkSession.sparkContext.broadcast((read_source(vocabulary), read_model(model)))
    schema = f"`{key}` {dict(documents.dtypes)[key]}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, pairs array<bigint>, links array<bigint>"
    return map_texts(documents.select(key, text), lambda column: aligned(column, *sent.value), schema)


def pair_counts(alignments: DataFrame) -> DataFrame:
    """``pair, docs, best``: how many texts hold each pair of ids linked, and whether no other pair of A's id is in more."""

    def count(batches):
        for batch in batches:
            found = pa.table({"pair": pc.list_flatten(batch.column(0))}).group_by("pair", use_threads=False).aggregate([([], "count_all")])
            yield from found.select(["pair", "count_all"]).rename_columns(["pair", "docs"]).to_batches()

    counts = alignments.select("pairs").mapInArrow(count, "pair bigint, docs bigint").groupBy("pair").agg(F.sum("docs").alias("docs"))
    # at most as many rows for each id of A as B has ids
    highest = F.max("docs").over(Window.partitionBy(F.shiftright("pair", 32)))
    return counts.withColumn("best", F.col("docs") == highest)


def frequent_from(counts: DataFrame, most: int) -> int:
    """The smallest power of two such that at most ``most`` pairs are in so many texts."""
    levels = counts.groupBy(F.floor(F.log2("docs")).cast("int").alias("level")).count().orderBy(F.desc("level")).collect()
    least, total = 62, 0
    for level, n in levels:
        total += n
        if total > most:
            break
        least = level
    return 1 << least


def weigh(alignments: DataFrame, most: int = SENT_PAIRS) -> DataFrame:
    """``alignments`` (stored) with ``count_sum``, the sum over links of how many texts hold their pair, and
    ``n_best``, the links whose pair is in the most texts of all that their A id has.

    The counts of the most frequent pairs go to every task; the rest, few in any text, is joined by a shuffle.
    """
    counts = stored(pair_counts(alignments), "token-pairs")
    frequent = F.col("docs") >= frequent_from(counts, most)
    table = counts.filter(frequent).toArrow().sort_by("pair")
    sent = alignments.sparkSession.sparkContext.broadcast(tuple(table[c].to_numpy() for c in ("pair", "docs", "best")))
    others = [c for c in alignments.columns if c not in ("pairs", "links")]

    def known(batches):
        pairs, docs, best = (np.append(x, x.dtype.type(0)) for x in sent.value)
        for batch in batches:
            lists, links = batch.column(0), pc.list_flatten(batch.column(1)).to_numpy()
            offsets = lists.offsets.to_numpy() - lists.offsets[0].as_py()
            flat = pc.list_flatten(lists).to_numpy()
            at = np.searchsorted(pairs[:-1], flat)
            hit = (pairs[at] == flat) & (at < len(pairs) - 1)
            total, top = (np.diff(np.append(0, np.cumsum(links * hit * x[at]))[offsets]) for x in (docs, best))
            left = np.append(0, np.cumsum(~hit))[offsets]
            rest = [as_lists(x[~hit], left, pa.int64()) for x in (flat, links)]
            yield pa.RecordBatch.from_arrays([*batch.columns[2:], pa.array(total), pa.array(top), *rest], [*others, "count_sum", "n_best", "pairs", "links"])

    kinds = dict(alignments.dtypes)
    schema = ", ".join(f"`{c}` {kinds[c]}" for c in others) + ", count_sum bigint, n_best bigint, pairs array<bigint>, links array<bigint>"
    summed = alignments.select("pairs", "links", *others).mapInArrow(known, schema)
    if table.num_rows == counts.count():
        return summed.drop("pairs", "links")
    summed = stored(summed.withColumn("row", F.monotonically_increasing_id()), "aligned-texts")
    rare = summed.select("row", F.inline(F.arrays_zip("pairs", "links"))).join(counts.filter(~frequent), F.col("pairs") == F.col("pair"))
    rare = rare.groupBy("row").agg(F.sum(F.col("links") * F.col("docs")).alias("more"), F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("more_best"))
    joined = summed.drop("pairs", "links").join(rare, "row", "left")
    plus = {"count_sum": F.col("count_sum") + F.coalesce("more", F.lit(0)), "n_best": F.col("n_best") + F.coalesce("more_best", F.lit(0))}
    return joined.withColumns(plus).drop("row", "more", "more_best")


def document_alignments(spark: SparkSession, source_dir: str) -> DataFrame:
    """How well the tokens of two vocabularies match in every document, and a digest of the groups they form."""
    found = align(spread(read_table(spark, source_dir, "documents"), ["doc_id"]))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    kept = stored(found.withColumn("groups_sha256", digest).drop("groups"), "token-alignments")
    return weigh(kept).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
