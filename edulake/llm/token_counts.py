"""Token counts by merging the pre-tokens of many texts at once in ragged arrays."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from edulake.llm.bpe_vocabulary import PATTERN, Vocabulary, parse, read_source
from edulake.llm.textbytes import map_texts
from edulake.sources.tables import read_table, spread

NEVER = np.int32(2**31 - 1)

#: Counts of pre-tokens that a task remembers, before it starts afresh.
REMEMBERED = 1_000_000

#: Characters whose class (letter, number, space, other) newer Unicode versions may have changed.
RECENT = regex.compile(r"[^\x00-ԯ]")


class PairTable:
    """Ranks and results of all merges, looked up for arrays of neighbouring symbols."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        merges = np.array(vocabulary.merges, np.int64).reshape(-1, 3)
        keys = (merges[:, 0] << 32) | merges[:, 1]
        order = np.argsort(keys, kind="stable")
        self.keys = np.append(keys[order], np.iinfo(np.int64).max)
        self.rank = np.append(order, NEVER).astype(np.int32)
        self.result = merges[:, 2].astype(np.int32)
        self.first = np.zeros(256, np.int32)
        for i, token in vocabulary.tokens.items():
            if len(token) == 1:
                self.first[token[0]] = i

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, ``NEVER`` where the two do not merge."""
        key = (left.astype(np.int64) << 32) | right
        at = np.searchsorted(self.keys, key)
        return np.where(self.keys[at] == key, self.rank[at], NEVER)


def count_symbols(sequences: list[bytes], table: PairTable) -> np.ndarray:
    """Symbols left of each byte sequence after all merges.

    All sequences are held in one flat array. In each round every sequence applies its own pair of lowest
    rank, at all places where it stands (from the left where they overlap); those without a pair drop out.
    """
    counts = np.array([len(s) for s in sequences], np.int64)
    symbols = table.first[np.frombuffer(b"".join(sequences), np.uint8)]
    owner = np.repeat(np.arange(len(sequences)), counts)
    ranks = np.full(len(symbols), NEVER, np.int32)
    inner = np.flatnonzero(owner[1:] == owner[:-1])
    ranks[inner] = table.ranks(symbols[inner], symbols[inner + 1])
    while len(symbols):
        starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        size = np.diff(np.append(starts, len(symbols)))
        low = np.minimum.reduceat(ranks, starts)
        done = low == NEVER
        if done.any():
            counts[owner[starts[done]]] = size[done]
            keep = np.repeat(~done, size)
            symbols, owner, ranks, low, size = symbols[keep], owner[keep], ranks[keep], low[~done], size[~done]
            if not len(symbols):
                break
        at = np.flatnonzero(ranks == np.repeat(low, size))
        # of adjacent places (a run of one symbol) every second one merges, from the left
        run = np.append(True, np.diff(at) != 1)
        at = at[(np.arange(len(at)) - np.flatnonzero(run)[np.cumsum(run) - 1]) % 2 == 0]
        symbols[at] = table.result[ranks[at]]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        moved = np.cumsum(keep)[at] - 1
        symbols, owner = symbols[keep], owner[keep]
        ranks = ranks[keep]
        for left in (moved, moved[moved > 0] - 1):
            right = np.minimum(left + 1, len(symbols) - 1)
            within = (owner[left] == owner[right]) & (left < right)
            ranks[left] = np.where(within, table.ranks(symbols[left], symbols[right]), NEVER)
    return counts


class Counter:
    """Counts the tokens of texts; pre-tokens met before are looked up."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary, self.table = vocabulary, PairTable(vocabulary)
        self.split = regex.compile(PATTERN).findall
        self.library = Tokenizer.from_str(vocabulary.source)
        self.known: dict[str, int] = {}
        self.settled: dict[str, bool] = {}

    def agrees(self, char: str) -> bool:
        """Whether the library puts a character into the same class as the pattern used here."""
        if char not in self.settled:
            probe = f"a{char}1{char}{char}-"
            self.settled[char] = self.split(probe) == [probe[a:b] for _, (a, b) in self.library.pre_tokenizer.pre_tokenize_str(probe)]
        return self.settled[char]

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text, special strings one each, as the library counts them."""
        extra, words = np.zeros(len(texts), np.int64), []
        for i, text in enumerate(texts):
            parts = self.vocabulary.parts(text)
            extra[i] = len(parts) // 2
            if RECENT.search(text) and not all(map(self.agrees, set(RECENT.findall(text)))):
                extra[i] = len(self.library.encode(text, add_special_tokens=False))
                parts = []
            words.append([w for part in parts[::2] for w in self.split(part)])
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = list(set().union(*words).difference(self.known))
        self.known.update(zip(new, count_symbols([w.encode() for w in new], self.table).tolist()))
        return extra + np.array([sum(map(self.known.__getitem__, w)) for w in words], np.int64)


@lru_cache(maxsize=1)
def _counter(source: str) -> Counter:
    return Counter(parse(source))


def count_tokens(documents: DataFrame, vocabulary: str | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, n_bytes, n_tokens`` of every whole text; a NULL text counts as empty, with 0 of both.

    ``vocabulary`` is the path of a byte-level BPE file, read on the driver. Counts are those of
    the ``tokenizers`` library without begin or end tokens. Other columns of ``documents`` are not read.
    """
    sent = documents.sparkSession.sparkContext.broadcast(read_source(vocabulary))

    def score(column: pa.Array) -> dict[str, object]:
        texts = [t or "" for t in column.to_pylist()]
        return {"n_tokens": _counter(sent.value).count(texts), "n_bytes": np.array([len(t.encode()) for t in texts], np.int64)}

    found = map_texts(documents.select(key, text), score, f"`{key}` {dict(documents.dtypes)[key]}, n_tokens long, n_bytes long")
    return found.select(key, "n_bytes", "n_tokens")


def document_token_counts(spark: SparkSession, source_dir: str, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens."""
    documents = spread(read_table(spark, source_dir, "documents"), ["doc_id"])
    return count_tokens(documents).withColumn("over_limit", F.col("n_tokens") > limit)
