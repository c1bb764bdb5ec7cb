"""Arrow text columns as flat byte arrays, and hashed features over them, vectorised in numpy.

A piece is a run of rows: ``data`` holds their UTF-8 bytes back to back and ``starts`` their
offsets (one more than rows). Pieces are bounded in bytes, so the memory of a task does not depend
on how many rows an Arrow batch has; a single longer text makes a piece of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

PIECE_BYTES = 1 << 20

#: Multiplier of the polynomial hash and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)

#: ASCII capital letters to small ones; all other bytes stay.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes of words: digits, ASCII letters and every byte of a non-ASCII character.
WORD = np.zeros(256, bool)
WORD[48:58] = WORD[65:91] = WORD[97:123] = WORD[128:] = True


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``data`` and ``starts`` of a string column, without copying its bytes; NULL reads as empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64) if len(column) else np.zeros(1, np.int64)
    flat = np.frombuffer(data, np.uint8)[starts[0] : starts[-1]] if data is not None else np.zeros(0, np.uint8)
    return flat, starts - starts[0]


def pieces(column: pa.Array, most: int = PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of ``column`` whose texts hold at most ``most`` bytes together, or one row."""
    _, starts = text_bytes(column)
    at = 0
    while at < len(column):
        end = max(at + 1, int(np.searchsorted(starts, starts[at] + most, side="right")) - 1)
        yield at, end
        at = end


def map_texts(texts: DataFrame, score: Callable[[pa.Array], dict[str, object]], schema: str) -> DataFrame:
    """Add what ``score`` returns for each text to the first column of ``texts``.

    ``texts`` has two columns, a key and a text. ``score`` gets a piece of the text column and
    returns arrays of its length by name. ``schema`` is that of the result: the key, then those names.
    No row leaves its partition.
    """
    key, text = texts.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, column = batch.column(0), batch.column(1)
            for at, end in pieces(column):
                found = score(column.slice(at, end - at))
                yield pa.RecordBatch.from_arrays([keys.slice(at, end - at), *map(pa.array, found.values())], [key, *found])

    return texts.mapInArrow(run, schema)


def per_row(values: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Sum of ``values[begin:end]`` for each row; an empty range gives 0."""
    total = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return total[np.maximum(begin, end)] - total[begin]


def mixed(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Spread 64-bit hashes over ``2**bits`` buckets."""
    h = hashes ^ (hashes >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    return (h >> np.uint64(64 - bits)).astype(np.int32)


def word_spans(data: np.ndarray, starts: np.ndarray, member: np.ndarray = WORD) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of every run of ``member`` bytes; no run crosses from one text into the next."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    inside = member[data]
    begin = inside.copy()
    begin[1:] &= ~inside[:-1]
    end = inside.copy()
    end[:-1] &= ~inside[1:]
    edge = starts[1:-1]
    edge = edge[(edge > 0) & (edge < len(data))]
    begin[edge] = inside[edge]
    end[edge - 1] = inside[edge - 1]
    return np.flatnonzero(begin), np.flatnonzero(end) + 1


def ranges(begin: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges that start at ``begin``, one range after the other, and the place of each in its range."""
    within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    return np.repeat(begin, size) + within, within


def powers(base: int, n: int) -> np.ndarray:
    """``base**i`` modulo 2**64 for i below ``n``."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def span_hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, equal for equal bytes wherever they stand."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(data)), out=total[1:])
    return (total[end] - total[begin]) * powers(INVERSE, len(data) + 1)[begin]


def ngram_hashes(data: np.ndarray, n: int) -> np.ndarray:
    """A 64-bit code of the ``n`` (at most 8) bytes that begin at each place where they fit."""
    size = max(0, len(data) - n + 1)
    out = np.zeros(size, np.uint64)
    for i in range(n):
        out |= data[i : i + size].astype(np.uint64) << np.uint64(8 * i)
    out += np.uint64(n << 56)
    return out * np.uint64(BASE)
