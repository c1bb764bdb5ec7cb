"""BPE encoding and decoding of whole texts, reusing the encodings of chunks that texts share."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edulake.llm.bpe_vocabulary import PATTERN, Vocabulary, parse, read_source
from edulake.llm.textbytes import map_texts
from edulake.sources.tables import read_table, spread

#: Bytes that the rolling hash sees, and how many of its bits are zero at a cut: chunks of 1,024 bytes on average.
WINDOW = 32
CUT_BITS = 10

#: Bytes of chunks that a task remembers, before it starts afresh.
REMEMBERED = 16 << 20

GEAR = np.random.default_rng(11).integers(0, 1 << 32, 256, dtype=np.uint32)
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
SIGN = np.zeros(256, bool)
SIGN[33:127] = True


def chunk_cuts(data: np.ndarray) -> np.ndarray:
    """Places where the hash of the bytes before says to cut; the same bytes are cut alike in every text.

    The hash of a window is built by doubling: that of 2n bytes from two of n. No character is cut in two.
    """
    rolling = GEAR[data]
    width = 1
    while width < WINDOW:
        rolling[width:] = rolling[width:] + (rolling[:-width] << np.uint32(width))
        width *= 2
    cut = np.flatnonzero(rolling[WINDOW - 1 : -1] >> np.uint32(32 - CUT_BITS) == 0) + WINDOW
    return cut[(data[cut] & 0xC0) != 0x80]


class Codec:
    """Encodes texts to token ids and decodes them, as the ``tokenizers`` library does."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.encoding = tiktoken.Encoding("bpe", pat_str=PATTERN, mergeable_ranks={t: i for i, t in vocabulary.tokens.items()}, special_tokens={})
        known = vocabulary.tokens | {i: s.encode() for s, i in vocabulary.special.items()}
        tokens = [known.get(i, b"") for i in range(max(known) + 1)]
        self.length = np.array([len(t) for t in tokens], np.int64)
        self.begin = np.cumsum(self.length) - self.length
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.known: dict[bytes, tuple[np.ndarray, np.ndarray]] = {}
        self.held = 0

    def alone(self, chunk: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a chunk encoded by itself, and the byte at which each begins; done once for equal chunks."""
        found = self.known.get(chunk)
        if found is None:
            ids = np.array(self.encoding.encode_ordinary(chunk.decode()), np.uint32)
            found = ids, np.append(0, np.cumsum(self.length[ids]))
            self.held += len(chunk) * 6
            if self.held > REMEMBERED:
                self.known.clear()
                self.held = 0
            self.known[chunk] = found
        return found

    def encode_plain(self, text: bytes) -> list[np.ndarray]:
        """Ids of a text without special strings.

        A word ends wherever a visible ASCII sign is followed by white space, whatever stands around it, so
        there a chunk's own encoding and that of the whole text agree. From the last such place before a cut
        to the first one behind it the text is encoded anew; a window that finds none in the next chunk runs
        on into those behind it.
        """
        data = np.frombuffer(text, np.uint8)
        cuts = chunk_cuts(data) if len(data) > WINDOW else data[:0]
        if not len(cuts):
            return [self.alone(text)[0]] if text else []
        agreed = np.concatenate([[0], np.flatnonzero(SPACE[data[1:]] & SIGN[data[:-1]]) + 1, [len(data)]])
        before = agreed[np.searchsorted(agreed, cuts, side="right") - 1]
        behind = agreed[np.searchsorted(agreed, cuts, side="left")]
        out, done = [], 0
        for begin, end, left, right in zip([0, *cuts.tolist()], [*cuts.tolist(), len(data)], [*before.tolist(), len(data)], [*behind.tolist(), len(data)]):
            if left > done:
                ids, at = self.alone(text[begin:end])
                out.append(ids[np.searchsorted(at, done - begin) : np.searchsorted(at, left - begin)])
                done = left
            if right > done:
                out.append(np.array(self.encoding.encode_ordinary(text[done:right].decode()), np.uint32))
                done = right
        return out

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text; a special string in it is one token."""
        out = []
        for i, part in enumerate(self.vocabulary.parts(text)):
            out += [np.array([self.vocabulary.special[part]], np.uint32)] if i % 2 else self.encode_plain(part.encode())
        return np.concatenate(out) if out else np.zeros(0, np.uint32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids, special tokens included; bytes that are no UTF-8 become U+FFFD."""
        length = self.length[ids]
        end = np.cumsum(length)
        places = np.arange(end[-1] if len(end) else 0) + np.repeat(self.begin[ids] - end + length, length)
        return self.bytes[places].tobytes().decode("utf-8", "replace")


@lru_cache(maxsize=1)
def _codec(source: str) -> Codec:
    return Codec(parse(source))


def encode(documents: DataFrame, vocabulary: str | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, ids``: the token ids of every whole text, packed as little-endian unsigned 32-bit integers.

    A NULL or empty text has no ids. ``vocabulary`` is the path of a byte-level BPE file, read on
    the driver. Other columns of ``documents`` are not read.
    """
    sent = documents.sparkSession.sparkContext.broadcast(read_source(vocabulary))

    def pack(column: pa.Array) -> dict[str, object]:
        codec = _codec(sent.value)
        return {"ids": pa.array([codec.encode(t or "").astype("<u4").tobytes() for t in column.to_pylist()], pa.binary())}

    return map_texts(documents.select(key, text), pack, f"`{key}` {dict(documents.dtypes)[key]}, ids binary")


def decode(encoded: DataFrame, vocabulary: str | None = None, ids: str = "ids", to: str = "text") -> DataFrame:
    """``encoded`` with its packed token ids (as ``encode`` writes them) replaced by their text, named ``to``.

    NULL ids give an empty text. Other columns stay; none of them may be called ``to``.
    """
    sent = encoded.sparkSession.sparkContext.broadcast(read_source(vocabulary))
    others = [c for c in encoded.columns if c != ids]
    rows = encoded.select(ids, *others)

    def unpack(batches):
        codec = _codec(sent.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = [codec.decode(np.frombuffer(b or b"", "<u4")) for b in part.column(0).to_pylist()]
                yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()), *part.columns[1:]], [to, *others])

    return rows.mapInArrow(unpack, T.StructType([T.StructField(to, T.StringType()), *rows.schema.fields[1:]]))


def document_encodings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode every document and decode it again: the number of tokens and digests of ids and text."""
    documents = spread(read_table(spark, source_dir, "documents"), ["doc_id"])
    packed = encode(documents).select("doc_id", "ids", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"))
    return decode(packed).select("doc_id", "n_tokens", "ids_sha256", F.sha2(F.encode("text", "UTF-8"), 256).alias("decoded_sha256"))
