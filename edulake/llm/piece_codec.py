"""SentencePiece encoding that tells which bytes of the original text each piece stands for, and decoding."""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from edulake.llm.piece_model import BYTE, NORMAL, SPACE, PieceModel, candidates, parse, read_model
from edulake.llm.textbytes import map_texts, ranges, text_bytes
from edulake.sources.tables import read_table, spread

#: Characters of words whose ids a task remembers, before it starts afresh.
REMEMBERED = 4_000_000

#: Bytes of a normalised text that stand for a space.
SPACE_BYTES = len(SPACE.encode())


class Alignment:
    """Where normalised bytes come from: the stretches that were rewritten; all other bytes were copied.

    ``edits`` has a row for each stretch, in order: begin and end in the original, and the bytes it became.
    """

    def __init__(self, edits: np.ndarray) -> None:
        begin, self.end, size = edits.T
        self.begin = begin
        grown = np.cumsum(size - (self.end - begin))
        self.new_end = self.end + grown
        self.new_begin = self.new_end - size
        self.shift = np.append(0, grown)

    def original(self, places: np.ndarray, inside: np.ndarray) -> np.ndarray:
        """Original places of normalised ones; those within a rewritten stretch go to its edge in ``inside``."""
        before = np.searchsorted(self.new_end, places, side="right")
        out = places - self.shift[before]
        within = np.flatnonzero(places > np.append(self.new_begin, np.iinfo(np.int64).max)[before])
        out[within] = inside[before[within]]
        return out


class PieceCodec:
    """Encodes columns of texts to the ids of a model's pieces, and decodes them."""

    def __init__(self, model: PieceModel) -> None:
        self.model = model
        self.processor = SentencePieceProcessor(model_proto=model.plain)
        self.pattern = candidates(model.rules, model.squeeze)
        self.longest = max(map(len, model.rules), default=0)
        whole = any(re.search(f"[^{SPACE}]{SPACE}", p) for p in model.pieces)
        #: Parts that no piece crosses: a word with the spaces before it.
        self.words = re.compile("(?s).+" if whole else f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self.forget()
        tokens = [bytes([int(p[3:5], 16)]) if k == BYTE else p.encode() if k == NORMAL else b"" for p, k in zip(model.pieces, model.kinds)]
        #: Normalised bytes of each piece.
        self.size = np.array([len(t) for t in tokens], np.int64)
        surface = [t if k == BYTE else t.replace(SPACE.encode(), b" ") for t, k in zip(tokens, model.kinds)]
        self.length = np.array([len(t) for t in surface], np.int64)
        self.place = np.cumsum(self.length) - self.length
        self.surface = np.frombuffer(b"".join(surface), np.uint8)
        self.spaced = np.array([k == NORMAL and p.startswith(SPACE) for p, k in zip(model.pieces, model.kinds)])

    def forget(self) -> None:
        """Start without known words: the number of each, and where its ids end among those of all."""
        self.known: dict[str, int] = {}
        self.ids, self.bounds, self.held = np.zeros(0, np.int32), np.zeros(1, np.int64), 0

    def places(self, words: list[str]) -> np.ndarray:
        """The number of every word; new ones are encoded, all at once."""
        if self.held > REMEMBERED:
            self.forget()
        places = np.fromiter(map(self.known.get, words, repeat(-1)), np.int64, len(words))
        lacking = np.flatnonzero(places < 0).tolist()
        new = list(dict.fromkeys([words[i] for i in lacking]))
        ids = self.processor.encode(new, num_threads=1)
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(ids), np.int32))
        self.bounds = np.append(self.bounds, self.bounds[-1] + np.cumsum([*map(len, ids)], dtype=np.int64))
        self.held += sum(map(len, new))
        places[lacking] = [self.known[words[i]] for i in lacking]
        return places

    def rewritten(self, text: str) -> tuple[str, list[tuple[int, int, int]]]:
        """A normalised text, and the edits made: characters from, to, and the bytes they became.

        At each character the longest rule that fits is taken. A model that squeezes spaces drops those
        after another one and at both ends.
        """
        rules, squeeze = self.model.rules, self.model.squeeze
        out, edits, done, spaced = [], [], 0, squeeze
        for found in self.pattern.finditer(text):
            at = found.start()
            if at < done:
                continue
            end = next((at + n for n in range(min(self.longest, len(text) - at), 0, -1) if text[at : at + n] in rules), at + 1)
            new = rules.get(text[at:end], text[at:end])
            if at > done:
                out.append(text[done:at])
                spaced = False
            if spaced:
                new = new.lstrip(" ")
            spaced = squeeze and (new.endswith(" ") if new else spaced)
            out.append(new.replace(" ", SPACE))
            edits.append((at, end, len(out)))
            done = end
        out.append(text[done:])
        if squeeze:
            for i in range(len(out) - 1, -1, -1):
                out[i] = out[i].rstrip(SPACE)
                if out[i]:
                    break
        return "".join(out), [(a, b, len(out[i - 1].encode())) for a, b, i in edits]

    def normalised(self, column: pa.Array) -> tuple[list[str], Alignment]:
        """Normalised texts, and where their bytes, all texts back to back, come from."""
        data, starts = text_bytes(column)
        texts = [t or "" for t in column.to_pylist()]
        if self.model.rules or self.model.squeeze:
            letters = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
            found, at = [], 0
            for i, text in enumerate(texts):
                texts[i], edits = self.rewritten(text)
                found += [(a + at, b + at, n) for a, b, n in edits]
                at += len(text)
            edits = np.array(found, np.int64).reshape(-1, 3)
            edits[:, :2] = letters[edits[:, :2]]
        else:
            spaces = np.flatnonzero(data == 32)
            edits = np.stack([spaces, spaces + 1, np.full(len(spaces), SPACE_BYTES)], 1)
            texts = [t.replace(" ", SPACE) for t in texts]
        if self.model.prefix:
            filled = np.array([bool(t) if self.model.squeeze else b > a for t, a, b in zip(texts, starts, starts[1:])], bool)
            texts = [SPACE + t if f else t for t, f in zip(texts, filled)]
            front = starts[:-1][filled]
            edits = np.insert(edits, np.searchsorted(edits[:, 0], front), np.stack([front, front, np.full(len(front), SPACE_BYTES)], 1), 0)
        return texts, Alignment(edits)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """``ids, offsets, begins, ends``: the pieces of all texts, where each text's begin among them, and the
        original bytes of each, counted from the beginning of its text.
        """
        texts, alignment = self.normalised(column)
        words = [self.words.findall(t) for t in texts]
        places = self.places(list(chain.from_iterable(words)))
        size = np.diff(self.bounds)[places]
        ids = self.ids[ranges(self.bounds[places], size)[0]]
        offsets = np.append(0, np.cumsum(size))[np.cumsum([0, *map(len, words)])]
        ends = np.cumsum(self.size[ids])
        starts = text_bytes(column)[1]
        start, length = (np.repeat(x, np.diff(offsets)) for x in (starts[:-1], np.diff(starts)))
        begins = alignment.original(ends - self.size[ids], alignment.begin) - start
        return ids, offsets, begins, np.minimum(alignment.original(ends, alignment.end) - start, length)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """The texts of ``ids``, without the space in front that encoding adds."""
        length = self.length[ids]
        ends = np.append(0, np.cumsum(length))
        places = np.arange(ends[-1]) + np.repeat(self.place[ids] - ends[:-1], length)
        data = self.surface[places].tobytes()
        filled = np.flatnonzero(length)
        first = np.append(filled, len(ids))[np.searchsorted(filled, offsets[:-1])]
        added = (first < offsets[1:]) & np.append(self.spaced[ids], False)[first] & (self.model.prefix or self.model.squeeze)
        bounds = ends[offsets]
        return [data[a:b].decode("utf-8", "replace") for a, b in zip((bounds[:-1] + added).tolist(), bounds[1:].tolist())]


@lru_cache(maxsize=1)
def codec(data: bytes) -> PieceCodec:
    """The codec of a model file; a task builds it once."""
    return PieceCodec(parse(data))


def encode_pieces(documents: DataFrame, model: str | None = None, key: str = "doc_id", text: str = "text", end: bool = True) -> DataFrame:
    """``key, ids, begins, ends``: the pieces of every whole text, and the original bytes that each stands for.

    Bytes count from 0 in the text's UTF-8; ``ends`` are not included. The space that is added in front
    stands for no byte, and a character rewritten by normalisation for all its bytes. With ``end`` the id of the
    end of a text follows. A NULL or empty text has no pieces but that. ``model`` is the path of a SentencePiece
    model with byte fallback, read on the driver. Other columns are not read.
    """
    sent = documents.sparkSession.sparkContext.broadcast(read_model(model))

    def pack(column: pa.Array) -> dict[str, object]:
        own = codec(sent.value)
        ids, offsets, begins, ends = own.encode(column)
        if end:
            last = np.diff(text_bytes(column)[1])
            behind = offsets[1:]
            ids, begins, ends = np.insert(ids, behind, own.model.end), np.insert(begins, behind, last), np.insert(ends, behind, last)
            offsets = offsets + np.arange(len(offsets))
        packed = {"ids": ids, "begins": begins, "ends": ends}
        return {name: pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, pa.int32())) for name, values in packed.items()}

    return map_texts(documents.select(key, text), pack, f"`{key}` {dict(documents.dtypes)[key]}, ids array<int>, begins array<int>, ends array<int>")


def decode_pieces(encoded: DataFrame, model: str | None = None, ids: str = "ids", to: str = "text") -> DataFrame:
    """``encoded`` with its piece ids replaced by their text, named ``to``; a column of that name is replaced.

    NULL or no ids give an empty text; ids that mark a text's ends give nothing. Bytes that form no character,
    which no encoded text has, become U+FFFD.
    """
    sent = encoded.sparkSession.sparkContext.broadcast(read_model(model))
    others = [c for c in encoded.columns if c not in (ids, to)]
    rows = encoded.select(F.coalesce(ids, F.array().cast("array<int>")).alias(ids), *others)

    def unpack(batches):
        own = codec(sent.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                lists = part.column(0)
                offsets = lists.offsets.to_numpy()
                texts = own.decode(lists.flatten().to_numpy(zero_copy_only=False), offsets - offsets[0])
                yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()), *part.columns[1:]], [to, *others])

    return rows.mapInArrow(unpack, T.StructType([T.StructField(to, T.StringType()), *rows.schema.fields[1:]]))


def document_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode every document to pieces and decode it again: the number of ids, digests of ids and text, and the
    byte of the text up to which the pieces reach.
    """
    documents = spread(read_table(spark, source_dir, "documents"), ["doc_id"])
    pieces = encode_pieces(documents)
    joined = F.array_join("ids", " ")
    digests = pieces.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), F.sha2(joined, 256).alias("ids_sha256"), F.element_at("ends", -1).alias("reach"))
    return decode_pieces(digests).select("doc_id", "n_tokens", "ids_sha256", F.sha2(F.encode("text", "UTF-8"), 256).alias("decoded_sha256"), "reach")
