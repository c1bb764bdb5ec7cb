"""SentencePiece models: their pieces, and the rules by which they normalise a text."""

from __future__ import annotations

import os
import re
import struct
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

#: The sign that stands for a space in pieces.
SPACE = "▁"

#: Numbers of the fields read: in a model, in a piece, in the training and in the normalisation settings.
PIECE, TRAINER, NORMALIZER, DENORMALIZER = 1, 2, 3, 5
TEXT, KIND = 1, 3
SUFFIX, FALLBACK = 24, 35
RULES, PREFIX, SQUEEZE, ESCAPE = 2, 3, 4, 5

#: Kinds of pieces.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, BYTE = 1, 2, 3, 4, 6

#: Settings of a model that takes texts as they are, without a space in front.
AS_IS = bytes([PREFIX << 3, 0, SQUEEZE << 3, 0, ESCAPE << 3, 0])


def number(data: bytes, at: int) -> tuple[int, int]:
    """A number of variable length at ``at``, and where it ends."""
    value = shift = 0
    while True:
        value |= (data[at] & 127) << shift
        shift += 7
        at += 1
        if data[at - 1] < 128:
            return value, at


def fields(data: bytes) -> list[tuple[int, int | bytes]]:
    """Field numbers and values of a protocol-buffer message, in their order."""
    out, at = [], 0
    while at < len(data):
        tag, at = number(data, at)
        if tag & 7 == 0:
            value, at = number(data, at)
        else:
            size, at = number(data, at) if tag & 7 == 2 else ({1: 8, 5: 4}[tag & 7], at)
            value, at = data[at : at + size], at + size
        out.append((tag >> 3, value))
    return out


def character_map(compiled: bytes) -> dict[str, str]:
    """The rules of a compiled character map: what each string becomes.

    The map is a double-array trie followed by the results, each ended by a zero byte. The trie is walked one
    letter deeper at a time for all its nodes at once.
    """
    if not compiled:
        return {}
    size = struct.unpack("<I", compiled[:4])[0]
    units = np.frombuffer(compiled, "<u4", size // 4, 4).astype(np.int64)
    results = compiled[4 + size :]
    letters = np.arange(1, 256)

    def below(unit: np.ndarray) -> np.ndarray:
        return (unit >> 10) << ((unit & 512) >> 6)

    rules, keys, places = {}, [b""], below(units[:1])
    while len(places):
        nodes = places[:, None] ^ letters
        found = units[np.minimum(nodes, len(units) - 1)]
        parent, letter = np.nonzero((found & (1 << 31 | 255)) == letters)
        nodes = nodes[parent, letter]
        keys = [keys[p] + bytes([c + 1]) for p, c in zip(parent.tolist(), letter.tolist())]
        places = nodes ^ below(units[nodes])
        for i in np.flatnonzero(units[nodes] & 256).tolist():
            begin = int(units[places[i]] & (1 << 31) - 1)
            rules[keys[i].decode()] = results[begin : results.index(b"\0", begin)].decode()
    return rules


@dataclass(frozen=True)
class PieceModel:
    """``pieces`` by id and their ``kinds``; ``rules`` of normalisation; whether a text gets a space in front
    (``prefix``) and loses repeated and outer ones (``squeeze``); ``plain``: the same model for normalised texts.
    """

    pieces: list[str]
    kinds: list[int]
    rules: dict[str, str]
    prefix: bool
    squeeze: bool
    plain: bytes

    @property
    def end(self) -> int:
        """The id of the end of a text."""
        return self.pieces.index("</s>")


def default_path() -> str:
    """``piece_bpe_32k.model`` in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def read_model(path: str | None) -> bytes:
    """The bytes of a model file: under 1 MB whatever the corpus, so it can go to every task."""
    with open(path or default_path(), "rb") as f:
        return f.read()


@lru_cache(maxsize=2)
def parse(data: bytes) -> PieceModel:
    """Read a model; one with pieces of its user, without pieces for single bytes, or with spaces at the end
    of words is refused.
    """
    found = fields(data)
    pieces = [dict(fields(v)) for f, v in found if f == PIECE]
    trainer, rules = ({k: v for f, x in found if f == part for k, v in fields(x)} for part in (TRAINER, NORMALIZER))
    kinds = [p.get(KIND, NORMAL) for p in pieces]
    changed_back = any(f == DENORMALIZER and dict(fields(v)).get(RULES) for f, v in found)
    if USER_DEFINED in kinds or not trainer.get(FALLBACK) or trainer.get(SUFFIX) or not rules.get(ESCAPE, 1) or changed_back:
        raise ValueError("only models with byte fallback, spaces before words and no pieces of their user are supported")
    plain = b"".join(wrapped(f, v) for f, v in found if f in (PIECE, TRAINER)) + wrapped(NORMALIZER, AS_IS)
    names = [p[TEXT].decode() for p in pieces]
    return PieceModel(names, kinds, character_map(rules.get(RULES, b"")), bool(rules.get(PREFIX, 1)), bool(rules.get(SQUEEZE, 1)), plain)


def wrapped(field: int, value: bytes) -> bytes:
    """A field of bytes in a protocol-buffer message."""
    size, n = b"", len(value)
    while n > 127:
        size, n = size + bytes([n & 127 | 128]), n >> 7
    return bytes([field << 3 | 2]) + size + bytes([n]) + value


def candidates(rules: dict[str, str], squeeze: bool) -> re.Pattern:
    """Finds every character at which a rule may begin, and spaces."""

    def one_of(characters: set[str]) -> str:
        return "[" + "".join(map(re.escape, sorted(characters))) + "]"

    longer = [k for k in rules if len(k) > 1]
    alone = one_of({k for k in rules if len(k) == 1} | {" "} | ({SPACE} if squeeze else set()))
    return re.compile(f"{alone}|{one_of({k[0] for k in longer})}(?={one_of({k[1] for k in longer})})" if longer else alone)
