"""Byte-level BPE vocabularies as published for the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
from dataclasses import dataclass
from functools import lru_cache

import regex

#: How these vocabularies split a text before merging: contractions, words, numbers and other
#: signs, each with a space before it, then white space.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@dataclass(frozen=True)
class Vocabulary:
    """``source`` is the file's text; ``tokens`` the bytes of each id; ``merges`` the pairs of ids in order of
    rank with what they become; ``special`` the ids of strings that are one token wherever they stand.
    """

    source: str
    tokens: dict[int, bytes]
    merges: list[tuple[int, int, int]]
    special: dict[str, int]

    def parts(self, text: str) -> list[str]:
        """``text`` cut at special strings, which make up every second part."""
        if not any(s in text for s in self.special):
            return [text]
        return regex.split("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")", text)


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the file: printable Latin-1 for itself, others from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in printable)
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def default_path() -> str:
    """``byte_bpe_50k.json`` in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def read_source(path: str | None) -> str:
    """The text of a vocabulary file: a few MB whatever the corpus, so it can go to every task."""
    with open(path or default_path(), encoding="utf-8") as f:
        return f.read()


@lru_cache(maxsize=2)
def parse(source: str) -> Vocabulary:
    """Read a vocabulary; one that normalises, adds spaces or treats special strings in ways not handled here
    is refused.
    """
    found = json.loads(source)
    model, split, special = found["model"], found["pre_tokenizer"], found["added_tokens"]
    if model["type"] != "BPE" or found["normalizer"] or split["type"] != "ByteLevel" or split["add_prefix_space"] or not split.get("use_regex", True) or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in special):
        raise ValueError("only plain byte-level BPE vocabularies are supported")
    letters, ids, names = byte_letters(), model["vocab"], {t["content"]: t["id"] for t in special}
    tokens = {i: bytes(letters[c] for c in t) for t, i in ids.items() if t not in names}
    pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    return Vocabulary(source, tokens, [(ids[a], ids[b], ids[a + b]) for a, b in pairs], names)
