"""Licence detection: ordered signature rules behind a keyword filter."""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edulake.llm.license_rules import GRANTS, Rule, signature_rules
from edulake.llm.textbytes import map_texts, text_bytes, word_spans
from edulake.sources.tables import read_table, spread

#: A text without any of these holds no licence: whatever a rule matches contains one of them. Grants by name
#: need no other word than their verb and "under", with anything but letters and digits between.
GATES = re.compile(rb"licen[cs]|copyright|domain|redistribut|warrant|permission|rights|proprietary|advertising|endorse|unauthorized|cc0|wtfpl|(?:" + GRANTS.encode() + rb")[\x00-\x2f\x3a-\x60\x7b-\x7f]+under")

FOUND = pa.list_(pa.struct({"label": pa.string(), "first_word": pa.int64(), "last_word": pa.int64(), "score": pa.float64(), "phrase": pa.bool_()}))


@lru_cache(maxsize=1)
def _compiled() -> list[tuple[bytes, bytes, re.Pattern, Rule]]:
    return [(r.keyword.encode(), r.must.encode(), re.compile(rb"(?<![^ ])(?:" + r.pattern.encode() + rb")(?![^ ])"), r) for r in signature_rules()]


def suppress(matches: list[tuple[int, int, Rule]]) -> list[tuple[int, int, Rule]]:
    """Drop each match that lies inside one of a rule that goes first, or inside a longer one of equal priority.

    Of equal matches the first rule's stays; rules marked ``kept`` neither drop out nor cover others.
    """
    out = [m for m in matches if m[2].kept]
    rest = sorted((m for m in matches if not m[2].kept), key=lambda m: (m[2].priority, m[0], -m[1]))
    starts, reach = np.zeros(0, int), np.zeros(0, int)
    for priority in sorted({m[2].priority for m in rest}):
        furthest = -1
        level = []
        for m in (m for m in rest if m[2].priority == priority):
            at = np.searchsorted(starts, m[0], side="right")
            if m[1] > furthest and not (at and reach[at - 1] >= m[1]):
                level.append(m)
                furthest = m[1]
        out += level
        accepted = sorted((a, b) for a, b, r in out if not r.kept)
        starts, reach = np.array([a for a, _ in accepted], int), np.maximum.accumulate(np.array([b for _, b in accepted], int))
    return sorted(out, key=lambda m: (m[0], m[1], m[2].priority))


def detect(words: list[bytes]) -> list[dict]:
    """Detections in a text given as lower-case words, with their first and last word counted from 0."""
    text = b" ".join(words)
    begin = np.cumsum([0, *(len(w) + 1 for w in words)])
    present: dict[bytes, bool] = {}
    matches = []
    for keyword, must, pattern, rule in _compiled():
        if keyword not in present:
            present[keyword] = keyword in text
        if present[keyword]:
            spans = np.array([m.span() for m in pattern.finditer(text) if must in m[0]], int).reshape(-1, 2)
            matches += [(a, b, rule) for a, b in (np.searchsorted(begin, spans, side="right") - 1).tolist()]
    return [{"label": r.label, "first_word": a, "last_word": b, "score": r.score, "phrase": r.kept} for a, b, r in suppress(matches)]


def scan(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, n_words, licences`` of every whole text.

    Words are runs of digits, ASCII letters and non-ASCII characters; ASCII capitals count as small letters.
    ``licences`` lists the detections in order of place: ``label, first_word, last_word`` (words from 0),
    ``score`` from 0 to 1, and ``phrase``, true for the phrases of which every occurrence is reported. A NULL
    or empty text has no words and no detections. Other columns of ``documents`` are not read.
    """

    def score(column: pa.Array) -> dict[str, object]:
        data, starts = text_bytes(column)
        begin, end = word_spans(data, starts)
        first = np.searchsorted(begin, starts)
        lower = data.tobytes().lower()
        found = [[] for _ in range(len(column))]
        for i in range(len(column)):
            if GATES.search(lower, starts[i], starts[i + 1]):
                own = slice(first[i], first[i + 1])
                found[i] = detect([lower[a:b] for a, b in zip(begin[own].tolist(), end[own].tolist())])
        return {"n_words": np.diff(first), "licences": pa.array(found, FOUND)}

    kind = dict(documents.dtypes)[key]
    return map_texts(documents.select(key, text), score, f"`{key}` {kind}, n_words long, licences array<struct<label:string,first_word:long,last_word:long,score:double,phrase:boolean>>")


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence labels of every document: those of the reported phrases (``base_labels``), and all.

    ``n_base`` counts the phrases' places; ``first_word`` and ``last_word`` are the first words of
    the first and the last of them. ``score`` is that of the surest detection, 0 without one.
    """
    found = scan(spread(read_table(spark, source_dir, "documents"), ["doc_id"]))
    base = F.filter("licences", lambda x: x["phrase"])
    places = F.transform(base, lambda x: x["first_word"])

    def joined(detections):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(detections, lambda x: x["label"]))), ",")

    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
        joined(base).alias("base_labels"), joined(F.col("licences")).alias("labels"), F.coalesce(F.array_max(F.transform("licences", lambda x: x["score"])), F.lit(0.0)).alias("score"),
    )
