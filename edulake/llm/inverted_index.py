"""One shard of an inverted index: posting lists in compressed blocks, and their search by Block-Max MaxScore."""

from __future__ import annotations

from dataclasses import dataclass, fields

import numpy as np

from edulake.llm.textbytes import ranges

#: Postings in a block.
BLOCK = 64

#: Documents that a shard may hold, so that gaps between them fit into two bytes.
MOST_DOCS = 1 << 16


@dataclass
class Shard:
    """``ids`` and ``lengths`` (in terms) of the documents; sorted hashes of the ``terms``; ``first``: where the
    blocks of each begin. Of each block: ``start`` and ``last`` document, its number of postings ``size``, the highest
    frequency ``most``, the shortest document ``least``, and ``at``, where its bytes begin in ``data``.

    A block's bytes are the gaps between its documents, then the frequencies. Each takes one byte, unless a gap of
    the block needs two (``wide``) or a frequency four (``tall``).
    """

    ids: np.ndarray
    lengths: np.ndarray
    terms: np.ndarray
    first: np.ndarray
    start: np.ndarray
    last: np.ndarray
    size: np.ndarray
    most: np.ndarray
    least: np.ndarray
    at: np.ndarray
    wide: np.ndarray
    tall: np.ndarray
    data: np.ndarray

    @staticmethod
    def build(ids: np.ndarray, lengths: np.ndarray, term: np.ndarray, doc: np.ndarray, times: np.ndarray) -> Shard:
        """From postings in order of documents: hash of the term, place of the document in ``ids``, frequency."""
        order = np.argsort(term, kind="stable")
        doc, times = doc[order].astype(np.int64), times[order].astype(np.int64)
        terms, begin, df = np.unique(term[order], return_index=True, return_counts=True)
        blocks = -(-df // BLOCK)
        begin = np.repeat(begin, blocks) + BLOCK * ranges(np.zeros_like(blocks), blocks)[1]
        size = np.diff(np.append(begin, len(doc)))
        if not len(begin):
            none = np.zeros(0, np.int64)
            return Shard(ids, lengths, terms, np.zeros(1, np.int64), none, none, none, none, none, none, none, none, np.zeros(4, np.uint8))
        gaps = np.diff(doc, prepend=0)
        gaps[begin] = 0
        most = np.maximum.reduceat(times, begin)
        wide, tall = np.maximum.reduceat(gaps, begin) > 255, most > 255
        bytes_of = size * (1 + wide + 1 + 3 * tall)
        at = np.cumsum(bytes_of) - bytes_of
        # a few bytes more, so that reading two or four never leaves the data
        data = np.zeros(bytes_of.sum() + 4, np.uint8)
        within = ranges(begin, size)[1]
        place = np.repeat(at, size) + within * np.repeat(1 + wide, size)
        data[place] = gaps & 255
        far = np.repeat(wide, size)
        data[place[far] + 1] = gaps[far] >> 8
        place = np.repeat(at + size * (1 + wide), size) + within * np.repeat(1 + 3 * tall, size)
        data[place] = times & 255
        high = np.repeat(tall, size)
        for i in (1, 2, 3):
            data[place[high] + i] = times[high] >> 8 * i & 255
        first = np.append(0, np.cumsum(blocks))
        return Shard(ids, lengths, terms, first, doc[begin], doc[begin + size - 1], size, most, np.minimum.reduceat(lengths[doc], begin), at, wide, tall, data)

    def packed(self) -> dict[str, bytes]:
        """The shard as one row of bytes."""
        return {f.name: getattr(self, f.name).astype(STORED[f.name]).tobytes() for f in fields(self)}

    @staticmethod
    def unpacked(row: dict[str, bytes]) -> Shard:
        wider = {"<u4": np.int64, "<u2": np.int64}
        return Shard(**{name: (x := np.frombuffer(row[name], kind)).astype(wider.get(kind, x.dtype), copy=False) for name, kind in STORED.items()})

    def find(self, terms: np.ndarray) -> np.ndarray:
        """Places of the hashes ``terms`` among the shard's terms, -1 for those it lacks."""
        if not len(self.terms):
            return np.full(len(terms), -1)
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        return np.where(self.terms[at] == terms, at, -1)

    def document_counts(self, at: np.ndarray) -> np.ndarray:
        """In how many documents each term stands."""
        total = np.append(0, np.cumsum(self.size))
        return total[self.first[at + 1]] - total[self.first[at]]

    def read(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents and frequencies of the given blocks, unpacked."""
        size, wide, tall = self.size[blocks], self.wide[blocks], self.tall[blocks]
        within = ranges(blocks, size)[1]
        place = np.repeat(self.at[blocks], size) + within * np.repeat(1 + wide, size)
        gaps = self.data[place].astype(np.int64)
        if wide.any():
            gaps += np.repeat(wide, size) * (self.data[place + 1].astype(np.int64) << 8)
        run = np.cumsum(gaps)
        begin = np.cumsum(size) - size
        docs = run - np.repeat(run[begin] - self.start[blocks], size)
        place = np.repeat(self.at[blocks] + size * (1 + wide), size) + within * np.repeat(1 + 3 * tall, size)
        times = self.data[place].astype(np.int64)
        if tall.any():
            for i in (1, 2, 3):
                times += np.repeat(tall, size) * (self.data[place + i].astype(np.int64) << 8 * i)
        return docs, times


#: How each part of a shard is stored.
STORED = {
    "ids": "<i8", "lengths": "<u4", "terms": "<u8", "first": "<u4", "start": "<u2", "last": "<u2", "size": "<u2",
    "most": "<u4", "least": "<u4", "at": "<u4", "wide": "u1", "tall": "u1", "data": "u1",
}


def impact(times: np.ndarray, norm: np.ndarray) -> np.ndarray:
    """How much a term that stands ``times`` in a document adds for each unit of its weight."""
    return 1_000_000_000 * times // (1000 * times + 12 * norm)


class Best:
    """The highest-scoring documents so far; of equal scores the smaller ids."""

    def __init__(self, most: int) -> None:
        self.most = most
        self.ids = self.scores = np.zeros(0, np.int64)

    @property
    def needed(self) -> int:
        """The score that a document needs at least."""
        return int(self.scores[-1]) if len(self.scores) == self.most else 1

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.append(self.ids, ids), np.append(self.scores, scores)
        order = np.lexsort((ids, -scores))[: self.most]
        self.ids, self.scores = ids[order], scores[order]


def search(shard: Shard, norms: np.ndarray, norm_of, terms: np.ndarray, weights: np.ndarray, best: Best) -> None:
    """Add the shard's best documents for ``terms`` to ``best``.

    The lists whose bounds together stay below the score needed are not essential: a document must stand in one
    of the others, which are read whole. The rest is asked only about those candidates, the strongest list
    first, and only a block whose highest possible share could still lift a candidate is unpacked.
    """
    at = shard.find(terms)
    at, weights = at[at >= 0], weights[at >= 0]
    if not len(at):
        return
    begin, count = shard.first[at], shard.first[at + 1] - shard.first[at]
    blocks = ranges(begin, count)[0]
    bounds = np.repeat(weights, count) * impact(shard.most[blocks], norm_of(shard.least[blocks]))
    offset = np.cumsum(count) - count
    highest = np.maximum.reduceat(bounds, offset)
    order = np.argsort(highest, kind="stable")
    together = np.cumsum(highest[order])
    needed = best.needed
    spare = int(np.searchsorted(together, needed, side="left"))
    essential = order[spare:]
    if not len(essential):
        return
    docs, times = shard.read(ranges(begin[essential], count[essential])[0])
    scores = np.zeros(len(shard.ids), np.int64)
    np.add.at(scores, docs, np.repeat(weights[essential], shard.document_counts(at[essential])) * impact(times, norms[docs]))
    found = np.flatnonzero(scores + (together[spare - 1] if spare else 0) >= needed)
    scores = scores[found]
    for i in range(spare - 1, -1, -1):
        if not len(found):
            return
        term = order[i]
        rest = together[i - 1] if i else 0
        block = np.searchsorted(shard.last[begin[term] : begin[term] + count[term]], found)
        bound = np.append(bounds[offset[term] : offset[term] + count[term]], 0)[block]
        hopeful = scores + bound + rest >= needed
        found, scores, block = found[hopeful], scores[hopeful], block[hopeful]
        asked = np.unique(block[block < count[term]])
        if len(asked):
            docs, times = shard.read(begin[term] + asked)
            place = np.minimum(np.searchsorted(docs, found), len(docs) - 1)
            scores = scores + np.where(docs[place] == found, weights[term] * impact(times[place], norms[found]), 0)
        hopeful = scores + rest >= needed
        found, scores = found[hopeful], scores[hopeful]
    best.add(shard.ids[found], scores)
