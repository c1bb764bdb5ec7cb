"""Ranked search against scores computed document by document."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from edulake.llm.inverted_index import Best, Shard, search
from edulake.llm.lexical_search import benchmark_sources, index, ranked

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SMALL = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def terms(text):
    return TERM.findall((text or "").translate(SMALL))


def brute(docs, queries, most=20):
    """``(query, rank, document, score)`` by the formula, for every document."""
    counts = {d: Counter(terms(t)) for d, t in docs}
    counts = {d: c for d, c in counts.items() if c}
    n, total = len(counts), sum(sum(c.values()) for c in counts.values())
    df = Counter(t for c in counts.values() for t in c)
    out = []
    for q, text in queries:
        asked = Counter(terms(text))
        scored = []
        for d, c in counts.items():
            m = 75 + 25 * sum(c.values()) * n // total
            score = sum(k * math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * m)) for t, k in asked.items() if c[t])
            if score > 0:
                scored.append((-score, d))
        out += [(q, i + 1, d, -s) for i, (s, d) in enumerate(sorted(scored)[:most])]
    return sorted(out)


def made_up(seed, n, longest=60):
    rng = random.Random(seed)
    return [" ".join(f"w{int(rng.paretovariate(0.6))}" for _ in range(rng.randint(0, longest))) for _ in range(n)]


@pytest.mark.parametrize("most", [3, 20])
def test_equals_brute_force(spark, most):
    docs = list(enumerate([*made_up(1, 3000), "É w1 É", "", None, "W1! w1", "w1 w1", "x " * 70_000, *["same words here"] * 30]))
    queries = [(i, t) for i, t in enumerate([*made_up(2, 25), "", None, "... !", "É", "unknownword", "same words", "w1 w1 w2", "X x"])]
    frame = spark.createDataFrame([(d, t, "a", 1) for d, t in docs], "doc_id long, text string, rank string, score int").repartition(3)
    got = ranked(spark.createDataFrame(queries, "item_id long, text string"), frame, most)
    assert got.dtypes == [("item_id", "bigint"), ("rank", "int"), ("doc_id", "bigint"), ("score", "bigint")]
    assert sorted(map(tuple, got.collect())) == brute(docs, queries, most)


def test_blocks_of_queries(spark, monkeypatch):
    monkeypatch.setattr("edulake.llm.lexical_search.SENT_TERMS", 20)
    docs, queries = list(enumerate(made_up(3, 200))), list(enumerate(made_up(4, 12)))
    got = ranked(spark.createDataFrame(queries, "item_id long, text string"), spark.createDataFrame(docs, "doc_id long, text string"))
    assert sorted(map(tuple, got.collect())) == brute(docs, queries)


def norm_of(lengths):
    return 75 + 25 * lengths // 2


def test_few_blocks_are_unpacked(spark, monkeypatch):
    """A frequent term beside a rare one is looked up only where the rare one stands."""
    rng = random.Random(5)
    texts = ["common " * rng.randint(1, 3) + ("rare " * 9 if i % 500 == 7 else "") for i in range(20_000)]
    shards = [Shard.unpacked(r.asDict()) for r in index(spark.createDataFrame(enumerate(texts), "doc_id long, text string").repartition(5)).collect()]
    assert sum(len(s.ids) for s in shards) == 20_000

    read = []
    monkeypatch.setattr(Shard, "read", lambda self, blocks, old=Shard.read: read.append(len(blocks)) or old(self, blocks))
    best = Best(5)
    for shard in shards:
        counts = shard.document_counts(np.arange(2))
        search(shard, norm_of(shard.lengths), norm_of, shard.terms, np.where(counts == counts.min(), 5000, 10), best)
    assert len(best.ids) == 5 and all("rare" in texts[i] for i in best.ids)
    assert sum(read) < sum(len(s.size) for s in shards) / 2


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    queries = spark.createDataFrame([("a", "word")], "item_id string, text string")
    assert ranked(queries, docs).collect() == []
    assert ranked(queries.limit(0), spark.createDataFrame([(1, "word")], docs.schema)).collect() == []
    assert [tuple(r)[:3] for r in ranked(queries.union(queries), spark.createDataFrame([(1, "word"), (2, "other"), (3, "more")], docs.schema)).collect()] == [("a", 1, 1)]


def test_benchmark(spark, small):
    tables = [[tuple(r) for r in spark.read.parquet(f"{small}/{t}.parquet").select(k, "text").collect()] for t, k in (("documents", "doc_id"), ("benchmark", "item_id"))]
    assert sorted(map(tuple, benchmark_sources(spark, small).collect())) == brute(*tables)
