from __future__ import annotations

import numpy as np

from edulake.llm import embedding_dedup
from edulake.llm.embedding_dedup import embedding_near_duplicates, near_duplicates

SCHEMA = "vec_id long, embedding array<float>, label int"


def expected(rows, components, cosine=0.93):
    usable = [(i, l, np.array(v, float)) for i, v, l in rows if l is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    links = [(i, j) for k, (i, l, v) in enumerate(usable) for j, m, w in usable[k + 1 :] if l == m and len(v) == len(w) and v @ w / np.sqrt((v @ v) * (w @ w)) >= cosine]
    root = components([r[0] for r in rows], links)
    count = {r[0]: 0 for r in rows}
    for i, j in links:
        count[i] += 1
        count[j] += 1
    return sorted((i, count[i], root[i], root[i] == i) for i in count)


def make_rows(seed, size, groups):
    """Clusters of vectors at various distances around the threshold, copies among them."""
    rng, rows = np.random.default_rng(seed), []
    for g in range(groups):
        centre = rng.normal(size=size)
        for k in range(rng.integers(1, 9)):
            noise = rng.normal(size=size) * rng.choice([0, 0.1, 0.2, 0.25, 0.3])
            rows.append((len(rows) + 1000 * seed, [float(x) for x in (centre + noise) * rng.choice([1, 3])], int(rng.integers(0, 2)) if k == 0 else rows[-1][2]))
    return rows


def test_agrees_with_comparing_all_pairs(spark, components, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "TILE", 20)
    rows = make_rows(1, 16, 60) + make_rows(2, 3, 8)
    copy = rows[5][1]
    rows += [(9000 + i, copy, rows[5][2]) for i in range(50)]
    rows += [(1, None, 1), (2, [0.0] * 16, 1), (3, [None] + [1.0] * 15, 1), (4, [float("nan")] + [1.0] * 15, 1), (5, [float("inf")] + [1.0] * 15, 1), (6, copy, None), (7, [], 1), (8, [2.0], 1), (9, [3.0], 1)]
    df = spark.createDataFrame(rows, SCHEMA)
    rows = [tuple(r) for r in df.collect()]
    assert sorted(map(tuple, near_duplicates(df.selectExpr("*", "1 as id", "2 as kind", "3 as n")).collect())) == expected(rows, components)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_stored_embeddings(spark, odd, components):
    rows = [tuple(r) for r in spark.read.parquet(f"{odd}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
    assert sorted(map(tuple, embedding_near_duplicates(spark, odd).collect())) == expected(rows, components)
