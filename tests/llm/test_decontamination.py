from __future__ import annotations

import re

from edulake.llm.decontamination import contained_items, document_leaks

SCHEMA = "doc_id long, text string"


def shingles(text, size=5):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}


def expected(documents, items, least=0.8):
    sizes = [(i, t, min(5, len(re.findall(r"[^\W_]+", t or "")))) for i, t in items]
    sets = [(i, n, shingles(t, n)) for i, t, n in sizes if n]
    docs = [(d, {n: shingles(t, n) for n in {n for _, n, _ in sets}}) for d, t in documents]
    return sorted({(d, i, round(len(s & own[n]) / len(s), 9)) for d, own in docs for i, n, s in sets if len(s & own[n]) >= least * len(s)}, key=repr)


def got(df):
    return sorted(((a, b, round(c, 9)) for a, b, c in df.collect()), key=repr)


def test_agrees_with_comparing_all_pairs(spark, prose):
    items = [(i, prose(i, 5 + 3 * i)) for i in range(16)] + [(3, "just three words"), (4, None), (5, "Unmistakable!"), (6, "..."), (7, "one two"), (20, prose(9, 32)), (None, prose(31, 30))]
    rows = [(100 + k, f"{prose(500 + k, 300)}\n{t}! {prose(700 + k, 200)}") for k, (_, t) in enumerate(items)]
    for i, t in items[4:16]:
        words = t.split()
        rows.append((200 + i, " ".join([prose(900 + i, 50), *words[: len(words) - i // 4], "end"])))
        rows.append((300 + i, ", ".join(w.upper() for w in words[:-2])))
        rows.append((400 + i, " ".join(words[: len(words) // 2])))
    rows += [(1, None), (2, ""), (3, "one two"), (8, "two one just three other words"), (9, "so unmistakable"), (10, "ends with just three"), (4, items[7][1] + " " + items[7][1])]
    df = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as item", "'x' as hash", "2 as n")
    found = got(contained_items(df, spark.createDataFrame(items, "item_id long, text string")))
    assert found == expected(rows, items)
    assert len(found) > 30


def test_empty_tables(spark):
    documents, items = spark.createDataFrame([(1, "a b c d e f g")], SCHEMA), spark.createDataFrame([(1, "a b c d e f g")], "item_id long, text string")
    assert got(contained_items(documents, items)) == [(1, 1, 1.0)]
    assert contained_items(documents.limit(0), items).count() == 0
    assert contained_items(documents, items.limit(0)).count() == 0


def test_stored_documents(spark, odd):
    documents, items = (spark.read.parquet(f"{odd}/{t}.parquet") for t in ("documents", "benchmark"))
    assert got(document_leaks(spark, odd)) == expected(documents.select("doc_id", "text").collect(), items.select("item_id", "text").collect())
