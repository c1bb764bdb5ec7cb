"""Token alignment against a plain version that walks over each text."""

import hashlib
import os
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from edulake.llm.bpe_vocabulary import byte_letters
from edulake.llm.token_alignment import align, document_alignments, weigh
from edulake.sources.tables import stored

ODD = ["", None, " ", "a", "Same text.", "Same text.", "with ▁ inside", "<|endoftext|> and </s>", "日本語 テスト　です 😀", "\x00\n\n\t x", "x" * 700, " " * 333 + "a", "ab" * 400 + " cd"]


def brute(texts):
    """``(n_a, n_b, n_groups, n_links, n_best, count_sum, groups)`` of each text."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    letters = byte_letters()
    found = []
    for text in texts:
        raw = " " + (text or "")
        a = [(i, bytes(letters[c] for c in first.id_to_token(i))) for i in first.encode(raw, add_special_tokens=False).ids]
        b = [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()) for i in second.encode(text or "") for p in [second.id_to_piece(i)]]
        if not text or not b"".join(t for _, t in a) == b"".join(t for _, t in b) == raw.encode():
            found.append([])
            continue
        groups, i, j = [([], [])], 0, 0
        a_end = b_end = 0
        while i < len(a) or j < len(b):
            if a_end <= b_end and i < len(a):
                groups[-1][0].append(a[i][0])
                a_end += len(a[i][1])
                i += 1
            else:
                groups[-1][1].append(b[j][0])
                b_end += len(b[j][1])
                j += 1
            if a_end == b_end and (i < len(a) or j < len(b)):
                groups.append(([], []))
        found.append(groups)
    links = [Counter((a, b) for g in groups for a in g[0] for b in g[1]) for groups in found]
    docs = Counter(p for c in links for p in c)
    highest = defaultdict(int)
    for (a, _), n in docs.items():
        highest[a] = max(highest[a], n)
    return [
        (
            sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), sum(c.values()),
            sum(n for p, n in c.items() if docs[p] == highest[p[0]]), sum(n * docs[p] for p, n in c.items()),
            ";".join(",".join(map(str, g[0])) + "|" + ",".join(map(str, g[1])) for g in groups),
        )
        for groups, c in zip(found, links)
    ]


NAMES = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]


@pytest.mark.parametrize("most", [0, 300, 1_000_000])
def test_equals_brute_force(spark, prose, most):
    texts = ODD + [prose(i, 40) for i in range(60)] + ["the of and in to is was for that on"] * 5
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, pairs string").repartition(3)
    got = {r.doc_id: tuple(r[n] for n in NAMES) for r in weigh(stored(align(docs), "test"), most).collect()}
    assert [got[i] for i in range(len(texts))] == brute(texts)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert weigh(stored(align(docs), "test")).collect() == []


def test_documents(spark, small):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    rows = {r.doc_id: r for r in document_alignments(spark, small).collect()}
    assert rows.keys() == texts.keys()
    for key, expected in zip(texts, brute(texts.values())):
        digest = hashlib.sha256(expected[6].encode()).hexdigest() if expected[6] else ""
        assert tuple(rows[key][n] for n in NAMES[:6]) + (rows[key].groups_sha256,) == (*expected[:6], digest)
