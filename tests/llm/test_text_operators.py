from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from edulake.llm import bpe_codec, language_id, license_scan, quality, simhash_dedup, token_counts, toxicity
from edulake.llm.labelled import fit_in_one_task
from edulake.llm.license_rules import PHRASES, signature_rules

SCHEMA = "doc_id long, text string"

#: Made-up odd texts: empty, special strings, long runs, several scripts, control characters.
ODD = [
    None, "", "   ", "\n\n", "<|endoftext|>", "a<|endoftext|> b<|endoftext|><|endoftext|>\n\n x", "a" * 5000, " " * 3000 + "x", "x\n\n\n  y" * 500, "日本語テキスト " * 400, "é̀   foo\x1c\x1dbar\x85",
    "\U000323b0꟎՘ ౜1" * 50, "'s 'll don't I'M" * 80, "=-" * 2000, "😀😃 text 😀" * 100, "\x00\x01 a\tb" * 100, "one two", "one two three", "ONE  two\tthree",
    "The MIT License\nApache  License general, public license. MIT-license mitlicense", "GNU Lesser General Public License v2.1. SPDX-License-Identifier: Apache-2.0",
]


@pytest.fixture(scope="module")
def texts(spark, prose):
    rows = list(enumerate([*ODD, *(prose(i, 40 * i) for i in range(1, 30)), prose(5, 200) + " changed", prose(1, 20000)]))
    return dict(rows), spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' as n_tokens", "1 as ids", "2 as score", "3 as fingerprint").repartition(3)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_token_counts_equal_the_library(texts, library):
    rows, df = texts
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(df).collect()}
    assert got == {i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False))) for i, t in rows.items()}


def test_encoding_and_round_trip_equal_the_library(texts, library):
    rows, df = texts
    got = {r.doc_id: r for r in bpe_codec.decode(bpe_codec.encode(df).selectExpr("doc_id", "ids", "ids as kept")).collect()}
    for i, t in rows.items():
        assert np.frombuffer(bytes(got[i].kept), "<u4").tolist() == library.encode(t or "", add_special_tokens=False).ids
        assert got[i].text == (t or "")


def test_licences_equal_a_search_word_by_word(texts):
    rows, df = texts
    small = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    got = {r.doc_id: r for r in license_scan.scan(df).collect()}
    for i, t in rows.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(small))
        places = sorted((k, label) for label, phrase in PHRASES for k in range(len(words)) if words[k : k + len(phrase.split())] == phrase.split())
        assert got[i].n_words == len(words)
        assert sorted((d.first_word, d.label) for d in got[i].licences if d.phrase) == places


def test_licence_rules_suppress_what_others_cover():
    assert len(signature_rules()) > 200
    found = license_scan.detect(b"licensed under the gnu lesser general public license version 2 1 and the zlib license".split())
    assert [(d["label"], d["phrase"]) for d in found] == [("lgpl-2.1", False), ("gpl", True), ("zlib", False)]


@pytest.mark.parametrize(
    "text,labels",
    [
        ("Copyright 2001 X. All rights reserved. Redistribution and use in source and binary forms, with or without modification, are permitted provided that", {"bsd"}),
        ("licensed under GPLv3", {"gpl-3.0"}), ("Licensed under CC BY 4.0.", {"cc-by-4.0"}), ("released under the LGPL v2.1", {"lgpl-2.1"}),
        ("published under the MIT Press", set()), ("All rights reserved.", set()), ("All rights reserved. Confidential and proprietary.", {"proprietary"}),
    ],
)
def test_labels_of_common_wordings(text, labels):
    assert license_scan.GATES.search(text.lower().encode())
    assert {d["label"] for d in license_scan.detect(re.findall(rb"[0-9a-z]+", text.lower().encode()))} == labels


def written_out(pattern, rng):
    """A text that the parsed ``pattern`` matches, with its choices drawn at random."""
    out = ""
    for kind, value in pattern:
        name = str(kind)
        if name == "LITERAL":
            out += chr(value)
        elif name == "BRANCH":
            out += written_out(rng.choice(value[1]), rng)
        elif name == "SUBPATTERN":
            out += written_out(value[-1], rng)
        elif name == "ASSERT_NOT":
            pass
        elif name in ("MAX_REPEAT", "MIN_REPEAT"):
            out += "".join(written_out(value[2], rng) for _ in range(rng.randint(value[0], min(value[1], value[0] + 1))))
        elif name == "IN":
            out += "x" if str(value[0][0]) == "NEGATE" else chr(value[0][1])
        else:
            out += "x"
    return out


def test_every_licence_rule_is_found_in_a_text_of_its_own(spark):
    rng = random.Random(1)
    rows = [(rule, written_out(re._parser.parse(rule.pattern), rng)) for rule in signature_rules() for _ in range(12)]
    rows = [(rule, text) for rule, text in rows if rule.must in text]
    assert all(re.fullmatch(rule.pattern, text) and rule.keyword in text for rule, text in rows)
    texts = [text.replace(" ", "\n * ") for _, text in rows] + ["Released under Creative Commons Attribution 4.0", "distributed under the BSD"]
    found = license_scan.scan(spark.createDataFrame(list(enumerate(texts)), SCHEMA))
    assert [texts[r.doc_id] for r in found.collect() if not r.licences] == []


def test_fingerprints_and_groups_equal_brute_force(texts, components):
    rows, df = texts
    codes = {}
    for i, t in rows.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        hashes = [xxh64_intdigest(" ".join(words[k : k + 3]).encode(), 42) for k in range(max(1, len(words) - 2))] if words else []
        codes[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    root = components(list(codes), [(i, j) for i in codes for j in codes if i < j and bin(codes[i] ^ codes[j]).count("1") <= 3])
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_dedup.near_duplicates(df).collect()}
    assert got == {i: (f"{codes[i]:016x}", root[i]) for i in codes}


def test_links_of_a_group_split_over_trees(spark, components):
    rng = random.Random(3)
    codes = sorted({sum(1 << b for b in rng.sample(range(24), rng.randint(0, 7))) for _ in range(1500)})
    links = simhash_dedup.link_fingerprints(spark.createDataFrame(list(enumerate(codes)), "id long, fingerprint long"), 2, shard=100).collect()
    every = [(i, j) for i in range(len(codes)) for j in range(i) if bin(codes[i] ^ codes[j]).count("1") <= 2]
    assert components(range(len(codes)), [tuple(x) for x in links]) == components(range(len(codes)), every)


def test_language_of_held_out_texts(spark):
    # made-up languages: each has its own alphabet and word endings
    rng = random.Random(1)
    make = lambda letters, n: " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 7))) for _ in range(n))
    alphabets = {"aa": "aeioustrn", "bb": "aeiouklmp", "cc": "äöüschtei"}
    train = [(make(a, 60), lang) for lang, a in alphabets.items() for _ in range(40)] + [(None, "aa"), ("", "bb"), ("text", None)]
    model = language_id.train(spark.createDataFrame(train, "text string, lang string"))
    rows = [(i, make(list(alphabets.values())[i % 3], 30)) for i in range(90)] + [(100, None), (101, ""), (102, "12 !?"), (103, "a")]
    got = {r.doc_id: r for r in language_id.predict(spark.createDataFrame(rows, SCHEMA), model).collect()}
    assert sum(got[i].lang_pred == list(alphabets)[i % 3] for i in range(90)) >= 88
    assert [got[i].lang_pred for i in (100, 101, 102)] == ["und"] * 3 and got[103].lang_pred in alphabets
    assert all(0 <= r.score <= 1 for r in got.values())
    nothing = language_id.predict(spark.createDataFrame(rows, SCHEMA), language_id.train(spark.createDataFrame([], "text string, lang string")))
    assert {r.lang_pred for r in nothing.collect()} == {"und"}


def learn(spark, rows, fit):
    return fit_in_one_task(spark.createDataFrame(rows, "doc_id long, text string, label int"), "doc_id", "text", "label", fit)


def test_quality_of_held_out_texts(spark, prose):
    # made-up junk: signs after every word, or one word over and over
    junk = lambda i: prose(i, 50).replace(" ", "### ") if i % 2 else (prose(i, 1) + " ") * 40
    model = learn(spark, [(i, junk(i) if i % 3 == 0 else prose(i, 60), int(i % 3 > 0)) for i in range(240)], quality.fit)
    rows = [(i, junk(i) if i % 3 == 0 else prose(i, 60)) for i in range(1000, 1090)] + [(1, None), (2, ""), (3, " ")]
    got = {r.doc_id: r.score for r in quality.predict(spark.createDataFrame(rows, SCHEMA), model).collect()}
    assert sum((got[i] >= 0.3) == (i % 3 > 0) for i in range(1000, 1090)) >= 87
    assert all(0 <= s <= 1 for s in got.values())
    assert {r.score for r in quality.predict(spark.createDataFrame(rows, SCHEMA), learn(spark, [(1, "x", 1)], quality.fit)).collect()} == {0.5}


def test_toxicity_finds_the_sentence(spark, prose):
    # made-up insults, one of them inflected
    bad = ["zumblor", "quivask", "drompelit", "drompelat", "drompelut"]
    toxic = lambda i: f"{prose(i, 30)}. {prose(i + 5000, 5)} {bad[i % 5]} {prose(i + 6000, 3)}. {prose(i + 7000, 30)}"
    model = learn(spark, [(i, toxic(i) if i % 3 == 0 else prose(i, 70), int(i % 3 == 0)) for i in range(450)], toxicity.fit)
    rows = [(i, toxic(i) if i % 3 == 0 else prose(i, 70)) for i in range(1000, 1090)] + [(1, None), (2, ""), (3, "...")]
    got = {r.doc_id: r for r in toxicity.score_sentences(spark.createDataFrame(rows, SCHEMA), model).collect()}
    assert sum((got[i].score >= 0.7) == (i % 3 == 0) for i in range(1000, 1090)) >= 87
    text = dict(rows)[1002]
    assert [any(b in text[s.begin : s.end] for b in bad) for s in got[1002].offending] == [True]
    assert [got[i].score for i in (1, 2, 3)] == [0, 0, 0]
    assert {r.score for r in toxicity.score_sentences(spark.createDataFrame(rows, SCHEMA), None).collect()} == {0.0}


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    for found in (token_counts.count_tokens(none), bpe_codec.encode(none), license_scan.scan(none), simhash_dedup.near_duplicates(none), quality.predict(none, None), toxicity.score_sentences(none, None)):
        assert found.count() == 0


def test_stored_documents(spark, odd):
    n = spark.read.parquet(f"{odd}/documents.parquet").count()
    for query in (language_id.document_languages, quality.document_quality, toxicity.document_toxicity, license_scan.document_licenses, token_counts.document_token_counts, bpe_codec.document_encodings, simhash_dedup.document_near_duplicates):
        assert query(spark, odd).count() == n


def small_tables(spark, folder, rows, labels=()):
    """Write tables of made-up texts for the queries that read stored ones."""
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(labels), "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_columns_of_token_and_licence_queries(spark, scratch):
    rows = [(1, None, "en"), (2, "", "en"), (3, "word " * 1024, "en"), (4, "word" + " word" * 1023, "en"), (5, "MIT License, mit license <|endoftext|> é", "en"), (6, "x", None)]
    folder = small_tables(spark, scratch, rows)
    library = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    counts = {r.doc_id: r for r in token_counts.document_token_counts(spark, folder).collect()}
    codes = {r.doc_id: r for r in bpe_codec.document_encodings(spark, folder).collect()}
    for key, text, _ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert (counts[key].n_bytes, counts[key].n_tokens, counts[key].over_limit) == (len((text or "").encode()), len(ids), len(ids) > 1024)
        digests = [hashlib.sha256(b).hexdigest() for b in (np.array(ids, "<u4").tobytes(), library.decode(ids, skip_special_tokens=False).encode())]
        assert [codes[key].n_tokens, codes[key].ids_sha256, codes[key].decoded_sha256] == [len(ids), *digests]
    assert {counts[3].over_limit, counts[4].over_limit} == {True, False}
    found = {r.doc_id: r for r in license_scan.document_licenses(spark, folder).collect()}
    assert (found[5].n_words, found[5].n_base, found[5].first_word, found[5].last_word, found[5].base_labels) == (6, 2, 0, 2, "mit")
    assert (found[1].n_words, found[1].n_base, found[1].first_word, found[1].base_labels, found[1].score) == (0, 0, None, "", 0)


def test_held_out_rows_teach_nothing(spark, prose, scratch):
    """Labels of held-out rows say the opposite here: predictions must follow the others."""
    fold = lambda i, n: zlib.crc32(str(i).encode()) % n
    # made-up junk with made-up insults
    junk = lambda i: f"{prose(i, 50).replace(' ', '### ')}. {prose(i + 5000, 5)} zumblor quivask. {prose(i + 7000, 9)}"
    letters = {"en": "abcdef", "fr": "ghijkl"}
    rng = random.Random(8)
    words = lambda lang: " ".join("".join(rng.choices(letters[lang], k=5)) for _ in range(40))
    rows, labels, truth = [], [], {}
    for i in range(360):
        lang, good = ("en", "fr")[i % 2], i % 3 > 0
        truth[i] = lang, good
        said = lang if fold(i, 4) != 2 else ("fr", "en")[i % 2]
        rows.append((i, words(lang), said))
        labels.append((i + 1000, int(good if fold(i + 1000, 5) else not good), int((not good) if fold(i + 1000, 3) != 1 else good)))
        rows.append((i + 1000, prose(i, 60) if good else junk(i), None))
    folder = small_tables(spark, scratch, rows, labels)
    for r in language_id.document_languages(spark, folder).filter("doc_id < 1000").collect():
        assert r.held_out == (fold(r.doc_id, 4) == 2) and r.lang_pred == truth[r.doc_id][0] and 0 <= r.score <= 1
    for query, n, own, limit, good in ((quality.document_quality, 5, 0, 0.3, 1), (toxicity.document_toxicity, 3, 1, 0.7, 0)):
        found = query(spark, folder).filter("doc_id >= 1000").collect()
        assert all(r.held_out == (fold(r.doc_id, n) == own) and r.predicted == int(r.score >= limit) for r in found)
        assert sum(r.predicted == (good if truth[r.doc_id - 1000][1] else 1 - good) for r in found) >= 0.95 * len(found)
