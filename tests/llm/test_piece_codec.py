"""SentencePiece encoding against the library, with and without a compiled character map."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from edulake.llm.piece_codec import codec, decode_pieces, document_pieces, encode_pieces
from edulake.llm.piece_model import NORMALIZER, PREFIX, RULES, SQUEEZE, default_path, fields, parse, read_model, wrapped

ODD = ["", None, " ", "  a", "a  b ", "▁", "▁▁a ▁b", "\n\t x", "</s><s>", "<0x0A>", "日本語 テスト　です", "\x00a\x00", "é é ﬁ ½ ①", "😀 a😀b", "a" * 3000, " " * 77, "\x01", "　", "á́b   c"]


def with_rules(rule: str, prefix: bool, squeeze: bool) -> bytes:
    """The vocabulary's model with another way to normalise."""
    data = read_model(None)
    rules = dict(fields(dict(fields(SentencePieceNormalizer(rule_name=rule).serialized_model_proto()))[NORMALIZER]))[RULES]
    spec = wrapped(RULES, rules) + bytes([PREFIX << 3, prefix, SQUEEZE << 3, squeeze])
    return b"".join(wrapped(f, v) for f, v in fields(data) if f != NORMALIZER) + wrapped(NORMALIZER, spec)


def random_texts(seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("ab  ▁é́ﬁ½①日　 ​\x01Å가ㄱ😀\n") for _ in range(rng.randint(0, 30))) for _ in range(400)]


@pytest.mark.parametrize("model", [None, ("nmt_nfkc", 1, 1), ("nmt_nfkc", 0, 1), ("nfkc_cf", 1, 0), ("nfkc", 0, 0)], ids=str)
def test_equals_library(model):
    data = with_rules(*model) if model else read_model(None)
    own, library = codec(data), SentencePieceProcessor(model_proto=data)
    texts = ODD + random_texts(1)
    ids, offsets, begins, ends = own.encode(pa.array(texts, pa.string()))
    expected = library.encode([t or "" for t in texts])
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == expected
    assert own.decode(ids, offsets) == library.decode(expected)
    for text, a, b in zip(texts, offsets, offsets[1:]):
        size = len((text or "").encode())
        assert (begins[a:b] <= ends[a:b]).all() and (np.diff(begins[a:b]) >= 0).all()
        assert a == b or (begins[a] >= 0 and ends[b - 1] <= size)


def test_spans_are_original_bytes():
    own = codec(with_rules("nmt_nfkc", 1, 1))
    text = "  ﬁne   ½ cafés"
    ids, _, begins, ends = own.encode(pa.array([text]))
    raw = text.encode()
    spans = [raw[a:b].decode() for a, b in zip(begins.tolist(), ends.tolist())]
    pieces = [own.model.pieces[i] for i in ids.tolist()]
    assert any("é" in p and "é" in s for p, s in zip(pieces, spans))
    # all pieces of a rewritten character stand for the whole of it
    assert [s.strip() for p, s in zip(pieces, spans) if p.strip("▁") in ("1", "⁄", "2")] == ["½"] * 3
    assert "".join(s for p, s in zip(pieces, spans) if p not in ("⁄", "2")).replace(" ", "") == text.replace(" ", "")


def test_frame(spark):
    library = SentencePieceProcessor(model_file=default_path())
    texts = ODD + ["Twice the same.", "Twice the same."]
    docs = spark.createDataFrame([(i, t, "x", i) for i, t in enumerate(texts)], "doc_id long, text string, ids string, begins int")
    pieces = encode_pieces(docs)
    rows = {r.doc_id: r for r in pieces.collect()}
    back = {r.doc_id: r.text for r in decode_pieces(pieces).collect()}
    assert len(rows) == len(back) == len(texts)
    for i, text in enumerate(texts):
        expected = library.encode(text or "", add_eos=True)
        assert rows[i].ids == expected and back[i] == library.decode(expected)
        assert rows[i].begins[-1] == rows[i].ends[-1] == len((text or "").encode())
    assert encode_pieces(docs.limit(0)).count() == 0
    unended = encode_pieces(docs, end=False).filter("doc_id = 0").first()
    assert unended.ids == []
    assert decode_pieces(spark.createDataFrame([(None, "old")], "ids array<int>, text string")).first().text == ""


def test_documents(spark, small):
    library = SentencePieceProcessor(model_file=default_path())
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    rows = document_pieces(spark, small).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = library.encode(texts[r.doc_id], add_eos=True)
        digests = [hashlib.sha256(t.encode()).hexdigest() for t in (" ".join(map(str, ids)), library.decode(ids))]
        assert [r.n_tokens, r.ids_sha256, r.decoded_sha256, r.reach] == [len(ids), *digests, len(texts[r.doc_id].encode())]


def test_refused():
    with pytest.raises(ValueError, match="byte fallback"):
        parse(SentencePieceNormalizer(rule_name="nfkc").serialized_model_proto())
