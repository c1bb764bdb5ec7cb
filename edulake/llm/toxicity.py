"""Toxicity by multiple-instance learning: document labels train sentence scores."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edulake.llm.labelled import documents_with, fit_in_one_task, fold
from edulake.llm.textbytes import LOWER, map_texts, mixed, per_row, span_hashes, text_bytes, word_spans
from edulake.sources.tables import read_table, spread

#: Word buckets as a power of two.
BITS = 20

#: Inflected forms share their beginning: the first so many bytes of a longer word count as well.
STEMS = (4, 5)

#: Bytes that end a sentence: line feed, exclamation mark, full stop and question mark.
STOPS = np.zeros(256, bool)
STOPS[[10, 33, 46, 63]] = True


def _sentences(column: pa.Array):
    """Buckets of words and of their stems, the sentence of each, and each sentence's text and place in it.

    Sentences are numbered through the piece; one without a word is none.
    """
    data, starts = text_bytes(column)
    data = LOWER[data]
    begin, end = word_spans(data, starts)
    text = np.searchsorted(starts, begin, side="right") - 1
    place = np.cumsum(STOPS[data])[begin] if len(data) else begin
    new = np.ones(len(begin), bool)
    new[1:] = (text[1:] != text[:-1]) | (place[1:] != place[:-1])
    sentence = np.cumsum(new) - 1
    last = np.append(np.flatnonzero(new)[1:], len(begin)) - 1 if len(begin) else begin
    longer = [np.flatnonzero(end - begin > n) for n in STEMS]
    hashes = span_hashes(data, np.concatenate([begin, *(begin[x] for x in longer)]), np.concatenate([end, *(begin[x] + n for n, x in zip(STEMS, longer))]))
    hashes[len(begin) :] += np.uint64(1)
    return mixed(hashes, BITS), np.concatenate([sentence, *(sentence[x] for x in longer)]), text[new], begin[new] - starts[text[new]], end[last] - starts[text[new]]


def fit(texts: pa.Array, labels: np.ndarray, steps: int = 300, rate: float = 0.1, least: int = 5, lean: float = 3.0, decay: float = 1e-5) -> dict[str, np.ndarray]:
    """Learn word weights so that the noisy-or of a document's sentence scores matches its label.

    A document is toxic with probability ``1 - product(1 - p)`` over its sentences' probabilities ``p``. Words
    and stems take part if at least ``least`` of the texts have them, and toxic texts ``lean`` times as often
    as others. Gradient descent with per-weight step sizes (Adam) over the whole sample.
    """
    words, sentence, text, _, _ = _sentences(texts)
    pairs = np.unique((text[sentence].astype(np.int64) << BITS) | words)
    toxic = labels > 0
    found, bad = (np.bincount(x & ((1 << BITS) - 1), minlength=1 << BITS) for x in (pairs, pairs[toxic[pairs >> BITS]]))
    telling = (found >= least) & (bad / toxic.sum() >= lean * (found - bad + 0.5) / (~toxic).sum())
    keep = telling[words]
    pairs = np.unique((sentence[keep].astype(np.int64) << BITS) | words[keep])
    known, words = np.unique(pairs & ((1 << BITS) - 1), return_inverse=True)
    sentence = pairs >> BITS
    weights = np.zeros(len(known) + 1)
    weights[-1] = -5.0
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        z = np.bincount(sentence, weights[:-1][words], minlength=len(text)) + weights[-1]
        p = 1 / (1 + np.exp(-np.clip(z, -40, 40)))
        clean = np.bincount(text, np.log1p(-np.minimum(p, 1 - 1e-12)), minlength=len(labels))
        odds = np.exp(clean) / np.maximum(-np.expm1(clean), 1e-9)
        slope = np.where(toxic[text], -odds[text], 1.0) * p
        gradient = np.append(np.bincount(words, slope[sentence], minlength=len(known)), slope.sum()) / len(labels)
        gradient[:-1] += decay * weights[:-1]
        first += 0.1 * (gradient - first)
        second += 0.01 * (gradient**2 - second)
        weights -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    out = np.zeros((1 << BITS), np.float32)
    out[known] = weights[:-1]
    return {"words": out, "bias": weights[-1:]}


def score_sentences(documents: DataFrame, model: dict[str, np.ndarray] | None, key: str = "doc_id", text: str = "text", least: float = 0.5) -> DataFrame:
    """``key, score, offending``: a text's toxicity from 0 to 1, and the sentences that make it so.

    ``offending`` lists the sentences whose own probability is ``least`` or more, in order, as
    ``begin, end`` (bytes of the UTF-8 text) and ``score``. A text that is NULL or has no word scores 0, as does every
    text without a model. Other columns of ``documents`` are not read.
    """
    texts = documents.select(key, text)
    spans = "array<struct<begin:long,end:long,score:double>>"
    if model is None:
        return texts.select(key, F.lit(0.0).alias("score"), F.array().cast(spans).alias("offending"))
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def score(column: pa.Array) -> dict[str, object]:
        m = sent.value
        words, sentence, owner, begin, end = _sentences(column)
        # each word or stem counts once in its sentence, as in training
        known = m["words"][words] != 0
        pairs = np.unique((sentence[known].astype(np.int64) << BITS) | words[known])
        z = np.bincount(pairs >> BITS, m["words"][pairs & ((1 << BITS) - 1)], minlength=len(owner)) + m["bias"][0]
        p = 1 / (1 + np.exp(-np.clip(z, -40, 40)))
        first = np.searchsorted(owner, np.arange(len(column) + 1))
        total = -np.expm1(per_row(np.log1p(-np.minimum(p, 1 - 1e-12)), first[:-1], first[1:]))
        bad = np.flatnonzero(p >= least)
        found = pa.StructArray.from_arrays([pa.array(begin[bad]), pa.array(end[bad]), pa.array(p[bad])], ["begin", "end", "score"])
        return {"score": np.clip(total, 0, 1), "offending": pa.ListArray.from_arrays(np.searchsorted(owner[bad], np.arange(len(column) + 1)).astype(np.int32), found)}

    return map_texts(texts, score, f"`{key}` {dict(documents.dtypes)[key]}, score double, offending {spans}")


def document_toxicity(spark: SparkSession, source_dir: str, sample: int = 4000, threshold: float = 0.7) -> DataFrame:
    """Score the toxicity of every document and point to its offending sentences.

    The model learns from about ``sample`` labelled documents of each class, drawn from the two
    thirds of the documents that are not held out; ``predicted`` is 1 from ``threshold`` on.
    """
    documents = spread(read_table(spark, source_dir, "documents"), ["doc_id"])
    labels = read_table(spark, source_dir, "labels").filter(fold("doc_id", 3) != 1)
    model = fit_in_one_task(documents_with(documents, labels, "toxic", sample), "doc_id", "text", "toxic", fit)
    return score_sentences(documents, model).select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"), "offending")
