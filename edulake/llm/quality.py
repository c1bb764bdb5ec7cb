"""Text quality: a supervised subword-embedding classifier, trained by stochastic gradient descent."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edulake.llm.labelled import documents_with, fit_in_one_task, fold
from edulake.llm.textbytes import map_texts, mixed, ngram_hashes, per_row, span_hashes, text_bytes, word_spans
from edulake.sources.tables import read_table, spread

#: Buckets of each kind of feature as a power of two; length of the vectors.
BITS = 16
WIDTH = 8

#: Character n-gram length in bytes.
GRAM = 3

#: Bytes of words as they stand in the text, punctuation included: all but white space.
VISIBLE = np.ones(256, bool)
VISIBLE[[9, 10, 11, 12, 13, 32]] = False

REPEATED = np.uint64(1)


def _features(column: pa.Array):
    """For words, word pairs and character n-grams: the bucket of each, and its range in every text.

    A pair of equal words is the same feature whatever the word, so repetition can be learned.
    """
    data, starts = text_bytes(column)
    begin, end = word_spans(data, starts, VISIBLE)
    words = span_hashes(data, begin, end)
    first = np.searchsorted(begin, starts)
    pairs = np.where(words[1:] == words[:-1], REPEATED, words[:-1] * np.uint64(31) + words[1:])
    last = max(0, len(data) - GRAM + 1)
    yield mixed(words, BITS), first[:-1], first[1:]
    yield mixed(pairs, BITS) + np.int32(1 << BITS), np.minimum(first[:-1], len(pairs)), np.maximum(first[1:] - 1, np.minimum(first[:-1], len(pairs)))
    yield mixed(ngram_hashes(data, GRAM), BITS) + np.int32(2 << BITS), np.minimum(starts[:-1], last), np.maximum(starts[1:] - GRAM + 1, np.minimum(starts[:-1], last))


def fit(texts: pa.Array, labels: np.ndarray, passes: int = 6, rate: float = 0.5, seed: int = 7) -> dict[str, np.ndarray]:
    """Learn feature vectors and a softmax output; return each feature's pull towards each class.

    A text is the mean of its features' vectors, and the output is linear in that mean, so the
    product of vectors and output weights is all that scoring needs. Features never seen pull nowhere.
    """
    random = np.random.default_rng(seed)
    classes = np.unique(labels)
    target = np.searchsorted(classes, labels)
    vectors = random.uniform(-1 / WIDTH, 1 / WIDTH, (3 << BITS, WIDTH)).astype(np.float32)
    output, bias = np.zeros((WIDTH, len(classes)), np.float32), np.zeros(len(classes), np.float32)
    seen = np.zeros(3 << BITS, bool)
    bags = []
    for i in range(len(texts)):
        found, counts = np.unique(np.concatenate([buckets for buckets, _, _ in _features(texts.slice(i, 1))]), return_counts=True)
        seen[found] = True
        bags.append((found, (counts / max(1, counts.sum())).astype(np.float32)))
    for step in range(passes):
        pace = rate * (1 - step / passes)
        for i in random.permutation(len(bags)):
            found, share = bags[i]
            mean = share @ vectors[found]
            raw = np.exp((z := mean @ output + bias) - z.max())
            slope = raw / raw.sum()
            slope[target[i]] -= 1
            back = output @ slope
            output -= pace * np.outer(mean, slope)
            bias -= 0.1 * pace * slope
            vectors[found] -= (pace * len(found) ** 0.5 * share)[:, None] * back
    pull = vectors @ output
    pull[~seen] = 0
    return {"classes": classes, "pull": pull.T.copy(), "bias": bias}


def predict(documents: DataFrame, model: dict[str, np.ndarray] | None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, score``: the probability of the highest class for each whole text, from 0 to 1.

    A NULL text counts as empty; an empty text gets what the output's bias alone says. Without a
    model every score is 0.5. Other columns of ``documents`` are not read.
    """
    texts = documents.select(key, text)
    if model is None:
        return texts.select(key, F.lit(0.5).alias("score"))
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def score(column: pa.Array) -> dict[str, object]:
        m = sent.value
        total, n = np.zeros((len(column), len(m["classes"]))), np.zeros(len(column))
        for buckets, begin, end in _features(column):
            n += end - begin
            for j in range(1, len(m["classes"])):
                total[:, j] += per_row((m["pull"][j] - m["pull"][0])[buckets], begin, end)
        z = total / np.maximum(n, 1)[:, None] + m["bias"]
        raw = np.exp(z - z.max(axis=1, keepdims=True))
        return {"score": raw[:, -1] / raw.sum(axis=1)}

    return map_texts(texts, score, f"`{key}` {dict(documents.dtypes)[key]}, score double")


def document_quality(spark: SparkSession, source_dir: str, sample: int = 3000, threshold: float = 0.3) -> DataFrame:
    """Score the quality of every document; ``predicted`` is 1 from ``threshold`` on.

    The model learns from about ``sample`` labelled documents of each class, drawn from the four
    fifths of the documents that are not held out.
    """
    documents = spread(read_table(spark, source_dir, "documents"), ["doc_id"])
    labels = read_table(spark, source_dir, "labels").filter(fold("doc_id", 5) != 0)
    model = fit_in_one_task(documents_with(documents, labels, "quality", sample), "doc_id", "text", "quality", fit)
    return predict(documents, model).select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
