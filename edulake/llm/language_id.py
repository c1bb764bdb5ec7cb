"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edulake.llm.labelled import bounded_sample, fold
from edulake.llm.textbytes import LOWER, WORD, map_texts, mixed, ngram_hashes, per_row, pieces, text_bytes
from edulake.sources.tables import read_table, spread

#: N-gram lengths in bytes, and buckets of each length as a power of two.
SIZES = (2, 3, 4)
BITS = 14

UNKNOWN = "und"

#: Small letters stay; whatever is no letter or digit reads as a space.
PLAIN = np.where(WORD, LOWER, 32).astype(np.uint8)


@dataclass(frozen=True)
class LanguageModel:
    """Languages in order, the log-probability of each n-gram bucket by language, and the log-priors."""

    languages: list[str]
    weights: np.ndarray
    priors: np.ndarray


def _grams(column: pa.Array):
    """For each n-gram length: the bucket at every place, and the range of places of every text."""
    data, starts = text_bytes(column)
    data = PLAIN[data]
    keep = np.ones(len(data), bool)
    keep[1:] = (data[1:] != 32) | (data[:-1] != 32)
    places = np.concatenate([[0], np.cumsum(keep)])
    data, starts = data[keep], places[starts]
    for k, n in enumerate(SIZES):
        last = max(0, len(data) - n + 1)
        buckets = mixed(ngram_hashes(data, n), BITS) + np.int32(k << BITS)
        yield buckets, np.minimum(starts[:-1], last), np.minimum(np.maximum(starts[1:] - n + 1, starts[:-1]), last)


def train(labelled: DataFrame, smoothing: float = 0.5) -> LanguageModel | None:
    """Count n-grams by language over ``labelled`` (columns ``text``, ``lang``) and turn them into
    log-probabilities.

    Counting runs where the rows are; each task sends at most one count per bucket and language, which are
    summed by key. None if there is nothing to learn from.
    """
    rows = labelled.select("lang", "text").filter("lang is not null and text is not null")

    def count(batches):
        found: dict[str, np.ndarray] = {}
        for batch in batches:
            column, languages = batch.column(1), np.array(batch.column(0).to_pylist(), object)
            for at, end in pieces(column):
                piece, names = column.slice(at, end - at), languages[at:end]
                for buckets, begin, stop in _grams(piece):
                    for name in set(names):
                        total = found.setdefault(name, np.zeros(len(SIZES) << BITS, np.int64))
                        step = np.zeros(len(buckets) + 1, np.int8)
                        own = (names == name) & (stop > begin)
                        np.add.at(step, begin[own], 1)
                        np.add.at(step, stop[own], -1)
                        total += np.bincount(buckets[np.cumsum(step[:-1], dtype=np.int8) > 0], minlength=len(total))
        for name, total in found.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(used), pa.string()), pa.array(used), pa.array(total[used])], ["lang", "bucket", "n"])

    sums = rows.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    if sums.empty:
        return None
    languages = sorted(set(sums.lang))
    counts = np.full((len(languages), len(SIZES) << BITS), smoothing)
    counts[np.searchsorted(languages, sums.lang), sums.bucket] += sums.n
    by_size = counts.reshape(len(languages), len(SIZES), 1 << BITS)
    weights = np.log(by_size / by_size.sum(axis=2, keepdims=True)).reshape(counts.shape)
    return LanguageModel(languages, weights.astype(np.float32), np.zeros(len(languages)))


def predict(documents: DataFrame, model: LanguageModel | None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, lang_pred, score, fit, grams``: each text's most probable language and its probability, from 0 to 1.

    ``score`` compares the known languages only and nears 1 with length. ``fit`` tells whether the text is in
    the language at all: the mean over its ``grams`` n-grams of how much likelier the language makes them than
    chance does, as a logarithm; it is below 0 for unknown languages and random letters.
    A text that is NULL or has no letter is ``und`` with score 0, as is every text if there is no
    model. Of equally probable languages the first by name wins. Whole texts count; other columns
    of ``documents`` are not read.
    """
    texts = documents.select(F.col(key), F.when(F.col(text).rlike(r"\p{L}"), F.col(text)).alias(text))
    kind = dict(documents.dtypes)[key]
    if model is None:
        return texts.select(key, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(0.0).alias("fit"), F.lit(0).cast("long").alias("grams"))
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def score(column: pa.Array) -> dict[str, object]:
        m = sent.value
        total = np.tile(m.priors, (len(column), 1))
        grams = np.zeros(len(column), np.int64)
        for buckets, begin, end in _grams(column):
            grams += np.maximum(end - begin, 0)
            for j in range(len(m.languages)):
                total[:, j] += per_row(m.weights[j][buckets], begin, end)
        best = total.argmax(axis=1)
        shares = 1 / np.exp(np.maximum(total - total[np.arange(len(total)), best][:, None], -700)).sum(axis=1)
        fit = (total.max(axis=1) - m.priors[best]) / np.maximum(grams, 1) + BITS * np.log(2)
        unknown = column.is_null().to_numpy(zero_copy_only=False)
        names = np.where(unknown, UNKNOWN, np.array(m.languages, object)[best])
        return {"lang_pred": pa.array(names, pa.string()), "score": np.where(unknown, 0.0, shares), "fit": np.where(grams == 0, 0.0, fit), "grams": grams}

    return map_texts(texts, score, f"`{key}` {kind}, lang_pred string, score double, fit double, grams long")


def document_languages(spark: SparkSession, source_dir: str, sample: int = 4000) -> DataFrame:
    """Predict the language of every document.

    The model learns from about ``sample`` documents of each declared language, drawn from the
    three quarters of the documents that are not held out.
    """
    documents = spread(read_table(spark, source_dir, "documents"), ["doc_id"])
    known = documents.filter(fold("doc_id", 4) != 2)
    model = train(bounded_sample(known, "doc_id", "lang", sample))
    return predict(documents, model).select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")
