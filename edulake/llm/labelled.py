"""Labelled training rows for the text classifiers."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(key: str, folds: int) -> Column:
    """The fold a row belongs to: the CRC-32 of its key written as text, modulo ``folds``."""
    return F.pmod(F.crc32(F.col(key).cast("string")), F.lit(folds))


def bounded_sample(rows: DataFrame, key: str, label: str, most: int) -> DataFrame:
    """About ``most`` rows of each label, or all of them where there are fewer.

    The choice depends only on a hash of the key, so a task that runs again picks the same rows. Labels are few; their
    counts come to the driver, and texts need not be read for them. Rows without a label are left out.
    """
    rows = rows.filter(F.col(label).isNotNull())
    counts = [(r[0], r[1]) for r in rows.groupBy(label).count().collect()]
    if not counts:
        return rows.limit(0)
    share = F.lit(0.0)
    for value, n in counts:
        share = F.when(F.col(label) == F.lit(value), F.lit(min(1.0, most / n))).otherwise(share)
    return rows.filter(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 30)) < share * (1 << 30))


def fit_in_one_task(sample: DataFrame, key: str, text: str, label: str, fit: Callable[[pa.Array, np.ndarray], dict[str, np.ndarray]]) -> dict[str, np.ndarray] | None:
    """Run ``fit`` on a bounded sample in one executor task and bring back the arrays it learns.

    ``fit`` gets the texts and their labels (int) in order of ``key``. Only the model, whose size is fixed,
    passes through the driver. None if the sample lacks one of two classes.
    """
    def run(batches):
        table = pa.Table.from_batches(list(batches))
        labels = table.column(1).to_numpy() if table.num_rows else np.zeros(0, int)
        if len(np.unique(labels)) > 1:
            for name, values in fit(pa.concat_arrays(table.column(0).chunks), labels).items():
                yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([str(values.dtype)]), pa.array([list(values.shape)], pa.list_(pa.int64())), pa.array([values.tobytes()])], ["name", "type", "shape", "data"])

    rows = sample.select(F.coalesce(text, F.lit("")).alias("text"), F.col(label).cast("int").alias("label"), F.col(key).alias("key"))
    rows = rows.repartition(1).sortWithinPartitions("key", "text").select("text", "label")
    found = rows.mapInArrow(run, "name string, type string, shape array<long>, data binary").collect()
    return {r["name"]: np.frombuffer(bytes(r["data"]), r["type"]).reshape(r["shape"]) for r in found} or None


def documents_with(documents: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """``doc_id, text`` and ``label`` of about ``most`` labelled documents of each label value.

    Ids are drawn from the narrow label table first, so the join carries the texts of these rows only. A
    document labelled twice with the same value counts once.
    """
    chosen = bounded_sample(labels.select("doc_id", label), "doc_id", label, most).distinct()
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
