"""Access to the raw input tables and to shared storage named by the session."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read raw input table ``name`` stored as ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame, by: list[str] | None = None, min_partitions: int | None = None) -> DataFrame:
    """Give an input of less than half of ``min_partitions`` (default: the cluster's parallelism) that many partitions.

    One that has almost enough stays as it is: a shuffle of all its rows would cost more than a few idle cores.
    A large table stored as many files or row groups already has plenty of splits and is returned
    as is; a table stored as one row group would otherwise run every step up to the first shuffle
    in a single task. The redistribution hashes ``by`` (deterministic under task retries); without
    ``by`` it is round-robin, which Spark makes deterministic by sorting first.
    """
    try:
        want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
        have = df.rdd.getNumPartitions()
    except Exception:  # sessions without RDD access (Spark Connect) leave the split to Spark
        return df
    if 2 * have >= want:
        return df
    return df.repartition(want, *by) if by else df.repartition(want)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that write intermediate tables, checkpoints or streaming state put them here, so every
    executor sees them and a lost executor loses nothing. Without the setting, a session that runs
    on this machine alone gets a temporary folder; on a cluster it is an error: set
    ``--conf spark.checkpoint.dir=...`` to a folder on shared storage.
    """
    conf = spark.sparkContext.getConf()
    d = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d and spark.sparkContext.master.partition("[")[0] == "local":
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="edulake-"))
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder on shared storage")
    return d.rstrip("/")


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/edulake/{purpose}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write under the shared folder (if the context has none yet)."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Within it, the shuffle files of a write are removed when the write ends.

    Otherwise they stay until the driver happens to collect garbage, and a job of many steps fills the disks.
    """
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


#: Folders that this process has stored steps in.
_stored: set[str] = set()


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as a table in the shared folder and read back.

    Later steps start from the stored rows: the plan behind them is cut, they are computed once
    however often they are used, and a lost executor does not bring them back into question.
    """
    path = run_dir(df.sparkSession, purpose)
    _stored.add(path.rpartition("/")[2])
    with shuffles_removed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def drop_stored(*steps: DataFrame) -> None:
    """Remove the files of ``steps``, as ``stored`` returned them, once nothing will read them any more.

    Only folders that ``stored`` made in this process are removed.
    """
    for step in steps:
        for folder in {file.rpartition("/")[0] for file in step.inputFiles()}:
            if folder.rpartition("/")[2] in _stored:
                sc = step.sparkSession.sparkContext
                path = sc._jvm.org.apache.hadoop.fs.Path(folder)
                path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(path, True)
