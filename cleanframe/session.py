"""Session settings and the shared working folder of a run."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings a cleaning job relies on.  Adaptive execution re-plans joins at
# runtime: it turns a join into a broadcast only when the measured side is
# under the broadcast threshold, and splits skewed partitions (a hot product
# or customer id) of semi, anti and inner joins.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    # Streaming deduplication keeps one key per landed line; RocksDB keeps
    # that state on local disk instead of the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "cleanframe",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the settings above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


# Rows that a shuffle has mixed take about a third less room than with Spark's default.
TABLE_OPTIONS = {"compression": "zstd"}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; cleanframe writes run tables and "
            "checkpoints to that shared folder")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run under the checkpoint root."""
    return f"{checkpoint_root(spark)}/cleanframe/{label}-{uuid.uuid4().hex[:12]}"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system holds it."""
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def is_directory(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries that run inside remove their shuffle files as they end.

    Otherwise these stay on disk until the driver happens to collect its garbage, and a job of
    many steps holds the shuffles of all of them at once.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet and read it back; its shuffle files go once it is written."""
    spark = df.sparkSession
    with freeing_shuffles(spark):
        df.write.mode(mode).options(**TABLE_OPTIONS).parquet(path)
    return spark.read.parquet(path)


def materialize(df, label: str):
    """Write ``df`` as Parquet under the checkpoint root and read it back.

    This cuts the lineage like a checkpoint, but in a columnar file that is
    written in one job and read with column pruning; values computed on the
    way (such as row positions) are fixed from then on.
    """
    return write_table(df, new_run_dir(df.sparkSession, label))
