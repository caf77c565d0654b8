"""Streaming ingest and validation of landed commerce files.

Every job reads landed files as a file stream with a declared schema, keeps
its progress in a checkpoint folder and writes to sinks that tolerate a
replayed micro-batch: the file sink commits each batch once, and
``foreachBatch`` sinks overwrite one folder per batch id.  Running a job
again with the same checkpoint resumes where it stopped, without losing or
repeating a line.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from ..functions.values import DEFAULT_AS_OF, DEFAULT_FLOOR, date_pair_text, key_text, valid_day
from ..operators.audit import describe_findings
from ..session import is_directory
from ..sources.files import text_schema
from ..sources.landing import LINE_ID, LOAD_ORDER, RAW_TABLES, table_path


def landed_schema(table: str) -> StructType:
    return StructType(text_schema(RAW_TABLES[table]).fields + [
        StructField("source_file", StringType(), True),
        StructField("source_line", LongType(), True),
        StructField("loaded_at", TimestampNTZType(), True)])


def read_landing_stream(spark: SparkSession, folder: str, table: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of a landed table: its folder of files, or its single file.

    New files appearing in the folder are picked up by later micro-batches.
    """
    reader = spark.readStream.schema(landed_schema(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(folder, table)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(folder)


def run_to_end(writer) -> None:
    """Start a stream that processes everything available, then stops."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_landed_lines(stream: DataFrame, sink: str, checkpoint: str) -> None:
    """Append each landed line to ``sink`` once.

    Copies of a line are dropped by a streaming deduplication on (file,
    line) without a watermark: a late line is never discarded, and the state
    keeps one key per line landed so far.
    """
    deduped = stream.dropDuplicates(LINE_ID)
    run_to_end(deduped.writeStream.format("parquet").outputMode("append")
               .option("checkpointLocation", checkpoint).option("path", sink))


def per_batch_folders(sink: str, write: Callable[[DataFrame, str], None]):
    """A ``foreachBatch`` function writing batch N to ``sink/batch=N``.

    A replayed batch overwrites its own folder, so replays never duplicate.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        write(batch, f"{sink}/batch={batch_id}")
    return handle


def first_version_stream(stream: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Running first version of each key in load order, as a streaming aggregate.

    ``min`` over (load order, values) is idempotent and order-free, so a
    version arriving late but earlier in load order replaces the kept one,
    and replayed batches change nothing.
    """
    payload = [c for c in columns if c not in LOAD_ORDER and c != key]
    first = F.min(F.struct(*[F.col(c) for c in LOAD_ORDER + payload])).alias("_first")
    return stream.groupBy(key).agg(first)


def dedupe_first_versions(stream: DataFrame, key: str, columns: list[str], sink: str,
                          checkpoint: str) -> None:
    """Keep the first landed version of each key; write each batch's updates."""
    agg = first_version_stream(stream, key, columns)
    run_to_end(agg.writeStream.outputMode("update")
               .option("checkpointLocation", checkpoint)
               .foreachBatch(per_batch_folders(
                   sink, lambda df, path: df.write.mode("overwrite").parquet(path))))


def read_first_versions(spark: SparkSession, sink: str, key: str,
                        columns: list[str]) -> DataFrame:
    """Fold the written updates into one row per key (the earliest version)."""
    updates = spark.read.parquet(sink)
    folded = updates.groupBy(key).agg(F.min("_first").alias("_first"))
    return folded.select(key, *[F.col(f"_first.{c}").alias(c) for c in columns if c != key])


def validate_order_lines(stream: DataFrame, floor: dt.date = DEFAULT_FLOOR,
                         as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Repair order dates line by line and tag the issue each line raised.

    I009 when either date was not valid (NULL included); else I010 when the
    delivery came before the purchase and was blanked; else no issue.
    """
    p, d = valid_day("purchased_at", floor, as_of), valid_day("delivered_at", floor, as_of)
    bad = p.isNull() | d.isNull()
    early = F.coalesce(d < p, F.lit(False))
    return stream.select(
        "source_file", "source_line", "order_id", "loaded_at",
        p.alias("purchased_at"), F.when(early, F.lit(None)).otherwise(d).alias("delivered_at"),
        F.when(bad, F.lit("I009")).when(early, F.lit("I010")).alias("issue"),
        date_pair_text("purchased_at", "delivered_at").alias("detected_value"),
        key_text("order_id").alias("record_id"))


def validate_orders_stream(stream: DataFrame, results: str, issues: str, checkpoint: str,
                           run_ts: dt.datetime) -> None:
    """Validate each distinct order line once; write lines and their issue-log rows."""
    checked = validate_order_lines(stream.dropDuplicates(LINE_ID))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        batch.drop("detected_value", "record_id").write.mode("overwrite").parquet(
            f"{results}/batch={batch_id}")
        found = batch.where(F.col("issue").isNotNull()).select(
            # Unique across batches, which hold far fewer rows than 2**46 each.
            (F.monotonically_increasing_id() + F.lit(batch_id + 1) * F.lit(1 << 46)).alias("issue_log_id"),
            F.col("issue").alias("issue_id"), F.lit("orders_staging").alias("table_name"),
            F.lit("purchased_at / delivered_at").alias("column_name"), "record_id", "detected_value",
            F.lit("OPEN").alias("status"))
        describe_findings(found, run_ts).write.mode("overwrite").parquet(f"{issues}/batch={batch_id}")
        batch.unpersist()

    run_to_end(checked.writeStream.outputMode("append")
               .option("checkpointLocation", checkpoint).foreachBatch(write))
