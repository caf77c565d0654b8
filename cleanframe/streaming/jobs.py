"""Streaming jobs over a landing folder; each returns the stream's final result."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..functions.values import DEFAULT_RUN_TS
from ..session import new_run_dir
from . import landing as S

CUSTOMER_COLUMNS = ["customer_id", "customer_name", "customer_city", "source_file",
                    "source_line"]


def landing_files_stream(spark: SparkSession, folder: str, run_dir: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Run (or resume) the item-line ingest of ``folder`` under ``run_dir``."""
    stream = S.read_landing_stream(spark, folder, "order_items_raw", max_files_per_trigger)
    S.ingest_landed_lines(stream, f"{run_dir}/order_items_raw", f"{run_dir}/_checkpoint")
    return spark.read.parquet(f"{run_dir}/order_items_raw").select(
        "order_id", "product_id", "price", "freight_value", "source_file", "source_line",
        "loaded_at")


def stream_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landed order-item lines ingested as a stream, each distinct line once."""
    return landing_files_stream(spark, folder, new_run_dir(spark, "stream-items"))


def dedupe_customers_stream(spark: SparkSession, folder: str, run_dir: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Run (or resume) the streaming customer deduplication under ``run_dir``."""
    stream = S.read_landing_stream(spark, folder, "customers_raw", max_files_per_trigger)
    S.dedupe_first_versions(stream, "customer_id", CUSTOMER_COLUMNS,
                            f"{run_dir}/updates", f"{run_dir}/_checkpoint")
    return S.read_first_versions(spark, f"{run_dir}/updates", "customer_id", CUSTOMER_COLUMNS)


def stream_dedupe_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The first landed version of each customer id, kept by a streaming aggregate."""
    return dedupe_customers_stream(spark, folder, new_run_dir(spark, "stream-customers"))


def validate_orders_stream(spark: SparkSession, folder: str, run_dir: str,
                           max_files_per_trigger: int | None = None,
                           run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Run (or resume) the streaming order-date validation under ``run_dir``."""
    stream = S.read_landing_stream(spark, folder, "orders_raw", max_files_per_trigger)
    S.validate_orders_stream(stream, f"{run_dir}/orders", f"{run_dir}/issue_log",
                             f"{run_dir}/_checkpoint", run_ts)
    return spark.read.parquet(f"{run_dir}/orders").select(
        "source_file", "source_line", "order_id", "purchased_at", "delivered_at", "issue")


def stream_validate_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines with repaired dates and their issue, validated as a stream."""
    return validate_orders_stream(spark, folder, new_run_dir(spark, "stream-orders"))


# DuckDB statements of the final results, used to test the jobs above.
STREAM_LANDING_FILES_SQL = (
    "SELECT DISTINCT order_id, product_id, price, freight_value, source_file, source_line, "
    "loaded_at FROM order_items_raw")

STREAM_DEDUPE_CUSTOMERS_SQL = (
    "SELECT customer_id, customer_name, customer_city, source_file, source_line FROM "
    "(SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY loaded_at, source_file, "
    "source_line) AS rn FROM customers_raw) WHERE rn = 1")

_VALID = ("(CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND "
          "try_strptime({c}, '%Y-%m-%d')::DATE BETWEEN DATE '2000-01-01' AND DATE '2025-01-01' "
          "THEN try_strptime({c}, '%Y-%m-%d')::DATE END)")
STREAM_VALIDATE_ORDERS_SQL = (
    "SELECT source_file, source_line, order_id, vp, CASE WHEN vd < vp THEN NULL ELSE vd END, "
    "CASE WHEN vp IS NULL OR vd IS NULL THEN 'I009' WHEN vd < vp THEN 'I010' END FROM "
    f"(SELECT *, {_VALID.format(c='purchased_at')} AS vp, {_VALID.format(c='delivered_at')} AS vd "
    "FROM (SELECT DISTINCT * FROM orders_raw))")
