"""Jobs that log NULL values in fields the business needs (I016 and I001)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import audit as A
from ..operators import rules as R
from ..sources.landing import ENTITIES, read_table
from .context import lines
from .store import RunStore

# Fields that must be present for a row to be usable at all: the keys.
MANDATORY_FIELDS = {
    "customers_raw": (["customer_id"], "customer_id"),
    "products_raw": (["product_id"], "product_id"),
    "orders_raw": (["order_id", "customer_id"], "order_id"),
    "order_items_raw": (["order_id", "product_id"], "order_id"),
    "payments_raw": (["order_id"], "order_id"),
}
# Fields the sales, delivery and payment metrics read.
ANALYTICAL_FIELDS = {
    "customers_raw": (["customer_city"], "customer_id"),
    "products_raw": (["category"], "product_id"),
    "orders_raw": (["purchased_at", "delivered_at"], "order_id"),
    "order_items_raw": (["price", "freight_value"], "order_id"),
    "payments_raw": (["payment_type", "payment_value"], "order_id"),
}


def _flag_nulls(spark: SparkSession, folder: str, fields: dict, issue_id: str,
                label: str) -> DataFrame:
    found = reduce(DataFrame.unionByName, [
        R.null_fields(lines(spark, folder, raw), cols, key, f"{ENTITIES[raw]}_staging",
                      issue_id).issues for raw, (cols, key) in fields.items()])
    store = RunStore(spark, label=label)
    log = read_table(spark, folder, "issue_log")
    catalog = A.upsert_catalog(read_table(spark, folder, "issue_reference"))
    rows = A.log_rows(found, catalog, A.next_id(log, "issue_log_id"))
    store.append(A.append_issues(log, rows), "issue_log_appended")
    return found.select("table_name", "column_name", "record_id", "source_file", "source_line",
                        "issue_id", F.col("status"))


def flag_null_mandatory_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with a NULL key or reference, each logged as I016 (null mandatory field)."""
    return _flag_nulls(spark, folder, MANDATORY_FIELDS, "I016", "null-mandatory")


def flag_null_analytical_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with a NULL field the metrics need, each logged as I001 (null analytical field)."""
    return _flag_nulls(spark, folder, ANALYTICAL_FIELDS, "I001", "null-analytical")
