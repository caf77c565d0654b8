"""Data-quality reports for triage and the dashboard.

How late lines land, how old the open issues are, how the orphan registry
stands against parents that have landed since, and which customers changed
between landings.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.values import DEFAULT_AS_OF, valid_day
from ..sources.landing import LOAD_ORDER, read_table
from .audit import PARENT_SOURCES
from .context import lines
from .gold import counted_orders

# Lag buckets in days: (label, lowest lag, highest lag), lowest first.
LAG_BUCKETS = [("before purchase", None, -1), ("0-7", 0, 7), ("8-30", 8, 30),
               ("31-90", 31, 90), ("91-365", 91, 365), ("over 365", 366, None)]
# Age buckets of open issues in days.
AGE_BUCKETS = [("0-7", 0, 7), ("8-30", 8, 30), ("31-90", 31, 90), ("91-180", 91, 180),
               ("over 180", 181, None)]


def _bucket(days: Column, buckets: list[tuple[str, int | None, int | None]]) -> Column:
    out = F.lit(None).cast("string")
    for label, lo, hi in reversed(buckets):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (days >= lo)
        if hi is not None:
            cond = cond & (days <= hi)
        out = F.when(cond, F.lit(label)).otherwise(out)
    return out


def late_landing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per table, purchase month and landing lag, to size late data.

    An order line's lag is from its own valid purchase date to the day it
    landed; an item or payment line's lag is from its order's purchase date
    (the order's first landed line) to the day the line landed.  Lines
    without a valid purchase date to measure from are left out.
    """
    orders = lines(spark, folder, "orders_raw").select(
        F.lit("orders_raw").alias("table_name"), valid_day("purchased_at").alias("day"),
        "loaded_at")
    bought = counted_orders(spark, folder).select("order_id", "purchase_day")
    children = [
        lines(spark, folder, t).select("order_id", "loaded_at").join(bought, "order_id")
        .select(F.lit(t).alias("table_name"), F.col("purchase_day").alias("day"), "loaded_at")
        for t in ("order_items_raw", "payments_raw")]
    lagged = reduce(DataFrame.unionByName, [orders] + children).where(F.col("day").isNotNull())
    lag = F.datediff(F.to_date("loaded_at"), F.col("day"))
    return (lagged.groupBy("table_name", F.trunc("day", "month").alias("month"),
                           _bucket(lag, LAG_BUCKETS).alias("lag_bucket"))
            .agg(F.count(F.lit(1)).alias("lines"), F.max(lag).alias("max_lag_days")))


def issue_backlog_by_age(spark: SparkSession, folder: str,
                         as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Open issues per code and age on the run date, with the oldest detection."""
    log = read_table(spark, folder, "issue_log").where(F.col("status") == "OPEN")
    age = F.datediff(F.lit(as_of), F.to_date("detected_at"))
    return (log.groupBy("issue_id", _bucket(age, AGE_BUCKETS).alias("age_bucket"))
            .agg(F.count(F.lit(1)).alias("open_issues"),
                 F.min("detected_at").alias("oldest_detected_at")))


def orphan_registry_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Registry rows per relationship and status, and how many missing parents have landed."""
    landed = reduce(DataFrame.unionByName, [
        read_table(spark, folder, raw).select(
            F.lit(table).alias("parent_table"), F.lit(column).alias("parent_column"),
            F.col(column).alias("missing_parent_id"))
        for table, column, raw in PARENT_SOURCES]).where(
        F.col("missing_parent_id").isNotNull()).distinct().withColumn("_landed", F.lit(True))
    registry = read_table(spark, folder, "orphan_records").join(
        landed, ["parent_table", "parent_column", "missing_parent_id"], "left")
    return (registry.groupBy("parent_table", "child_table", "status")
            .agg(F.count(F.lit(1)).alias("registry_rows"),
                 F.count_distinct("missing_parent_id").alias("missing_parents"),
                 F.count_distinct(F.when(F.col("_landed"), F.col("missing_parent_id")))
                 .alias("landed_parents"))
            .withColumn("landed_share", F.col("landed_parents") / F.col("missing_parents")))


def _differs(column: str):
    """Whether the rows of a group hold more than one value, NULL counting as one."""
    present = F.count(column)
    return (F.coalesce(F.min(column) != F.max(column), F.lit(False))
            | ((present > 0) & (present < F.count(F.lit(1)))))


def customer_version_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose landings differ in name or city: first and latest version.

    A customer who changed and later changed back is listed too.

    First and latest are the least and greatest rows in load order, both
    found by one aggregate with a map-side combine.
    """
    customers = lines(spark, folder, "customers_raw").where(F.col("customer_id").isNotNull())
    cols = LOAD_ORDER + ["customer_name", "customer_city"]
    versions = customers.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min(F.struct(*cols)).alias("_first"), F.max(F.struct(*cols)).alias("_last"),
        _differs("customer_name").alias("name_changed"),
        _differs("customer_city").alias("city_changed"))
    out = versions.where(F.col("versions") > 1).select(
        "customer_id", "versions",
        F.col("_first.customer_name").alias("first_name"),
        F.col("_first.customer_city").alias("first_city"),
        F.col("_last.customer_name").alias("latest_name"),
        F.col("_last.customer_city").alias("latest_city"), "name_changed", "city_changed")
    return out.where(F.col("name_changed") | F.col("city_changed"))


# DuckDB statements of the same results, used to test the reports above.
_VALID = ("(CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND "
          "try_strptime({c}, '%Y-%m-%d')::DATE BETWEEN DATE '2000-01-01' AND DATE '2025-01-01' "
          "THEN try_strptime({c}, '%Y-%m-%d')::DATE END)")


def _bucket_sql(days: str, buckets) -> str:
    arms = []
    for label, lo, hi in buckets:
        cond = " AND ".join(([f"{days} >= {lo}"] if lo is not None else [])
                            + ([f"{days} <= {hi}"] if hi is not None else []))
        arms.append(f"WHEN {cond} THEN '{label}'")
    return f"CASE {' '.join(arms)} END"


_LAG = "datediff('day', day, loaded_at::DATE)"
LATE_LANDING_REPORT_SQL = (
    "WITH co AS (SELECT order_id, pd FROM (SELECT *, "
    f"{_VALID.format(c='purchased_at')} AS pd, row_number() OVER (PARTITION BY order_id "
    "ORDER BY loaded_at, source_file, source_line) rn FROM (SELECT DISTINCT * FROM orders_raw) "
    "WHERE order_id IS NOT NULL) WHERE rn = 1 AND pd IS NOT NULL), "
    "l AS (SELECT 'orders_raw' AS t, "
    f"{_VALID.format(c='purchased_at')} AS day, loaded_at FROM (SELECT DISTINCT * FROM orders_raw)"
    " UNION ALL SELECT 'order_items_raw', pd, loaded_at FROM (SELECT DISTINCT * FROM "
    "order_items_raw) JOIN co USING (order_id) UNION ALL SELECT 'payments_raw', pd, loaded_at "
    "FROM (SELECT DISTINCT * FROM payments_raw) JOIN co USING (order_id)) "
    f"SELECT t, date_trunc('month', day)::DATE, {_bucket_sql(_LAG, LAG_BUCKETS)} AS b, "
    f"count(*)::BIGINT, max({_LAG})::INT FROM l WHERE day IS NOT NULL GROUP BY ALL")

_AGE = "datediff('day', detected_at::DATE, DATE '2025-01-01')"
ISSUE_BACKLOG_BY_AGE_SQL = (
    f"SELECT issue_id, {_bucket_sql(_AGE, AGE_BUCKETS)} AS b, count(*)::BIGINT, "
    "min(detected_at) FROM issue_log WHERE status = 'OPEN' GROUP BY ALL")

ORPHAN_REGISTRY_SUMMARY_SQL = (
    "WITH p AS (SELECT DISTINCT 'products_staging' AS t, product_id AS k FROM products_raw "
    "UNION SELECT 'customers_staging', customer_id FROM customers_raw UNION SELECT "
    "'orders_staging', order_id FROM orders_raw) "
    "SELECT parent_table, child_table, status, count(*)::BIGINT, "
    "count(DISTINCT missing_parent_id)::BIGINT, count(DISTINCT CASE WHEN p.k IS NOT NULL THEN "
    "missing_parent_id END)::BIGINT, count(DISTINCT CASE WHEN p.k IS NOT NULL THEN "
    "missing_parent_id END) / count(DISTINCT missing_parent_id) "
    "FROM orphan_records r LEFT JOIN p ON p.t = r.parent_table AND p.k = r.missing_parent_id "
    "GROUP BY ALL")

CUSTOMER_VERSION_CHANGES_SQL = (
    "WITH c AS (SELECT * FROM (SELECT DISTINCT * FROM customers_raw) WHERE customer_id IS NOT "
    "NULL), r AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY loaded_at, "
    "source_file, source_line) AS a, row_number() OVER (PARTITION BY customer_id ORDER BY "
    "loaded_at DESC, source_file DESC, source_line DESC) AS z, count(*) OVER (PARTITION BY "
    "customer_id) AS n FROM c), v AS (SELECT customer_id, count(DISTINCT customer_name) + "
    "(count(*) > count(customer_name))::INT > 1 AS name_changed, count(DISTINCT customer_city) + "
    "(count(*) > count(customer_city))::INT > 1 AS city_changed FROM c GROUP BY customer_id) "
    "SELECT f.customer_id, f.n, f.customer_name, f.customer_city, l.customer_name, "
    "l.customer_city, name_changed, city_changed FROM r f JOIN r l "
    "ON f.customer_id = l.customer_id AND f.a = 1 AND l.z = 1 JOIN v ON v.customer_id = "
    "f.customer_id WHERE f.n > 1 AND (name_changed OR city_changed)")
