"""Jobs on the audit trail: the issue catalog, the issue log and the orphan registry."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import audit as A
from ..operators import integrity as I
from ..operators import rules as R
from ..operators.constraints import constraint_violations
from ..sources.landing import read_table
from .context import lines
from .store import RunStore, with_appended

ITEMS, PAYMENTS = "order_items_staging", "payments_staging"


def _catalog(spark: SparkSession, folder: str) -> DataFrame:
    return A.upsert_catalog(read_table(spark, folder, "issue_reference"))


def seed_issue_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog after seeding, extending and amending it, written to a run folder."""
    store = RunStore(spark, label="seed-catalog")
    catalog = store.write(_catalog(spark, folder), "issue_reference")
    return catalog.select("issue_code", "issue_type", "severity")


def append_issue_log(spark: SparkSession, folder: str,
                     store: RunStore | None = None) -> DataFrame:
    """The issue log with this run's invalid-price findings appended (I006, OPEN).

    A finding whose (issue, table, column, record) the log already holds, in
    any status, is not appended, so a second run on the same ``store``
    appends nothing.
    """
    found = R.nullify_non_positive(lines(spark, folder, "order_items_raw"), "price", "order_id",
                                   ITEMS, "I006").issues.withColumn("status", F.lit("OPEN"))
    store = store or RunStore(spark, label="append-issue-log")
    start = read_table(spark, folder, "issue_log")
    log = with_appended(store, start, "issue_log")
    rows = A.log_rows(found, _catalog(spark, folder), A.next_id(log, "issue_log_id"))
    store.append(A.append_issues(log, rows), "issue_log_appended")
    out = with_appended(store, start, "issue_log")
    return out.select("issue_log_id", "issue_id", "table_name", "column_name", "record_id",
                      "detected_value", "severity", "status", "detected_at")


def resolve_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Open product-orphan issues of items marked resolved, as orphan removal does."""
    log = read_table(spark, folder, "issue_log")
    where = ((F.col("issue_id") == "I011") & (F.col("table_name") == ITEMS)
             & (F.col("column_name") == "product_id"))
    out = A.resolve_issues(log, where, "Orphan item lines removed.")
    return out.select("issue_log_id", "status", "resolved_at")


def register_orphans(spark: SparkSession, folder: str,
                     store: RunStore | None = None) -> DataFrame:
    """The registry with item lines of unknown products added, unless already registered.

    A second run on the same ``store`` adds nothing.
    """
    result = I.drop_orphans(lines(spark, folder, "order_items_raw"),
                            read_table(spark, folder, "products_raw"), "product_id",
                            "product_id", "order_id", ITEMS, "products_staging", hot_split=True)
    found = result.orphans.withColumn("status", F.lit("OPEN"))
    store = store or RunStore(spark, label="register-orphans")
    start = read_table(spark, folder, "orphan_records")
    registry = with_appended(store, start, "orphan_records")
    rows = A.registry_rows(found, A.next_id(registry, "orphan_id"))
    store.append(A.append_orphans(registry, rows), "orphan_records_appended")
    out = with_appended(store, start, "orphan_records")
    return out.select("orphan_id", "parent_table", "parent_column", "child_table",
                      "child_column", "child_record_id", "missing_parent_id", "status")


def resolve_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Registry rows of items with unknown products resolved once those lines are gone."""
    out = A.resolve_orphans(read_table(spark, folder, "orphan_records"), "products_staging",
                            ITEMS)
    return out.select("orphan_id", "status")


def reconcile_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Open registry rows resolved when their child record has a resolved issue."""
    out = A.reconcile_orphans(read_table(spark, folder, "orphan_records"),
                              read_table(spark, folder, "issue_log"))
    return out.select("orphan_id", "status")


def prune_orphan_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Item and payment registry rows kept only when a resolved I011 backs them."""
    out = A.prune_orphans(read_table(spark, folder, "orphan_records"),
                          read_table(spark, folder, "issue_log"), [ITEMS, PAYMENTS])
    return out.select("orphan_id", "child_table", "status")


def close_cascade_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Orphan and stranded-payment issues on order ids still open after the cascade, resolved."""
    out = A.close_issues(read_table(spark, folder, "issue_log"), [ITEMS, PAYMENTS], "order_id",
                         ["I011", "I020"], "Closed by the cascade delete.")
    return out.select("issue_log_id", "status", "resolved_at")


# Raw parent table of each registry parent, and the key column the registry names.
PARENT_SOURCES = [("products_staging", "product_id", "products_raw"),
                  ("customers_staging", "customer_id", "customers_raw"),
                  ("orders_staging", "order_id", "orders_raw")]


def recheck_orphans_late_parents(spark: SparkSession, folder: str) -> DataFrame:
    """Open registry rows whose missing parent has landed since, with when it landed.

    The parents are first reduced to the earliest landing of each key, an
    aggregate with a map-side combine, and then joined to the open rows.
    """
    parents = reduce(DataFrame.unionByName, [
        read_table(spark, folder, raw).select(
            F.lit(table).alias("parent_table"), F.lit(column).alias("parent_column"),
            F.col(column).alias("missing_parent_id"), "loaded_at")
        for table, column, raw in PARENT_SOURCES])
    landed = (parents.where(F.col("missing_parent_id").isNotNull())
              .groupBy("parent_table", "parent_column", "missing_parent_id")
              .agg(F.min("loaded_at").alias("parent_loaded_at")))
    registry = read_table(spark, folder, "orphan_records").where(F.col("status") == "OPEN")
    return (registry.join(landed, ["parent_table", "parent_column", "missing_parent_id"])
            .select("orphan_id", "parent_table", "missing_parent_id", "parent_loaded_at"))


def data_quality_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Issue counts, distinct records and first and last detection per table, code and status."""
    log = read_table(spark, folder, "issue_log")
    return log.groupBy("table_name", "issue_id", "status").agg(
        F.count(F.lit(1)).alias("issue_count"),
        F.count_distinct("record_id").alias("record_count"),
        F.min("detected_at").alias("first_detected_at"),
        F.max("detected_at").alias("last_detected_at"))


def issue_resolution_times(spark: SparkSession, folder: str) -> DataFrame:
    """How long issues of each code took to resolve, in days."""
    log = read_table(spark, folder, "issue_log")
    resolved = (F.col("status") == "RESOLVED") & F.col("resolved_at").isNotNull()
    days = (F.timestamp_diff("MICROSECOND", F.col("detected_at"), F.col("resolved_at"))
            / F.lit(86_400_000_000.0))
    return log.groupBy("issue_id").agg(
        F.count_if(resolved).alias("resolved_count"),
        F.count_if((F.col("status") == "RESOLVED") & F.col("resolved_at").isNull())
        .alias("missing_resolved_at"),
        F.count_if(F.col("status") == "OPEN").alias("open_count"),
        F.avg(F.when(resolved, days)).alias("mean_days"),
        F.max(F.when(resolved, days)).alias("max_days"))


_LOG_NOT_NULL = ["issue_log_id", "issue_id", "table_name", "column_name", "record_id",
                 "detection_rule", "severity", "status", "detected_at", "pipeline_stage"]
_LOG_LENGTHS = {"issue_id": 10, "severity": 20, "status": 20, "table_name": 50,
                "column_name": 50, "pipeline_stage": 50, "record_id": 100}
_REG_NOT_NULL = [c for c in A.REGISTRY_COLUMNS if c != "analyst_note"]
_REG_LENGTHS = {"parent_table": 50, "parent_column": 50, "child_table": 50, "child_column": 50,
                "pipeline_stage": 50, "child_record_id": 100, "missing_parent_id": 100,
                "status": 20}


_SEVERITIES = ["LOW", "MEDIUM", "HIGH", "CRITICAL"]


def check_audit_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Violations of the declared rules of the catalog, issue log and orphan registry."""
    catalog = constraint_violations(
        read_table(spark, folder, "issue_reference"), "issue_reference",
        not_null=["issue_code"], unique=["issue_code", "issue_type"],
        allowed={"severity": _SEVERITIES})
    log = constraint_violations(read_table(spark, folder, "issue_log"), "issue_log",
                                not_null=_LOG_NOT_NULL, unique=["issue_log_id"],
                                max_length=_LOG_LENGTHS)
    registry = constraint_violations(read_table(spark, folder, "orphan_records"),
                                     "orphan_records", not_null=_REG_NOT_NULL,
                                     unique=["orphan_id"], max_length=_REG_LENGTHS)
    return catalog.unionByName(log).unionByName(registry)


# DuckDB statements of the same results, used to test the jobs above.
SEED_ISSUE_CATALOG_SQL = (
    "WITH k(issue_code, issue_type, severity) AS (VALUES "
    + ", ".join(f"('{c}', '{t}', '{s}')" for c, t, s in A.ISSUE_KINDS) + ") "
    "SELECT issue_code, CASE WHEN issue_code = 'I007' THEN 'OUTLIER_PRICE_VALUE' "
    "ELSE issue_type END, severity FROM issue_reference UNION ALL "
    "SELECT * FROM k WHERE issue_code NOT IN (SELECT issue_code FROM issue_reference)")

_NUM = "regexp_full_match(trim(price), '[+-]?[0-9]+(\\.[0-9]+)?')"
APPEND_ISSUE_LOG_SQL = (
    "WITH f AS (SELECT (SELECT max(issue_log_id) FROM issue_log) + row_number() OVER "
    "(ORDER BY source_file, source_line) AS issue_log_id, 'I006' AS issue_id, "
    "'order_items_staging' AS table_name, 'price' AS column_name, "
    "coalesce(order_id, '<NULL>') AS record_id, price AS detected_value "
    "FROM (SELECT DISTINCT * FROM order_items_raw) WHERE price IS NOT NULL AND NOT "
    f"coalesce({_NUM} AND TRY_CAST(trim(price) AS DECIMAL(38,10)) > 0, false)) "
    "SELECT issue_log_id, issue_id, table_name, column_name, record_id, detected_value, "
    "severity, status, detected_at FROM issue_log UNION ALL "
    "SELECT f.*, 'CRITICAL', 'OPEN', TIMESTAMP '2025-01-01 00:00:00' FROM f WHERE NOT EXISTS "
    "(SELECT 1 FROM issue_log l WHERE l.issue_id = f.issue_id AND l.table_name = f.table_name "
    "AND l.column_name = f.column_name AND l.record_id = f.record_id)")

RESOLVE_ISSUES_SQL = (
    "SELECT issue_log_id, CASE WHEN hit THEN 'RESOLVED' ELSE status END, "
    "CASE WHEN hit THEN TIMESTAMP '2025-01-01 00:00:00' ELSE resolved_at END FROM "
    "(SELECT *, coalesce(issue_id = 'I011' AND table_name = 'order_items_staging' AND "
    "column_name = 'product_id' AND status = 'OPEN', false) AS hit FROM issue_log)")

REGISTER_ORPHANS_SQL = (
    "WITH f AS (SELECT (SELECT max(orphan_id) FROM orphan_records) + row_number() OVER "
    "(ORDER BY source_file, source_line) AS orphan_id, 'products_staging' AS parent_table, "
    "'product_id' AS parent_column, 'order_items_staging' AS child_table, "
    "'product_id' AS child_column, coalesce(order_id, '<NULL>') AS child_record_id, "
    "coalesce(product_id, '<NULL>') AS missing_parent_id, 'OPEN' AS status "
    "FROM (SELECT DISTINCT * FROM order_items_raw) i WHERE NOT EXISTS "
    "(SELECT 1 FROM products_raw p WHERE p.product_id = i.product_id)) "
    "SELECT orphan_id, parent_table, parent_column, child_table, child_column, child_record_id, "
    "missing_parent_id, status FROM orphan_records UNION ALL SELECT * FROM f WHERE NOT EXISTS "
    "(SELECT 1 FROM orphan_records r WHERE r.child_table = f.child_table AND "
    "r.child_column = f.child_column AND r.child_record_id = f.child_record_id)")

RESOLVE_ORPHANS_SQL = (
    "SELECT orphan_id, CASE WHEN status = 'OPEN' AND parent_table = 'products_staging' AND "
    "child_table = 'order_items_staging' THEN 'RESOLVED' ELSE status END FROM orphan_records")

RECONCILE_ORPHANS_SQL = (
    "SELECT orphan_id, CASE WHEN status = 'OPEN' AND EXISTS (SELECT 1 FROM issue_log l WHERE "
    "l.status = 'RESOLVED' AND l.table_name = r.child_table AND l.record_id = "
    "r.child_record_id) THEN 'RESOLVED' ELSE status END FROM orphan_records r")

PRUNE_ORPHAN_REGISTRY_SQL = (
    "SELECT orphan_id, child_table, status FROM orphan_records r WHERE child_table IS NULL OR "
    "child_table NOT IN ('order_items_staging', 'payments_staging') OR EXISTS (SELECT 1 FROM "
    "issue_log l WHERE l.issue_id = 'I011' AND l.status = 'RESOLVED' AND "
    "l.table_name = r.child_table AND l.record_id = r.child_record_id)")

CLOSE_CASCADE_ISSUES_SQL = (
    "SELECT issue_log_id, CASE WHEN hit THEN 'RESOLVED' ELSE status END, "
    "CASE WHEN hit THEN TIMESTAMP '2025-01-01 00:00:00' ELSE resolved_at END FROM "
    "(SELECT *, coalesce(issue_id IN ('I011', 'I020') AND table_name IN "
    "('order_items_staging', 'payments_staging') AND column_name = 'order_id' AND "
    "status = 'OPEN', false) AS hit FROM issue_log)")

RECHECK_LATE_PARENTS_SQL = (
    "WITH p AS (SELECT 'products_staging' AS t, product_id AS k, min(loaded_at) AS ts "
    "FROM products_raw GROUP BY 2 UNION ALL SELECT 'customers_staging', customer_id, "
    "min(loaded_at) FROM customers_raw GROUP BY 2 UNION ALL SELECT 'orders_staging', order_id, "
    "min(loaded_at) FROM orders_raw GROUP BY 2) "
    "SELECT orphan_id, parent_table, missing_parent_id, ts FROM orphan_records r JOIN p "
    "ON p.t = r.parent_table AND p.k = r.missing_parent_id WHERE r.status = 'OPEN'")

DATA_QUALITY_SCORECARD_SQL = (
    "SELECT table_name, issue_id, status, count(*)::BIGINT, count(DISTINCT record_id)::BIGINT, "
    "min(detected_at), max(detected_at) FROM issue_log GROUP BY ALL")

ISSUE_RESOLUTION_TIMES_SQL = (
    "SELECT issue_id, count_if(status = 'RESOLVED' AND resolved_at IS NOT NULL)::BIGINT, "
    "count_if(status = 'RESOLVED' AND resolved_at IS NULL)::BIGINT, "
    "count_if(status = 'OPEN')::BIGINT, "
    "avg(CASE WHEN status = 'RESOLVED' THEN epoch(resolved_at - detected_at) / 86400.0 END), "
    "max(CASE WHEN status = 'RESOLVED' THEN epoch(resolved_at - detected_at) / 86400.0 END) "
    "FROM issue_log GROUP BY issue_id")

def _constraint_sql(table: str, not_null: list[str], unique: list[str],
                lengths: dict[str, int], allowed: dict[str, list[str]]) -> list[str]:
    out = [f"SELECT '{table}', '{c}', 'not_null', count_if({c} IS NULL)::BIGINT AS v FROM {table}"
           for c in not_null]
    out += [f"SELECT '{table}', '{c}', 'unique', coalesce(sum(n), 0)::BIGINT FROM "
            f"(SELECT count(*) AS n FROM {table} WHERE {c} IS NOT NULL GROUP BY {c} "
            f"HAVING count(*) > 1)" for c in unique]
    out += [f"SELECT '{table}', '{c}', 'max_length', count_if(length({c}) > {n})::BIGINT "
            f"FROM {table}" for c, n in lengths.items()]
    out += [f"SELECT '{table}', '{c}', 'allowed', count_if({c} NOT IN "
            f"({', '.join(repr(v) for v in vals)}))::BIGINT FROM {table}"
            for c, vals in allowed.items()]
    return out


CHECK_AUDIT_CONSTRAINTS_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    _constraint_sql("issue_reference", ["issue_code"], ["issue_code", "issue_type"], {},
                {"severity": _SEVERITIES})
    + _constraint_sql("issue_log", _LOG_NOT_NULL, ["issue_log_id"], _LOG_LENGTHS, {})
    + _constraint_sql("orphan_records", _REG_NOT_NULL, ["orphan_id"], _REG_LENGTHS, {})) + ") WHERE v > 0"
