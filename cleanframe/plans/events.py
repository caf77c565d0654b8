"""Status changes of the issue log and the orphan registry, appended as events.

The stored rows never change.  A row's status is that of its latest event, or the
stored one if it has none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.values import NULL_KEY
from ..sources.landing import read_table
from .store import RunStore

CHILDREN = ["order_items_staging", "payments_staging"]
IDS = {"issue_log": "issue_log_id", "orphan_records": "orphan_id"}


def current_status(rows: DataFrame, events: DataFrame | None, table: str) -> DataFrame:
    """``rows`` of an audit table with the status that its events leave them in."""
    if events is None:
        return rows
    latest = (events.where(F.col("table_name") == table).groupBy(F.col("row_id").alias(IDS[table]))
              .agg(F.max_by("new_status", "run").alias("_latest")))
    return (rows.join(latest, IDS[table], "left")
            .withColumn("status", F.coalesce("_latest", "status")).drop("_latest").select(*rows.columns))


def _backed(registry: DataFrame, log: DataFrame) -> DataFrame:
    """Registry rows with ``_resolved`` and ``_orphan``: a resolved issue, and one of code I011, names the child."""
    found = (log.where("status = 'RESOLVED'")
             .groupBy(F.col("table_name").alias("child_table"), F.col("record_id").alias("child_record_id"))
             .agg(F.lit(True).alias("_resolved"), F.max(F.col("issue_id") == "I011").alias("_orphan")))
    keys, keyless = ["child_table", "child_record_id"], F.col("child_record_id") == NULL_KEY
    # Children without a key share one record id; what is known of them is one row per table.
    return (registry.where(~keyless).join(found.where(~keyless), keys, "left")
            .unionByName(registry.where(keyless).join(F.broadcast(found.where(keyless)), keys, "left")))


def closing_changes(log: DataFrame, registry: DataFrame) -> DataFrame:
    """The changes that close a run: table_name, row_id, old_status, new_status.

    Registry rows whose child has a resolved issue are resolved; those of items and payments are
    deleted unless a resolved orphan issue backs them; open orphan issues on order ids are resolved.
    """
    status = F.when((F.col("status") == "OPEN") & F.col("_resolved"), "RESOLVED").otherwise(F.col("status"))
    status = F.when(F.col("child_table").isin(CHILDREN) & ~F.coalesce("_orphan", F.lit(False)),
                    "DELETED").otherwise(status)
    rows = _backed(registry, log).select(
        F.lit("orphan_records").alias("table_name"), F.col("orphan_id").alias("row_id"),
        F.col("status").alias("old_status"), status.alias("new_status"))
    closed = log.where((F.col("status") == "OPEN") & F.col("issue_id").isin("I011", "I020")
                       & F.col("table_name").isin(CHILDREN) & (F.col("column_name") == "order_id"))
    return rows.where("not old_status <=> new_status").unionByName(closed.select(
        F.lit("issue_log").alias("table_name"), F.col("issue_log_id").alias("row_id"),
        F.col("status").alias("old_status"), F.lit("RESOLVED").alias("new_status")))


def close_run(spark: SparkSession, folder: str, store: RunStore, run: int) -> DataFrame:
    """Append the changes of one run to the store's events and return them.

    The statuses it starts from are those that earlier runs on the store left.
    """
    events = store.read("status_events").where(F.col("run") < run) if run > 1 else None
    log, registry = (current_status(read_table(spark, folder, name), events, name) for name in IDS)
    store.write(closing_changes(log, registry), f"status_events/run={run}", mode="overwrite")
    return store.read("status_events").where(F.col("run") == run).drop("run")


def close_audit_run(spark: SparkSession, folder: str) -> DataFrame:
    """Close a cleaning run's audit state; one row per stored row whose status changes."""
    return close_run(spark, folder, RunStore(spark, label="audit-events"), 1)


_CHILDREN_SQL = ", ".join(f"'{t}'" for t in CHILDREN)
_BACKED_SQL = ("EXISTS (SELECT 1 FROM issue_log l WHERE l.status = 'RESOLVED' AND l.table_name = r.child_table "
               "AND l.record_id = r.child_record_id {0})")
# DuckDB statement of the same result, used to test the job above.
CLOSE_AUDIT_RUN_SQL = f"""
WITH r AS (SELECT orphan_id, status, CASE
    WHEN child_table IN ({_CHILDREN_SQL}) AND NOT {_BACKED_SQL.format("AND l.issue_id = 'I011'")} THEN 'DELETED'
    WHEN status = 'OPEN' AND {_BACKED_SQL.format("")} THEN 'RESOLVED' ELSE status END AS after FROM orphan_records r)
SELECT 'orphan_records', orphan_id, status, after FROM r WHERE status <> after
UNION ALL SELECT 'issue_log', issue_log_id, status, 'RESOLVED' FROM issue_log WHERE status = 'OPEN'
    AND issue_id IN ('I011', 'I020') AND table_name IN ({_CHILDREN_SQL}) AND column_name = 'order_id'"""
