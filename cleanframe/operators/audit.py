"""The audit trail: issue catalog, issue log and orphan registry.

The log and registry grow with the data, so every operator here is a join,
union or projection; none collects rows.  Only the catalog, a handful of
issue kinds, is ever broadcast.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.values import DEFAULT_RUN_TS, NULL_KEY, run_timestamp
from .lines import add_dense_id

STAGE = "DATA_CLEANING"

# Issue kinds the cleaning rules log: code, type and severity.  I007 was first
# named OUTLIER_VALUE and is renamed when the catalog is amended.
ISSUE_KINDS = [
    ("I001", "NULL_ANALYTICAL_FIELD", "MEDIUM"),
    ("I002", "DUPLICATE_PRIMARY_KEY", "HIGH"),
    ("I006", "INVALID_PRICE_VALUE", "CRITICAL"),
    ("I007", "OUTLIER_PRICE_VALUE", "MEDIUM"),
    ("I009", "INVALID_DATE_VALUE", "MEDIUM"),
    ("I010", "INCONSISTENT_DATE_SEQUENCE", "HIGH"),
    ("I011", "ORPHAN_FOREIGN_KEY", "HIGH"),
    ("I014", "INVALID_PAYMENT_VALUE", "CRITICAL"),
    ("I016", "NULL_MANDATORY_FIELD", "MEDIUM"),
    ("I017", "ORDER_WITHOUT_ITEMS", "MEDIUM"),
    ("I018", "OUTLIER_FREIGHT_VALUE", "MEDIUM"),
    ("I019", "OUTLIER_PAYMENT_VALUE", "MEDIUM"),
    ("I020", "PAYMENT_WITHOUT_ORDER_ITEMS", "MEDIUM"),
]
# Codes added to a catalog even when it already holds other codes.
EXTENSION_CODES = ["I017", "I018", "I019", "I020"]
# Types changed on codes the catalog already holds.
AMENDED_TYPES = {"I007": "OUTLIER_PRICE_VALUE"}

# Our wording of what each rule checks, written to detection_rule.
DETECTION_RULES = {
    "I001": "Field needed for analysis is null",
    "I002": "Key seen more than once in the batch",
    "I006": "Price is not a positive number",
    "I007": "Value above mean plus two standard deviations",
    "I009": "Date missing, malformed, impossible or out of range",
    "I010": "Delivery date earlier than purchase date",
    "I011": "Foreign key without a parent row",
    "I014": "Payment is not a positive number",
    "I016": "Mandatory field is null",
    "I017": "Order without item lines",
    "I020": "Payment of an order without item lines",
}

LOG_COLUMNS = ["issue_log_id", "issue_id", "table_name", "column_name", "record_id",
               "detected_value", "detection_rule", "severity", "status", "detected_at",
               "pipeline_stage", "analyst_note", "resolved_at"]
REGISTRY_COLUMNS = ["orphan_id", "parent_table", "parent_column", "child_table",
                    "child_column", "child_record_id", "missing_parent_id", "detected_at",
                    "pipeline_stage", "status", "analyst_note"]
LOG_GUARD = ["issue_id", "table_name", "column_name", "record_id"]
REGISTRY_GUARD = ["child_table", "child_column", "child_record_id"]

CATALOG_SCHEMA = ("issue_code string, issue_type string, issue_description string, "
                  "severity string, default_action string, created_at timestamp_ntz")


def issue_kinds(spark: SparkSession, codes: Sequence[str] | None = None,
                run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    rows = [(c, t, None, s, None, run_ts) for c, t, s in ISSUE_KINDS
            if codes is None or c in codes]
    return spark.createDataFrame(rows, CATALOG_SCHEMA)


def upsert_catalog(catalog: DataFrame, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Seed, extend and amend the catalog; running it twice changes nothing.

    Codes already present keep their type and severity except the amended
    ones; every known code missing from the catalog is added.
    """
    kinds = issue_kinds(catalog.sparkSession, run_ts=run_ts)
    amended = catalog.withColumn("issue_type", F.coalesce(
        _lookup(F.col("issue_code"), AMENDED_TYPES), F.col("issue_type")))
    added = kinds.join(catalog.select("issue_code"), "issue_code", "left_anti")
    return amended.unionByName(added.select(*catalog.columns))


def _lookup(key: Column, mapping: dict[str, str]) -> Column:
    out = F.lit(None).cast("string")
    for k, v in mapping.items():
        out = F.when(key == F.lit(k), F.lit(v)).otherwise(out)
    return out


def next_id(table: DataFrame, id_column: str) -> int:
    """One past the largest id in use: a single scalar brought to the driver."""
    top = table.agg(F.max(id_column)).first()[0]
    return (top or 0) + 1


def log_rows(found: DataFrame, catalog: DataFrame, start: int,
             run_ts: dt.datetime = DEFAULT_RUN_TS, note: str | None = None,
             keep: Sequence[str] = ()) -> DataFrame:
    """Turn findings into issue-log rows numbered from ``start``.

    Severity comes from the catalog by a broadcast join; the catalog is a
    list of issue kinds and never grows with the data.  Findings left
    ``RESOLVED`` by their rule get ``resolved_at`` equal to the run time.
    Ids follow ``keep`` columns first (such as a step number), then the
    finding's issue, table, column and line.  ``keep`` columns stay on the rows.
    """
    sev = F.broadcast(catalog.select(F.col("issue_code").alias("issue_id"), "severity"))
    ts = run_timestamp(run_ts)
    rows = (found.join(sev, "issue_id", "left")
            .withColumns({
                "detection_rule": F.coalesce(_lookup(F.col("issue_id"), DETECTION_RULES),
                                             F.lit("Data-quality rule")),
                "detected_at": ts,
                "pipeline_stage": F.lit(STAGE),
                "analyst_note": F.lit(note).cast("string"),
                "resolved_at": F.when(F.col("status") == "RESOLVED", ts)
                .otherwise(F.lit(None).cast("timestamp_ntz"))}))
    order = list(keep) + ["issue_id", "table_name", "column_name", "source_file", "source_line",
                          "record_id"]
    numbered = add_dense_id(rows, "issue_log_id", [F.col(c).asc_nulls_first() for c in order],
                            start)
    return numbered.select(*LOG_COLUMNS, *keep)


def describe_findings(found: DataFrame, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Findings as log rows without a stored catalog, for streams; ``issue_log_id`` is up to the caller."""
    severity = {code: level for code, _, level in ISSUE_KINDS}
    ts = run_timestamp(run_ts)
    return found.withColumns({
        "detection_rule": _lookup(F.col("issue_id"), DETECTION_RULES),
        "severity": _lookup(F.col("issue_id"), severity), "detected_at": ts, "pipeline_stage": F.lit(STAGE),
        "analyst_note": F.lit(None).cast("string"),
        "resolved_at": F.when(F.col("status") == "RESOLVED", ts)}).select(*LOG_COLUMNS)


def _unseen(new_rows: DataFrame, stored: DataFrame, guard: Sequence[str],
            record: str) -> DataFrame:
    """New rows whose ``guard`` columns equal those of no stored row.

    All rows without a key have the same record id and would meet in one task.  They
    differ only in table, column and code, so what is stored of them is a
    handful of combinations, which are broadcast.
    """
    seen, keyless = stored.select(*guard).distinct(), F.col(record) == NULL_KEY
    return (new_rows.where(~keyless).join(seen.where(~keyless), guard, "left_anti")
            .unionByName(new_rows.where(keyless)
                         .join(F.broadcast(seen.where(keyless)), guard, "left_anti")))


def append_issues(log: DataFrame, new_rows: DataFrame) -> DataFrame:
    """New log rows whose (issue, table, column, record) the log lacks in any status.

    Rows of one batch are not deduplicated against each other.
    """
    return _unseen(new_rows, log, LOG_GUARD, "record_id")


def resolve_issues(log: DataFrame, where: Column, note: str,
                   run_ts: dt.datetime = DEFAULT_RUN_TS,
                   spare: DataFrame | None = None) -> DataFrame:
    """Mark matching OPEN rows RESOLVED, stamp the time and append a note.

    ``spare`` holds (table_name, record_id) pairs to leave open; it is joined
    as distinct pairs, so log rows never multiply.
    """
    columns = log.columns
    hit = (F.col("status") == "OPEN") & where
    if spare is not None:
        keys = spare.select("table_name", "record_id").distinct().withColumn("_spare", F.lit(True))
        log = log.join(keys, ["table_name", "record_id"], "left")
        hit = hit & F.col("_spare").isNull()
    ts = run_timestamp(run_ts)
    out = log.withColumns({
        "_hit": F.coalesce(hit, F.lit(False))}).withColumns({
        "status": F.when(F.col("_hit"), F.lit("RESOLVED")).otherwise(F.col("status")),
        "resolved_at": F.when(F.col("_hit"), ts).otherwise(F.col("resolved_at")),
        "analyst_note": F.when(F.col("_hit"), F.concat_ws(" - ", F.col("analyst_note"),
                                                         F.lit(note)))
        .otherwise(F.col("analyst_note"))})
    return out.select(*columns)


def registry_rows(found: DataFrame, start: int, run_ts: dt.datetime = DEFAULT_RUN_TS,
                  note: str | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Turn orphan findings into registry rows numbered from ``start``."""
    rows = found.withColumns({"detected_at": run_timestamp(run_ts),
                              "pipeline_stage": F.lit(STAGE),
                              "analyst_note": F.lit(note).cast("string")})
    order = list(keep) + ["child_table", "child_column", "source_file", "source_line",
                          "child_record_id"]
    numbered = add_dense_id(rows, "orphan_id", [F.col(c).asc_nulls_first() for c in order],
                            start)
    return numbered.select(*REGISTRY_COLUMNS, *keep)


def append_orphans(registry: DataFrame, new_rows: DataFrame) -> DataFrame:
    """New registry rows whose (child table, column, record) is not registered."""
    return _unseen(new_rows, registry, REGISTRY_GUARD, "child_record_id")


def resolve_orphans(registry: DataFrame, parent_table: str, child_table: str,
                    spare: DataFrame | None = None, where: Column | None = None) -> DataFrame:
    """Resolve the OPEN rows of one relationship, sparing listed child records.

    ``where`` narrows the rows further, such as to those registered so far.
    """
    columns = registry.columns
    hit = ((F.col("status") == "OPEN") & (F.col("parent_table") == parent_table)
           & (F.col("child_table") == child_table))
    if where is not None:
        hit = hit & where
    if spare is not None:
        keys = (spare.select(F.col("record_id").alias("child_record_id")).distinct()
                .withColumn("_spare", F.lit(True)))
        registry = registry.join(keys, "child_record_id", "left")
        hit = hit & F.col("_spare").isNull()
    out = registry.withColumn("status", F.when(hit, F.lit("RESOLVED")).otherwise(F.col("status")))
    return out.select(*columns)


def reconcile_orphans(registry: DataFrame, log: DataFrame) -> DataFrame:
    """Resolve OPEN registry rows whose child record has a RESOLVED issue of any code.

    The log side is reduced to distinct (table, record) pairs first, so a
    record with many resolved issues changes its registry row once.
    """
    done = (log.where(F.col("status") == "RESOLVED")
            .select(F.col("table_name").alias("child_table"),
                    F.col("record_id").alias("child_record_id"))
            .distinct().withColumn("_done", F.lit(True)))
    joined = registry.join(done, ["child_table", "child_record_id"], "left")
    hit = (F.col("status") == "OPEN") & F.col("_done").isNotNull()
    return (joined.withColumn("status", F.when(hit, F.lit("RESOLVED")).otherwise(F.col("status")))
            .select(*registry.columns))


def prune_orphans(registry: DataFrame, log: DataFrame, tables: Sequence[str],
                  issue_id: str = "I011") -> DataFrame:
    """Drop registry rows of ``tables`` that no RESOLVED ``issue_id`` backs."""
    backed = (log.where((F.col("issue_id") == issue_id) & (F.col("status") == "RESOLVED"))
              .select(F.col("table_name").alias("child_table"),
                      F.col("record_id").alias("child_record_id")))
    listed = F.col("child_table").isin(list(tables))
    others = registry.where(~listed | F.col("child_table").isNull())
    kept = registry.where(listed).join(backed, ["child_table", "child_record_id"], "left_semi")
    return others.unionByName(kept)


def close_issues(log: DataFrame, tables: Sequence[str], column: str, codes: Sequence[str],
                 note: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Resolve the OPEN issues of ``codes`` on ``column`` of ``tables``."""
    where = (F.col("issue_id").isin(list(codes)) & F.col("table_name").isin(list(tables))
             & (F.col("column_name") == column))
    return resolve_issues(log, where, note, run_ts)
