"""Loading a landing folder for a job, and persisting a job's step."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ..operators import audit as A
from ..operators.rules import Result
from ..sources.landing import landed_lines, read_table
from .store import RunStore, record_step, with_appended


def lines(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Distinct landed lines of a raw table with all of its columns."""
    return landed_lines(spark, folder, table)


def persist(spark: SparkSession, folder: str, label: str, table: str, result: Result,
            with_registry: bool = False,
            log_update: Callable[[DataFrame], DataFrame] | None = None,
            more: dict[str, Result] | None = None) -> RunStore:
    """Write a step's repaired tables and audit rows into a new run folder.

    The run starts from the folder's issue log, orphan registry and catalog
    (amended so every code the rules log is present) and writes only the
    rows it appends.  ``log_update`` changes the starting log, such as
    resolving issues the step closes, and writes that new version; ``more``
    holds the results of further tables the same step repairs.
    """
    store = RunStore(spark, label=label)
    log = read_table(spark, folder, "issue_log")
    if log_update:
        log = store.write(log_update(log), "issue_log_updated")
    registry = read_table(spark, folder, "orphan_records") if with_registry else None
    catalog = store.write(A.upsert_catalog(read_table(spark, folder, "issue_reference")),
                          "issue_reference")
    for name, res in {table: result, **(more or {})}.items():
        record_step(store, name, res, with_appended(store, log, "issue_log"),
                    with_appended(store, registry, "orphan_records")
                    if registry is not None else None, catalog)
    return store


def persist_changes(spark: SparkSession, folder: str, label: str, table: str,
                    result: Result, with_registry: bool = False) -> DataFrame:
    """Persist the step and return its changed lines, read back from the run folder."""
    store = persist(spark, folder, label, table, result, with_registry)
    return store.write(result.changes, f"{table}_changes")
