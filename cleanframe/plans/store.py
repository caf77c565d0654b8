"""The tables of one run, written under the cluster's shared checkpoint folder.

Writing a step's output and reading it back cuts the lineage, so a later
step or a lost executor never recomputes the chain of rules behind it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.values import DEFAULT_RUN_TS
from ..operators import audit as A
from ..operators.rules import Result
from ..session import new_run_dir, path_exists, write_table


class RunStore:
    """Named Parquet tables in one run folder."""

    def __init__(self, spark: SparkSession, root: str | None = None, label: str = "run"):
        self.spark = spark
        self.root = root or new_run_dir(spark, label)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        """Whether a table was written completely (its commit marker is there)."""
        return path_exists(self.spark, f"{self.path(name)}/_SUCCESS")

    def write(self, df: DataFrame, name: str, mode: str = "errorifexists") -> DataFrame:
        return write_table(df, self.path(name), mode)

    def append(self, df: DataFrame, name: str) -> DataFrame:
        return write_table(df, self.path(name), "append")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))


def record_step(store: RunStore, table: str, result: Result, log: DataFrame,
                registry: DataFrame | None, catalog: DataFrame,
                run_ts: dt.datetime = DEFAULT_RUN_TS) -> None:
    """Persist one rule: the repaired table, its log rows and registry rows.

    ``log`` and ``registry`` are the audit tables as they stand.  New rows
    get fresh ids and are written only when their guard key is new, into
    the run's ``issue_log_appended`` and ``orphan_records_appended`` tables:
    old rows are never rewritten.  Rows an earlier run left open for a finding that is settled
    now are written once more, resolved, to ``issue_log_resolved`` and
    ``orphan_records_resolved``; ``with_appended`` reads those in their place.
    """
    store.write(result.data, table, mode="overwrite")
    if result.issues is not None:
        settled = _settled(log, result.issues, A.LOG_GUARD)
        store.append(A.resolve_issues(settled, F.lit(True), "Repaired by a later run.", run_ts),
                     "issue_log_resolved")
    if result.orphans is not None and registry is not None:
        settled = _settled(registry, result.orphans, A.REGISTRY_GUARD)
        store.append(settled.withColumn("status", F.lit("RESOLVED")), "orphan_records_resolved")
    if result.issues is not None:
        rows = A.log_rows(result.issues, catalog, A.next_id(log, "issue_log_id"), run_ts)
        store.append(A.append_issues(log, rows), "issue_log_appended")
    if result.orphans is not None and registry is not None:
        rows = A.registry_rows(result.orphans, A.next_id(registry, "orphan_id"), run_ts)
        store.append(A.append_orphans(registry, rows), "orphan_records_appended")


def _settled(stored: DataFrame, found: DataFrame, guard: list[str]) -> DataFrame:
    """Stored OPEN rows for which ``found`` has a resolved finding."""
    keys = found.where("status = 'RESOLVED'").select(*guard).distinct()
    return stored.where("status = 'OPEN'").join(keys, guard, "left_semi").select(*stored.columns)


def with_appended(store: RunStore, base: DataFrame, name: str) -> DataFrame:
    """An audit table as it stands: its stored rows, as resolved, plus the rows this run appended."""
    appended, resolved = f"{name}_appended", f"{name}_resolved"
    if store.exists(resolved):
        done = store.read(resolved)
        key = base.columns[0]
        base = base.join(done.select(key), key, "left_anti").unionByName(done)
    return base.unionByName(store.read(appended)) if store.exists(appended) else base
