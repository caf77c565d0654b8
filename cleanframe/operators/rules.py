"""Audited repair rules.

Each rule detects, repairs and reports.  It returns a :class:`Result`: the
repaired table, the findings to log (one row each, with the line that caused
it) and, for some rules, line-level detail of what changed.  Rules never
touch the issue log themselves, so a pipeline can union all findings and
append them once instead of growing one plan through many appends.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.values import (AMOUNT_TYPE, DEFAULT_AS_OF, DEFAULT_FLOOR, amount,
                                date_pair_text, is_amount, is_invalid_amount, key_text,
                                parse_day, valid_day)
from ..sources.landing import LOAD_ORDER
from .lines import first_per_key
from .scalars import scalar

# Columns of a finding, the input of the issue log.
FINDING_COLUMNS = ["issue_id", "table_name", "column_name", "record_id", "detected_value",
                   "status", "source_file", "source_line"]


@dataclass
class Result:
    """What a rule produces: repaired data, findings, orphans and changed lines."""

    data: DataFrame
    issues: DataFrame | None = None
    orphans: DataFrame | None = None
    changes: DataFrame | None = None


def findings(df: DataFrame, issue_id: str, table: str, column: str, record_id: Column,
             detected_value: Column, status: str = "RESOLVED") -> DataFrame:
    """Shape rows of ``df`` as findings; ``status`` is where the rule leaves them."""
    return df.select(F.lit(issue_id).alias("issue_id"), F.lit(table).alias("table_name"),
                     F.lit(column).alias("column_name"), record_id.alias("record_id"),
                     detected_value.cast("string").alias("detected_value"),
                     F.lit(status).alias("status"), "source_file", "source_line")


def deduplicate(df: DataFrame, key: str | Sequence[str], table: str,
                order_by: Sequence[str] = LOAD_ORDER, issue_id: str = "I002",
                record_id: str | None = None,
               save: Callable[[DataFrame], DataFrame] | None = None) -> Result:
    """Keep the first row of each key in ``order_by`` order; NULL keys are one group.

    ``key`` is a column or a composite key.  ``changes`` has one row per key
    with ``dropped_rows``.  One finding is logged per duplicated key, not per
    dropped row.  ``save`` writes the kept rows and reads them back, so that data
    and findings share one aggregation.
    """
    keys = [key] if isinstance(key, str) else list(key)
    columns = df.columns
    kept = first_per_key(df, keys, order_by, columns, count_as="_rows")
    kept = kept.withColumn("dropped_rows", F.col("_rows") - 1).drop("_rows")
    if save is not None:
        kept = save(kept)
    return Result(data=kept.select(*columns), changes=kept,
                  issues=repeated_keys(kept, keys, table, issue_id, record_id))


def repeated_keys(kept: DataFrame, keys: Sequence[str], table: str, issue_id: str = "I002",
                  record_id: str | None = None) -> DataFrame:
    """One finding per kept row whose key had ``dropped_rows``."""
    detected = (F.col(keys[0]) if len(keys) == 1
                else F.concat_ws("|", *[key_text(k) for k in keys]))
    return findings(kept.where(F.col("dropped_rows") > 0), issue_id, table, " / ".join(keys),
                    key_text(record_id or keys[0]), detected)


def nullify_non_positive(df: DataFrame, column: str, record_id: str, table: str,
                         issue_id: str = "I006") -> Result:
    """Set amounts that are present but not numbers above zero to NULL.

    NULL amounts are left alone and not logged.  The log keeps the text as
    it landed.
    """
    bad = is_invalid_amount(column)
    flagged = df.withColumn("_bad", bad)
    issues = findings(flagged.where("_bad"), issue_id, table, column, key_text(record_id),
                      F.col(column))
    data = flagged.withColumn(column, F.when(F.col("_bad"), F.lit(None))
                              .otherwise(F.col(column))).drop("_bad")
    return Result(data=data, issues=issues)


def nullify_unreadable(df: DataFrame, column: str, record_id: str, table: str,
                       issue_id: str = "I006") -> Result:
    """Set text that is not a number to NULL; numbers of any sign stay.

    Publishing casts amounts, and text that no cast can read would become NULL there
    unseen.  NULL amounts are left alone and not logged.
    """
    bad = F.coalesce(~is_amount(column), F.lit(False))
    issues = findings(df.where(bad), issue_id, table, column, key_text(record_id), F.col(column))
    return Result(data=df.withColumn(column, F.when(~bad, F.col(column))), issues=issues)


def sigma_threshold(df: DataFrame, column: str, k: float = 2.0, scale: int = 6) -> DataFrame:
    """One row holding T = mean + k sample standard deviations, rounded to ``scale``.

    With fewer than two values the deviation, and so T, is NULL.
    """
    v = amount(column)
    t = F.avg(v).cast("double") + F.lit(k) * F.stddev_samp(v.cast("double"))
    return df.agg(F.round(t, scale).cast(AMOUNT_TYPE).alias("_t"))


def raw_threshold(df: DataFrame, column: str, k: float = 2.0) -> DataFrame:
    """One row holding mean + k sample standard deviations as a double, not rounded."""
    v = amount(column).cast("double")
    return df.agg((F.avg(v) + F.lit(k) * F.stddev_samp(v)).alias("_t"))


def winsorize(df: DataFrame, column: str, record_id: str, table: str, k: float = 2.0,
              scale: int = 2, compare: str = "threshold", issue_id: str = "I007",
              threshold: Column | None = None) -> Result:
    """Cap amounts above T = mean + k sigma at T rounded to ``scale`` decimals.

    An amount above T is logged.  With ``compare='threshold'`` exactly the
    logged amounts are capped; with ``compare='rounded'`` every amount above
    the rounded cap is capped, which can include an amount between the cap
    and T.  T is a one-row aggregate, computed once and planned as a literal, unless
    ``df`` is part of a table and the table's ``threshold`` is given.
    """
    t = scalar(sigma_threshold(df, column, k)) if threshold is None else threshold
    v = amount(column)
    cap = F.round(t, scale).cast(AMOUNT_TYPE)
    joined = df.withColumns({"_t": t, "_v": v, "_cap": cap,
                             "_logged": F.coalesce(v > t, F.lit(False))})
    if compare == "threshold":
        changed = F.col("_logged")
    elif compare == "rounded":
        changed = F.coalesce(F.col("_v") > F.col("_cap"), F.lit(False))
    else:
        raise ValueError(f"compare must be 'threshold' or 'rounded', not {compare!r}")
    joined = joined.withColumn("_changed", changed)
    issues = findings(joined.where("_logged"), issue_id, table, column, key_text(record_id),
                      F.col(column))
    changes = joined.where(F.col("_logged") | F.col("_changed")).select(
        "source_file", "source_line", key_text(record_id).alias("record_id"),
        F.col(column).alias("detected_value"), F.col("_t").alias("threshold"),
        F.when(F.col("_changed"), F.col("_cap")).otherwise(F.col("_v")).alias("repaired_value"),
        F.col("_logged").alias("logged"))
    cap_text = F.col("_cap").cast(f"decimal(28,{scale})").cast("string")
    data = joined.withColumn(column, F.when(F.col("_changed"), cap_text)
                             .otherwise(F.col(column)))
    return Result(data=data.select(*df.columns), issues=issues, changes=changes)


def cap_ratio(df: DataFrame, column: str, base: str, record_id: str, table: str,
              factor: float = 2.0, k: float = 2.0, detect: str = "sigma",
              issue_id: str = "I007", threshold: Column | None = None) -> Result:
    """Cap ``column`` at ``factor`` times ``base`` where it is above that.

    With ``detect='sigma'`` the amounts above their own mean + k sigma are
    logged, so a logged line may be unchanged and a changed line unlogged;
    ``detect='ratio'`` logs exactly the changed lines.  A NULL base caps
    nothing.  ``threshold`` replaces the mean + k sigma of ``df`` where it is part of a table.
    """
    v, b = amount(column), amount(base)
    limit = (F.lit(factor) * b).cast(AMOUNT_TYPE)
    changed = F.coalesce(b.isNotNull() & (v > limit), F.lit(False))
    frame = df.withColumns({"_v": v, "_limit": limit, "_changed": changed})
    if detect == "sigma":
        f = scalar(raw_threshold(df, column, k)) if threshold is None else threshold
        frame = frame.withColumn("_logged",
                                 F.coalesce(F.col("_v").cast("double") > f, F.lit(False)))
    elif detect == "ratio":
        frame = frame.withColumn("_logged", F.col("_changed"))
    else:
        raise ValueError(f"detect must be 'sigma' or 'ratio', not {detect!r}")
    issues = findings(frame.where("_logged"), issue_id, table, column, key_text(record_id),
                      F.col(column))
    changes = frame.where(F.col("_logged") | F.col("_changed")).select(
        "source_file", "source_line", key_text(record_id).alias("record_id"),
        F.col(column).alias("detected_value"), F.col("_logged").alias("logged"),
        F.when(F.col("_changed"), F.col("_limit")).otherwise(F.col("_v"))
        .alias("repaired_value"))
    data = frame.withColumn(column, F.when(F.col("_changed"), F.col("_limit").cast("string"))
                            .otherwise(F.col(column)))
    return Result(data=data.select(*df.columns), issues=issues, changes=changes)


def nullify_invalid_dates(df: DataFrame, columns: Sequence[str], record_id: str, table: str,
                          floor: dt.date = DEFAULT_FLOOR, as_of: dt.date = DEFAULT_AS_OF,
                          issue_id: str = "I009") -> Result:
    """Null each date that is missing, malformed, not a real day or out of range.

    One finding per line with any such date; a NULL date counts, so an
    undelivered order is logged.  Only the bad columns are nulled.
    """
    valid = {c: valid_day(c, floor, as_of) for c in columns}
    any_bad = F.lit(False)
    for c in columns:
        any_bad = any_bad | valid[c].isNull()
    earlier, later = columns[0], columns[-1]
    frame = df.withColumns({f"_d_{c}": valid[c] for c in columns}).withColumn("_bad", any_bad)
    issues = findings(frame.where("_bad"), issue_id, table, " / ".join(columns),
                      key_text(record_id), date_pair_text(earlier, later))
    changes = frame.where("_bad").select(
        "source_file", "source_line", key_text(record_id).alias("record_id"),
        date_pair_text(earlier, later).alias("detected_value"),
        *[F.col(f"_d_{c}").alias(c) for c in columns])
    data = frame.withColumns({c: F.when(F.col(f"_d_{c}").isNull(), F.lit(None))
                              .otherwise(F.col(c)) for c in columns})
    return Result(data=data.select(*df.columns), issues=issues, changes=changes)


def enforce_order(df: DataFrame, earlier: str, later: str, record_id: str, table: str,
                  issue_id: str = "I010") -> Result:
    """Null ``later`` where it is a day before ``earlier``; equal days pass.

    Meant to run after :func:`nullify_invalid_dates`, so both are valid days
    or NULL.
    """
    e, l = parse_day(earlier), parse_day(later)
    frame = df.withColumn("_bad", F.coalesce(l < e, F.lit(False)))
    issues = findings(frame.where("_bad"), issue_id, table, f"{earlier} / {later}",
                      key_text(record_id), date_pair_text(earlier, later))
    changes = frame.where("_bad").select(
        "source_file", "source_line", key_text(record_id).alias("record_id"),
        date_pair_text(earlier, later).alias("detected_value"), e.alias(earlier),
        F.lit(None).cast("date").alias(later))
    data = frame.withColumn(later, F.when(F.col("_bad"), F.lit(None)).otherwise(F.col(later)))
    return Result(data=data.select(*df.columns), issues=issues, changes=changes)


def null_fields(df: DataFrame, columns: Sequence[str], record_id: str, table: str,
                issue_id: str) -> Result:
    """One OPEN finding per row and column that is NULL; the data is unchanged."""
    frames = [findings(df.where(F.col(c).isNull()), issue_id, table, c, key_text(record_id),
                       F.lit(None), status="OPEN") for c in columns]
    issues = frames[0]
    for f in frames[1:]:
        issues = issues.unionByName(f)
    return Result(data=df, issues=issues, changes=issues)
