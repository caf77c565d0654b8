"""Declared column constraints checked as queries that return their violations."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def constraint_violations(df: DataFrame, table: str, not_null: Sequence[str] = (),
                          unique: Sequence[str] = (),
                          allowed: dict[str, Sequence[str]] | None = None,
                          max_length: dict[str, int] | None = None) -> DataFrame:
    """One row per (column, rule) broken at least once, with the offending row count.

    NOT NULL, allowed values and lengths are counted in one aggregate pass.
    For UNIQUE, the offending rows are those whose non-NULL value repeats:
    values are counted per column with a map-side combine, then summed.
    """
    checks = []
    for c in not_null:
        checks.append((c, "not_null", F.count_if(F.col(c).isNull())))
    for c, values in (allowed or {}).items():
        checks.append((c, "allowed", F.count_if(F.col(c).isNotNull()
                                                & ~F.col(c).isin(list(values)))))
    for c, n in (max_length or {}).items():
        checks.append((c, "max_length", F.count_if(F.length(F.col(c)) > n)))
    frames = []
    if checks:
        wide = df.agg(*[expr.alias(f"{c}|{rule}") for c, rule, expr in checks])
        long = wide.unpivot([], [f"`{c}|{rule}`" for c, rule, _ in checks], "_check",
                            "violations")
        frames.append(long.select(F.split("_check", r"\|").getItem(0).alias("column_name"),
                                  F.split("_check", r"\|").getItem(1).alias("rule"),
                                  "violations"))
    for c in unique:
        repeated = (df.where(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("_n"))
                    .where("_n > 1"))
        frames.append(repeated.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("violations"))
                      .select(F.lit(c).alias("column_name"), F.lit("unique").alias("rule"),
                              "violations"))
    out = reduce(DataFrame.unionByName, frames)
    return (out.where(F.col("violations") > 0)
            .select(F.lit(table).alias("table_name"), "column_name", "rule",
                    F.col("violations").cast("long").alias("violations")))
