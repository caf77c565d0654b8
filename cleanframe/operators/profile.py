"""Read-only profiles: counts, groups and filters that show what to clean.

Each function takes a DataFrame and column names and returns a lazy
DataFrame of findings.  Aggregates are single ``agg`` calls so Spark computes
every column in one pass with a map-side combine.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import fold_latin, is_spaced_words
from ..functions.values import (DATE_SHAPE, DEFAULT_AS_OF, amount, is_negative_amount,
                                is_non_positive_amount, parse_day)
from .scalars import scalar


def row_count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column with its NULL count; '' is a value, not NULL."""
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return wide.unpivot([], list(columns), "column_name", "null_count")


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Key values on two or more rows, with their counts; NULL is one group."""
    return (df.groupBy(F.col(key).alias("key_value"))
            .agg(F.count(F.lit(1)).alias("row_count"))
            .where(F.col("row_count") > 1))


def pattern_violations(df: DataFrame, key: str, column: str, word_chars: str) -> DataFrame:
    """Distinct (key, value) pairs whose value is not single-spaced words.

    NULL passes and '' fails.
    """
    return (df.where(~is_spaced_words(column, word_chars))
            .select(F.col(key).alias("record_key"), F.col(column).alias("value"))
            .distinct())


def spelling_variants(df: DataFrame, column: str) -> DataFrame:
    """Group values by their accent- and case-folded form.

    Counts each spelling first and then gathers the spellings of a fold, so
    the list a group collects holds distinct spellings, never rows.
    """
    per_spelling = (df.groupBy(fold_latin(column).alias("folded"), F.col(column).alias("v"))
                    .agg(F.count(F.lit(1)).alias("n")))
    return (per_spelling.groupBy("folded")
            .agg(F.sort_array(F.collect_list("v")).alias("spellings"),
                 F.sum("n").alias("row_count")))


def orphan_counts(child: DataFrame, parent: DataFrame, child_key: str,
                  parent_key: str) -> DataFrame:
    """Child rows per key that matches no parent key exactly; NULL is one group.

    Rows are counted per key before the join, so the best-selling product is
    one row in it.
    """
    counts = (child.groupBy(F.col(child_key).alias("missing_value"))
              .agg(F.count(F.lit(1)).alias("row_count")))
    keys = parent.select(F.col(parent_key).alias("_parent_key"))
    return counts.join(keys, counts["missing_value"] == keys["_parent_key"], "left_anti")


def below_bound(df: DataFrame, column: str, inclusive: bool = True) -> DataFrame:
    """Rows whose amount is below zero, or at or below it when ``inclusive``."""
    test = is_non_positive_amount(column) if inclusive else is_negative_amount(column)
    return df.where(test)


def amount_threshold(df: DataFrame, column: str, k: float = 2.0) -> DataFrame:
    """One row: mean + k sample standard deviations of the column's amounts."""
    v = amount(column)
    return df.agg((F.avg(v).cast("double") + F.lit(k) * F.stddev_samp(v.cast("double")))
                  .alias("threshold"))


def sigma_outliers(df: DataFrame, column: str, k: float = 2.0) -> DataFrame:
    """Rows whose amount is strictly above mean + k standard deviations.

    The statistics are a one-row aggregate, read once and planned as a
    literal ``threshold`` column.
    """
    t = scalar(amount_threshold(df, column, k))
    return (df.withColumn("threshold", t)
            .where(amount(column).cast("double") > F.col("threshold")))


def is_ratio_outlier(column: str, base: str, factor: float = 2.0) -> Column:
    """``column`` exceeds ``factor`` times a positive ``base``."""
    return (amount(base) > 0) & (amount(column) > F.lit(factor) * amount(base))


def ratio_outliers(df: DataFrame, column: str, base: str, factor: float = 2.0) -> DataFrame:
    return df.where(is_ratio_outlier(column, base, factor))


def malformed_date_counts(df: DataFrame, column: str) -> DataFrame:
    """Frequency of each non-NULL value not shaped yyyy-MM-dd."""
    c = F.col(column)
    return (df.where(c.isNotNull() & ~c.rlike(DATE_SHAPE))
            .groupBy(c.alias("value")).agg(F.count(F.lit(1)).alias("row_count")))


def any_of(columns: Sequence[str], test: Callable[[Column], Column]) -> Column:
    """Whether ``test`` holds for one of the columns; NULL counts as no."""
    return reduce(Column.__or__, [F.coalesce(test(F.col(c)), F.lit(False)) for c in columns],
                  F.lit(False))


def is_out_of_range(columns: Sequence[str], floor_text: str = "2000-01-01",
                    as_of: dt.date = DEFAULT_AS_OF) -> Column:
    """A date text is below the floor, or starts with a day after ``as_of``."""
    return (any_of(columns, lambda c: c < F.lit(floor_text))
            | any_of(columns, lambda c: parse_day(F.substring(c, 1, 10)) > F.lit(as_of)))


def is_blank(columns: Sequence[str]) -> Column:
    """A column is '' or only spaces (tabs are not blank)."""
    return any_of(columns, lambda c: F.trim(c) == F.lit(""))


def has_illegal_characters(columns: Sequence[str], allowed: str = "0-9-") -> Column:
    """A column holds a character outside the ``allowed`` class."""
    return any_of(columns, lambda c: c.rlike(f"[^{allowed}]"))


def has_time(columns: Sequence[str]) -> Column:
    """A date text carries a 'T' or a ' HH:MM' time part."""
    return any_of(columns, lambda c: c.contains("T") | c.rlike(
        "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}"))


def is_impossible(columns: Sequence[str]) -> Column:
    """The dates are all well shaped, none '0000-00-00', and one is not a real day."""
    return (~any_of(columns, lambda c: c.isNull() | ~c.rlike(DATE_SHAPE) | (c == F.lit("0000-00-00")))
            & any_of(columns, lambda c: parse_day(c).isNull()))


def dates_out_of_range(df: DataFrame, columns: Sequence[str], floor_text: str = "2000-01-01",
                       as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return df.where(is_out_of_range(columns, floor_text, as_of))


def sequence_violations(df: DataFrame, earlier: str, later: str) -> DataFrame:
    """Rows whose ``later`` text sorts before ``earlier`` (code point order)."""
    return df.where(F.col(later) < F.col(earlier))


def blank_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.where(is_blank(columns))


def illegal_characters(df: DataFrame, columns: Sequence[str], allowed: str = "0-9-") -> DataFrame:
    return df.where(has_illegal_characters(columns, allowed))


def dates_with_time(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.where(has_time(columns))


def impossible_dates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.where(is_impossible(columns))


@dataclass(frozen=True)
class RowTest:
    """A profile that looks at one row at a time, and how its findings are listed.

    ``per`` is ``line`` (each failing line), ``value`` (lines counted per value) or
    ``pair`` (each pair of key and value once).
    """

    profile: str
    column: str
    fails: Column
    value: Column
    key: Column | None = None
    per: str = "value"


def row_findings(df: DataFrame, tests: Sequence[RowTest], line_id: Sequence[str]) -> DataFrame:
    """The findings of all ``tests`` in one scan: profile, column_name, record_key, value, row_count.

    Each row is tagged with the tests it fails, and the tags are counted together.
    """
    tags = [F.when(t.fails, F.struct(
        F.lit(t.profile).alias("profile"), F.lit(t.column).alias("column_name"),
        (F.lit(None) if t.key is None else t.key).cast("string").alias("record_key"),
        t.value.cast("string").alias("value"), F.lit(t.per == "pair").alias("once"),
        F.when(F.lit(t.per == "line"), F.struct(*line_id)).alias("line"))) for t in tests]
    found = df.select(F.inline(F.filter(F.array(*tags), lambda tag: tag.isNotNull())))
    return (found.groupBy(*found.columns).agg(F.count(F.lit(1)).alias("n"))
            .select("profile", "column_name", "record_key", "value",
                    F.when(F.col("once"), 1).otherwise(F.col("n")).cast("long").alias("row_count")))


def top_values(df: DataFrame, column: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent non-NULL values, ties by value ascending.

    Counting is an aggregate with a map-side combine, and the top ``k`` is a
    distributed take-ordered: each task keeps ``k`` rows, so no task ever
    holds more than ``k`` per input partition.
    """
    counts = (df.where(F.col(column).isNotNull())
              .groupBy(F.col(column).alias("key_value"))
              .agg(F.count(F.lit(1)).alias("row_count")))
    return counts.orderBy(F.desc("row_count"), F.asc("key_value")).limit(k)


def approx_distinct(df: DataFrame, columns: Sequence[str], rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct non-NULL values, one row per column."""
    wide = df.agg(*[F.approx_count_distinct(c, rsd).cast("double").alias(c) for c in columns])
    return wide.unpivot([], list(columns), "column_name", "approx_distinct")


def approx_quantiles(df: DataFrame, column: str, quantiles: Sequence[float],
                     accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of a column's amounts, each an actual value.

    ``percentile_approx`` keeps a bounded sketch per task (its size set by
    ``accuracy``) and merges them, so memory does not grow with the data.
    """
    v = amount(column).cast("double")
    arr = df.agg(F.percentile_approx(v, list(quantiles), accuracy).alias("_q"))
    rows = F.arrays_zip(F.array(*[F.lit(float(q)) for q in quantiles]).alias("quantile"),
                        F.col("_q").alias("value"))
    return arr.select(F.inline(rows))
