"""Building blocks of the analytical (gold) metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .scalars import scalar


def nearest_rank_percentiles(df: DataFrame, group: str, value: str,
                             percents: dict[str, int]) -> DataFrame:
    """Exact nearest-rank percentiles of an integer ``value`` per ``group``.

    The p-th percentile is the smallest value v such that at least p% of the
    group's values are at most v.  Values are first counted per (group,
    value), so the window that accumulates them sees one row per distinct
    value of a group (a few hundred days), never the group's rows.
    ``percents`` maps an output name to p in whole percent.
    """
    counts = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))
    upto = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(group)
    cum = counts.withColumns({"_cum": F.sum("_n").over(upto), "_total": F.sum("_n").over(whole)})
    return cum.groupBy(group).agg(*[
        F.min(F.when(F.col("_cum") * 100 >= F.col("_total") * p, F.col(value))).alias(name)
        for name, p in percents.items()])


def share_of_total(df: DataFrame, column: str, name: str) -> DataFrame:
    """Add ``name`` = column / the column's total over all rows.

    The total is a one-row aggregate, read once and planned as a literal.
    A share of nothing, or of a total of zero, is NULL.
    """
    total = scalar(df.agg(F.sum(F.col(column).cast("double")).alias("_total")))
    return df.withColumn(name, F.try_divide(F.col(column).cast("double"), F.lit(total).cast("double")))


def month_start(day: Column) -> Column:
    return F.trunc(day, "month")
