"""Outlier thresholds that stay current as files land, from statistics kept per landing.

Count, sum and sum of squares of a landing add up with those of the others, so a
new landing is read once and earlier ones never again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.values import amount, is_positive_amount
from ..sources.landing import LINE_ID, distinct_lines, read_table
from .store import RunStore

MONEY = [("order_items_raw", "price"), ("order_items_raw", "freight_value"), ("payments_raw", "payment_value")]


def landing_statistics(lines: DataFrame, table: str, column: str) -> DataFrame:
    """Count, sum and sum of squares of the amounts of each landing; freight may be zero or below."""
    value = amount(column)
    if column != "freight_value":
        value = F.when(is_positive_amount(column), value)
    values = distinct_lines(lines.select(*LINE_ID, "loaded_at", column)).withColumn("_v", value)
    number = F.col("_v").cast("double")
    return values.groupBy("loaded_at").agg(
        F.count("_v").alias("n"), F.coalesce(F.sum("_v"), F.lit(0)).cast("decimal(38,6)").alias("total"),
        F.coalesce(F.sum(number * number), F.lit(0.0)).alias("squares")).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "*")


def add_landings(spark: SparkSession, folder: str, store: RunStore, run: int,
                 until: str | None = None) -> DataFrame:
    """Add what landed since the store's last run, and before ``until``; returns all statistics."""
    found = []
    for table, column in MONEY:
        lines = read_table(spark, folder, table)
        if run > 1:
            last = (store.read("landing_statistics").where((F.col("table_name") == table) & (F.col("run") < run))
                    .agg(F.max("loaded_at").cast("string")).first()[0])
            if last is not None:
                lines = lines.where(F.col("loaded_at") > F.lit(last).cast("timestamp_ntz"))
        if until is not None:
            lines = lines.where(F.col("loaded_at") < F.lit(until).cast("timestamp_ntz"))
        found.append(landing_statistics(lines, table, column))
    store.write(reduce(DataFrame.unionByName, found), f"landing_statistics/run={run}", mode="overwrite")
    return store.read("landing_statistics")


def thresholds_by_day(statistics: DataFrame, k: float = 2.0) -> DataFrame:
    """Mean and mean + k sample standard deviations of all amounts landed up to each day."""
    keys = ["table_name", "column_name"]
    days = statistics.groupBy(*keys, F.to_date("loaded_at").alias("landed_on")).agg(
        *[F.sum(c).alias(c) for c in ("n", "total", "squares")])
    so_far = Window.partitionBy(*keys).orderBy("landed_on")   # one row per day
    sums = days.select(*keys, "landed_on", *[F.sum(c).over(so_far).alias(c) for c in ("n", "total", "squares")])
    total = F.col("total").cast("double")   # exact until here, so that no order of landings shows
    mean = F.when(F.col("n") > 0, total / F.when(F.col("n") > 0, F.col("n")))
    spread = F.greatest(F.col("squares") - total * mean, F.lit(0.0))
    deviation = F.when(F.col("n") > 1, F.sqrt(spread / F.when(F.col("n") > 1, F.col("n") - 1)))
    return sums.select(*keys, "landed_on", F.col("n").alias("value_count"), mean.alias("mean"),
                       (mean + F.lit(k) * deviation).alias("threshold"))


def outlier_thresholds_by_landing(spark: SparkSession, folder: str) -> DataFrame:
    """The outlier threshold of prices, freight and payments after each day with a landing."""
    return thresholds_by_day(add_landings(spark, folder, RunStore(spark, label="thresholds"), 1))


# DuckDB statement of the same result, used to test the job above.
OUTLIER_THRESHOLDS_SQL = " UNION ALL ".join(f"""
SELECT '{t}', '{c}', d.landed_on, count(v), sum(v)::DOUBLE / nullif(count(v), 0),
    CASE WHEN count(v) > 1 THEN sum(v)::DOUBLE / count(v) + 2 * stddev_samp(v::DOUBLE) END
FROM (SELECT DISTINCT loaded_at::DATE AS landed_on FROM {t}) d JOIN (
    SELECT loaded_at::DATE AS landed_on, CASE WHEN regexp_full_match(trim({c}, ' '), '[+-]?[0-9]+(\\.[0-9]+)?')
        AND ({'true' if c == 'freight_value' else f"try_cast(trim({c}, ' ') AS DECIMAL(28,6)) > 0"})
        THEN try_cast(trim({c}, ' ') AS DECIMAL(28,6)) END AS v
    FROM (SELECT DISTINCT source_file, source_line, loaded_at, {c} FROM {t})) x ON x.landed_on <= d.landed_on
GROUP BY d.landed_on""" for t, c in MONEY)
