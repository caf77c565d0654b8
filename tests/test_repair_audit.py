"""Findings that earlier runs left open, landed columns, and shares of nothing."""

import pytest
from pyspark.sql import functions as F

from cleanframe.operators.metrics import share_of_total
from cleanframe.plans.context import lines, persist
from cleanframe.operators import rules as R
from cleanframe.plans.store import with_appended
from cleanframe.sources.landing import read_table

from .conftest import data_dir

ITEMS = "order_items_staging"


def test_repair_resolves_what_was_open(spark):
    folder = data_dir("sf0.01")
    items = lines(spark, folder, "order_items_raw")
    result = R.nullify_non_positive(items, "price", "order_id", ITEMS, "I006")
    log = read_table(spark, folder, "issue_log")
    repaired = result.issues.select("record_id").distinct()

    def still_open(df):
        return (df.where((F.col("issue_id") == "I006") & (F.col("status") == "OPEN"))
                .join(repaired, "record_id", "left_semi").count())

    assert still_open(log) > 0
    store = persist(spark, folder, "test-resolve", ITEMS, result)
    after = with_appended(store, log, "issue_log")
    assert still_open(after) == 0
    assert after.groupBy("issue_log_id").count().where("count > 1").count() == 0
    assert after.where("status = 'RESOLVED' and resolved_at is null").count() == \
        log.where("status = 'RESOLVED' and resolved_at is null").count()


def test_share_of_a_zero_total_is_null(spark):
    rows = spark.createDataFrame([("a", 0), ("b", 0)], "k string, v int")
    assert [r["s"] for r in share_of_total(rows, "v", "s").collect()] == [None, None]
