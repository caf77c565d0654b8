import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cleanframe.operators.audit import LOG_COLUMNS
from cleanframe.operators.constraints import constraint_violations
from cleanframe.plans import repairs
from cleanframe.plans.context import lines
from cleanframe.streaming import jobs as J

from .conftest import data_dir
from .oracle import assert_same, duck_rows, spark_rows

DEDUPE_SQL = (
    "SELECT customer_id, customer_name, customer_city, source_file, source_line FROM "
    "(SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY loaded_at, source_file, "
    "source_line) AS rn FROM customers_raw) WHERE rn = 1")


def split_landing(spark, table, parts, first_batch):
    """Write a table as several files, the first ``first_batch`` in one folder and the
    rest in another, to land in two goes."""
    src = spark.read.parquet(os.path.join(data_dir("odd"), f"{table}.parquet"))
    shards = src.randomSplit([1.0] * parts, seed=7)
    staged = tempfile.mkdtemp(prefix="cleanframe-landing-", dir="/tmp")
    folders = []
    for i, shard in enumerate(shards):
        path = os.path.join(staged, f"shard{i}")
        shard.coalesce(1).write.parquet(path)
        folders.append(path)
    landing = tempfile.mkdtemp(prefix="cleanframe-landing-", dir="/tmp")
    target = os.path.join(landing, f"{table}.parquet")
    os.makedirs(target)

    def land(idx):
        for i in idx:
            for name in os.listdir(folders[i]):
                if name.endswith(".parquet"):
                    os.link(os.path.join(folders[i], name), os.path.join(target, f"{i}-{name}"))
    land(range(first_batch))
    return landing, lambda: land(range(first_batch, parts))


def test_landing_stream_restart_neither_loses_nor_repeats(spark, tmp_folder):
    landing, land_rest = split_landing(spark, "order_items_raw", 5, 2)
    run = os.path.join(tmp_folder, "run")
    J.landing_files_stream(spark, landing, run, max_files_per_trigger=1)
    land_rest()
    got = J.landing_files_stream(spark, landing, run, max_files_per_trigger=1)
    want = lines(spark, data_dir("odd"), "order_items_raw").select(got.columns)
    assert_same(spark_rows(got), spark_rows(want))


def test_customer_stream_keeps_first_version_across_restarts(spark, tmp_folder):
    landing, land_rest = split_landing(spark, "customers_raw", 4, 3)
    run = os.path.join(tmp_folder, "run")
    J.dedupe_customers_stream(spark, landing, run, max_files_per_trigger=1)
    land_rest()
    got = J.dedupe_customers_stream(spark, landing, run, max_files_per_trigger=1)
    assert_same(spark_rows(got), duck_rows(data_dir("odd"), DEDUPE_SQL))


def test_order_stream_matches_batch_rules(spark, tmp_folder):
    landing, land_rest = split_landing(spark, "orders_raw", 4, 1)
    run = os.path.join(tmp_folder, "run")
    J.validate_orders_stream(spark, landing, run, max_files_per_trigger=2)
    land_rest()
    got = J.validate_orders_stream(spark, landing, run, max_files_per_trigger=2)
    path = data_dir("odd")
    assert got.count() == lines(spark, path, "orders_raw").count()
    flagged = spark_rows(got.where(F.col("issue").isNotNull())
                         .select("source_file", "source_line", "issue"))
    i009 = {(r[0], r[1]) for r in duck_rows(path, repairs.NULLIFY_DATES_SQL)}
    i010 = {(r[0], r[1]) for r in duck_rows(path, repairs.FIX_SEQUENCE_SQL)}
    assert {(r[0], r[1]) for r in flagged if r[2] == "I009"} == i009
    assert {(r[0], r[1]) for r in flagged if r[2] == "I010"} == i010
    issues = spark.read.parquet(os.path.join(run, "issue_log"))
    assert issues.count() == len(flagged)
    assert constraint_violations(issues, "issue_log", [c for c in LOG_COLUMNS if c not in
                                                       ("detected_value", "analyst_note", "resolved_at")],
                                 ["issue_log_id"]).isEmpty()


@pytest.mark.parametrize("job,sql", [
    (J.stream_landing_files, J.STREAM_LANDING_FILES_SQL),
    (J.stream_dedupe_customers, J.STREAM_DEDUPE_CUSTOMERS_SQL),
    (J.stream_validate_orders, J.STREAM_VALIDATE_ORDERS_SQL)])
def test_registered_streams_match_duckdb(spark, job, sql):
    path = data_dir("sf0.001")
    assert_same(spark_rows(job(spark, path)), duck_rows(path, sql))
