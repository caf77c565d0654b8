"""Row outcomes, unreadable money, status events and thresholds, against DuckDB."""

import pytest
from pyspark.sql import functions as F

from cleanframe.plans import accounting, events, thresholds
from cleanframe.plans.store import RunStore
from cleanframe.sources.landing import RAW_TABLES, read_table

from .conftest import data_dir
from .oracle import assert_same, duck_rows, spark_rows

JOBS = [(accounting.cleaning_loss_report, accounting.CLEANING_LOSS_REPORT_SQL),
        (accounting.check_amount_casts, accounting.CHECK_AMOUNT_CASTS_SQL),
        (events.close_audit_run, events.CLOSE_AUDIT_RUN_SQL),
        (thresholds.outlier_thresholds_by_landing, thresholds.OUTLIER_THRESHOLDS_SQL)]


@pytest.mark.parametrize("job, sql", JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_job_matches_its_statement(spark, job, sql):
    assert_same(spark_rows(job(spark, data_dir("odd"))), duck_rows(data_dir("odd"), sql))


def test_every_landed_row_has_one_outcome(spark):
    counts = {r.table_name: r.n for r in accounting.cleaning_loss_report(spark, data_dir("sf0.001"))
              .groupBy("table_name").agg(F.sum("row_count").alias("n")).collect()}
    assert counts == {t: read_table(spark, data_dir("sf0.001"), t).count() for t in RAW_TABLES}


def test_second_closing_changes_nothing(spark):
    store = RunStore(spark, label="test-events")
    assert not events.close_run(spark, data_dir("odd"), store, 1).isEmpty()
    assert events.close_run(spark, data_dir("odd"), store, 2).isEmpty()


def test_landings_add_up_in_any_steps(spark):
    store = RunStore(spark, label="test-thresholds")
    thresholds.add_landings(spark, data_dir("odd"), store, 1, until="2020-01-01")
    thresholds.add_landings(spark, data_dir("odd"), store, 2, until="2023-05-05")
    found = thresholds.thresholds_by_day(thresholds.add_landings(spark, data_dir("odd"), store, 3))
    assert_same(spark_rows(found), duck_rows(data_dir("odd"), thresholds.OUTLIER_THRESHOLDS_SQL))
