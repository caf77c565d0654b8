import pytest

from cleanframe.plans import audit as J
from cleanframe.plans.store import RunStore

from .conftest import data_dir
from .oracle import assert_same, duck_rows, spark_rows

CASES = [
    (J.seed_issue_catalog, J.SEED_ISSUE_CATALOG_SQL),
    (J.append_issue_log, J.APPEND_ISSUE_LOG_SQL),
    (J.resolve_issues, J.RESOLVE_ISSUES_SQL),
    (J.register_orphans, J.REGISTER_ORPHANS_SQL),
    (J.resolve_orphans, J.RESOLVE_ORPHANS_SQL),
    (J.reconcile_orphans, J.RECONCILE_ORPHANS_SQL),
    (J.prune_orphan_registry, J.PRUNE_ORPHAN_REGISTRY_SQL),
    (J.close_cascade_issues, J.CLOSE_CASCADE_ISSUES_SQL),
    (J.recheck_orphans_late_parents, J.RECHECK_LATE_PARENTS_SQL),
    (J.data_quality_scorecard, J.DATA_QUALITY_SCORECARD_SQL),
    (J.issue_resolution_times, J.ISSUE_RESOLUTION_TIMES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, folder, job, sql):
    path = data_dir(folder)
    got = spark_rows(job(spark, path))
    assert got
    assert_same(got, duck_rows(path, sql))


def test_append_twice_adds_nothing(spark):
    from cleanframe.operators import audit as A
    from cleanframe.sources.landing import read_table
    path = data_dir("sf0.001")
    log = J.append_issue_log(spark, path)
    rows = A.log_rows(
        J.R.nullify_non_positive(J.lines(spark, path, "order_items_raw"), "price", "order_id",
                                 J.ITEMS, "I006").issues,
        J._catalog(spark, path), A.next_id(log, "issue_log_id"))
    assert A.append_issues(log, rows).count() == 0
    assert log.count() > read_table(spark, path, "issue_log").count()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_check_audit_constraints(spark, folder):
    got = spark_rows(J.check_audit_constraints(spark, data_dir(folder)))
    assert all(r[3] > 0 for r in got)
    assert_same(got, duck_rows(data_dir(folder), J.CHECK_AUDIT_CONSTRAINTS_SQL))


@pytest.mark.parametrize("job", [J.append_issue_log, J.register_orphans])
def test_second_run_on_one_store_adds_nothing(spark, job):
    store = RunStore(spark, label="test-two-runs")
    first = spark_rows(job(spark, data_dir("odd"), store))
    assert spark_rows(job(spark, data_dir("odd"), store)) == first
