import pytest

from cleanframe.plans import reports as J

from .conftest import data_dir
from .oracle import assert_same, duck_rows, spark_rows

CASES = [
    (J.late_landing_report, J.LATE_LANDING_REPORT_SQL),
    (J.issue_backlog_by_age, J.ISSUE_BACKLOG_BY_AGE_SQL),
    (J.orphan_registry_summary, J.ORPHAN_REGISTRY_SUMMARY_SQL),
    (J.customer_version_changes, J.CUSTOMER_VERSION_CHANGES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, folder, job, sql):
    path = data_dir(folder)
    got = spark_rows(job(spark, path))
    assert got
    assert_same(got, duck_rows(path, sql))
