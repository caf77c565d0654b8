import pytest

from cleanframe.plans import gold as J

from .conftest import data_dir
from .oracle import assert_same, duck_rows, spark_rows

CASES = [
    (J.gold_monthly_sales, J.GOLD_MONTHLY_SALES_SQL),
    (J.gold_category_revenue, J.GOLD_CATEGORY_REVENUE_SQL),
    (J.gold_repeat_customers, J.GOLD_REPEAT_CUSTOMERS_SQL),
    (J.gold_delivery_times, J.GOLD_DELIVERY_TIMES_SQL),
    (J.gold_payment_mix, J.GOLD_PAYMENT_MIX_SQL),
    (J.payment_reconciliation, J.PAYMENT_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, folder, job, sql):
    path = data_dir(folder)
    got = spark_rows(job(spark, path))
    assert got
    assert_same(got, duck_rows(path, sql))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_late_deliveries(spark, folder):
    found = J.delivery_sla_breaches(spark, data_dir(folder))
    assert found.groupBy("month", "customer_city").count().where("count > 1").count() == 0
    assert found.where("longest_days <= 15 or late_orders > delivered_orders").count() == 0
    assert_same(spark_rows(found.groupBy("month").agg({"late_orders": "sum"})),
                duck_rows(data_dir(folder), J.LATE_ORDERS_BY_MONTH_SQL))
