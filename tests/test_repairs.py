import pytest

from cleanframe.plans import repairs as J

from .conftest import data_dir
from .oracle import assert_same, duck_rows, spark_rows

CASES = [
    (J.normalize_customer_text, J.NORMALIZE_CUSTOMER_TEXT_SQL),
    (J.normalize_product_text, J.NORMALIZE_PRODUCT_TEXT_SQL),
    (J.dedupe_customers_keep_oldest, J.DEDUPE_CUSTOMERS_SQL),
    (J.nullify_invalid_prices, J.NULLIFY_PRICES_SQL),
    (J.winsorize_item_prices, J.WINSORIZE_PRICES_SQL),
    (J.cap_freight_values, J.CAP_FREIGHT_SQL),
    (J.item_price_repair_report, J.ITEM_PRICE_REPAIR_REPORT_SQL),
    (J.nullify_invalid_order_dates, J.NULLIFY_DATES_SQL),
    (J.fix_delivery_sequence, J.FIX_SEQUENCE_SQL),
    (J.nullify_invalid_payments, J.NULLIFY_PAYMENTS_SQL),
    (J.winsorize_payments, J.WINSORIZE_PAYMENTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, folder, job, sql):
    path = data_dir(folder)
    got = spark_rows(job(spark, path))
    assert got
    assert_same(got, duck_rows(path, sql))
