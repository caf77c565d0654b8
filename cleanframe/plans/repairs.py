"""Standardisation and repair jobs on the landed commerce tables.

Each job reads a landing folder, applies one rule (after the rules that
precede it in a cleaning pass), writes the repaired table and its audit rows
to a new run folder, and returns the lines it changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import CATEGORY_SYNONYMS
from ..functions.values import AMOUNT_TYPE
from ..operators import rules as R
from ..operators import standardize as N
from .context import lines, persist, persist_changes

ITEMS = "order_items_staging"
ORDERS = "orders_staging"
PAYMENTS = "payments_staging"
CUSTOMERS = "customers_staging"


def normalize_customer_text(spark: SparkSession, folder: str) -> DataFrame:
    """Customer names and cities standardised: letters only, single spaces, title case."""
    df = N.normalize_columns(lines(spark, folder, "customers_raw"),
                             ["customer_name", "customer_city"])
    return df.select("source_file", "source_line", "customer_id", "customer_name",
                     "customer_city")


def normalize_product_text(spark: SparkSession, folder: str) -> DataFrame:
    """Product names and categories standardised, keeping digits; category synonyms mapped."""
    df = N.normalize_columns(lines(spark, folder, "products_raw"),
                             ["product_name", "category"], keep_digits=True)
    df = N.map_synonyms(df, "category", CATEGORY_SYNONYMS)
    return df.select("source_file", "source_line", "product_id", "product_name", "category")


def dedupe_customers_keep_oldest(spark: SparkSession, folder: str) -> DataFrame:
    """The oldest landed row of each customer id, with how many later rows were dropped."""
    result = R.deduplicate(lines(spark, folder, "customers_raw"), "customer_id", CUSTOMERS)
    persist(spark, folder, "dedupe-customers", CUSTOMERS, result)
    return result.changes.select("customer_id", "customer_name", "customer_city",
                                 "source_file", "source_line", "dropped_rows")


def _nullified_prices(spark: SparkSession, folder: str) -> R.Result:
    return R.nullify_non_positive(lines(spark, folder, "order_items_raw"), "price",
                                  "order_id", ITEMS, "I006")


def nullify_invalid_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Item lines whose price is present but not a number above zero (I006)."""
    result = _nullified_prices(spark, folder)
    result.changes = result.issues.select("source_file", "source_line", "record_id",
                                          "detected_value", "issue_id")
    return persist_changes(spark, folder, "nullify-prices", ITEMS, result)


def _winsorized_prices(spark: SparkSession, folder: str) -> tuple[R.Result, R.Result]:
    first = _nullified_prices(spark, folder)
    return first, R.winsorize(first.data, "price", "order_id", ITEMS)


def winsorize_item_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Item prices above mean + 2 sigma, capped at that threshold in cents (I007)."""
    _, result = _winsorized_prices(spark, folder)
    return persist_changes(spark, folder, "winsorize-prices", ITEMS, result).select(
        "source_file", "source_line", "record_id", "detected_value", "threshold",
        "repaired_value", "logged")


def cap_freight_values(spark: SparkSession, folder: str) -> DataFrame:
    """Freight capped at twice the repaired price; freight above its own 2 sigma logged."""
    _, prices = _winsorized_prices(spark, folder)
    result = R.cap_ratio(prices.data, "freight_value", "price", "order_id", ITEMS)
    return persist_changes(spark, folder, "cap-freight", ITEMS, result).select(
        "source_file", "source_line", "record_id", "detected_value", "logged",
        "repaired_value")


def item_price_repair_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each item line whose price was nulled (I006) or capped (I007), and its price now."""
    nulled, capped = _winsorized_prices(spark, folder)
    invalid = nulled.issues.select("source_file", "source_line", "detected_value",
                                   F.lit("I006").alias("issue_id"),
                                   F.lit(None).cast(AMOUNT_TYPE).alias("repaired_price"))
    outliers = capped.changes.select("source_file", "source_line", "detected_value",
                                     F.lit("I007").alias("issue_id"),
                                     F.col("repaired_value").alias("repaired_price"))
    order_ids = lines(spark, folder, "order_items_raw").select("source_file", "source_line",
                                                                "order_id")
    return (invalid.unionByName(outliers).join(order_ids, ["source_file", "source_line"])
            .select("source_file", "source_line", "order_id", "issue_id", "detected_value",
                    "repaired_price"))


def _nullified_dates(spark: SparkSession, folder: str) -> R.Result:
    return R.nullify_invalid_dates(lines(spark, folder, "orders_raw"),
                                   ["purchased_at", "delivered_at"], "order_id", ORDERS)


def nullify_invalid_order_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines with a missing, malformed, impossible or out-of-range date (I009)."""
    return persist_changes(spark, folder, "nullify-dates", ORDERS,
                           _nullified_dates(spark, folder))


def fix_delivery_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines delivered before purchase, after date validation; delivery nulled (I010)."""
    result = R.enforce_order(_nullified_dates(spark, folder).data, "purchased_at",
                             "delivered_at", "order_id", ORDERS)
    return persist_changes(spark, folder, "fix-sequence", ORDERS, result)


def _nullified_payments(spark: SparkSession, folder: str) -> R.Result:
    return R.nullify_non_positive(lines(spark, folder, "payments_raw"), "payment_value",
                                  "order_id", PAYMENTS, "I014")


def nullify_invalid_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Payments whose value is present but not a number above zero (I014)."""
    result = _nullified_payments(spark, folder)
    result.changes = result.issues.select("source_file", "source_line", "record_id",
                                          "detected_value", "issue_id")
    return persist_changes(spark, folder, "nullify-payments", PAYMENTS, result)


def winsorize_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Payment values above mean + 2 sigma capped at the threshold in cents (I007)."""
    result = R.winsorize(_nullified_payments(spark, folder).data, "payment_value",
                         "order_id", PAYMENTS, compare="rounded")
    return persist_changes(spark, folder, "winsorize-payments", PAYMENTS, result).select(
        "source_file", "source_line", "record_id", "detected_value", "threshold",
        "repaired_value", "logged")



# DuckDB statements of the same results, used to test the jobs above.
_NUM = "regexp_full_match(trim({c}), '[+-]?[0-9]+(\\.[0-9]+)?')"
_POS = f"coalesce({_NUM} AND TRY_CAST(trim({{c}}) AS DECIMAL(38,10)) > 0, false)"
_X = f"CASE WHEN {_POS} THEN TRY_CAST(trim({{c}}) AS DECIMAL(28,6)) END"
_TITLE = ("array_to_string(list_transform(regexp_extract_all(lower({x}), "
          "'[a-z0-9]+|[^a-z0-9]+'), lambda w: upper(w[1]) || w[2:]), '')")
_NORM = ("translate(trim(regexp_replace(regexp_replace({c}, '[^{chars}]', '', 'g'), ' +', ' ', "
         "'g')), 'ÁÉÍÓÚÂÊÔÃÕÀÜÇáéíóúâêôãõàüç', 'AEIOUAEOAOAUCaeiouaeoaoauc')")


def _norm_sql(c: str, digits: bool) -> str:
    chars = "A-Za-zÁÉÍÓÚÂÊÔÃÕÀÜÇáéíóúâêôãõàüç'' " + ("0-9" if digits else "")
    return _TITLE.format(x=_NORM.format(c=c, chars=chars))


NORMALIZE_CUSTOMER_TEXT_SQL = (
    f"SELECT source_file, source_line, customer_id, {_norm_sql('customer_name', False)}, "
    f"{_norm_sql('customer_city', False)} FROM (SELECT DISTINCT * FROM customers_raw)")

NORMALIZE_PRODUCT_TEXT_SQL = (
    f"SELECT source_file, source_line, product_id, {_norm_sql('product_name', True)}, "
    f"CASE WHEN n IN ('Eletranicos', 'Eletronic') THEN 'Eletronicos' ELSE n END "
    f"FROM (SELECT *, {_norm_sql('category', True)} AS n "
    f"FROM (SELECT DISTINCT * FROM products_raw))")

DEDUPE_CUSTOMERS_SQL = (
    "SELECT customer_id, customer_name, customer_city, source_file, source_line, n - 1 FROM "
    "(SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY loaded_at, source_file, "
    "source_line) AS rn, count(*) OVER (PARTITION BY customer_id) AS n "
    "FROM (SELECT DISTINCT * FROM customers_raw)) WHERE rn = 1")

NULLIFY_PRICES_SQL = (
    "SELECT source_file, source_line, coalesce(order_id, '<NULL>'), price, 'I006' "
    f"FROM (SELECT DISTINCT * FROM order_items_raw) WHERE price IS NOT NULL AND NOT "
    f"{_POS.format(c='price')}")

NULLIFY_PAYMENTS_SQL = (
    "SELECT source_file, source_line, coalesce(order_id, '<NULL>'), payment_value, 'I014' "
    f"FROM (SELECT DISTINCT * FROM payments_raw) WHERE payment_value IS NOT NULL AND NOT "
    f"{_POS.format(c='payment_value')}")

_PRICES = (f"WITH v AS (SELECT *, {_X.format(c='price')} AS x "
           "FROM (SELECT DISTINCT * FROM order_items_raw)), "
           "s AS (SELECT round(avg(x::DOUBLE) + 2 * stddev_samp(x::DOUBLE), 6)::DECIMAL(28,6) "
           "AS t FROM v), "
           "p AS (SELECT v.*, t, CASE WHEN x > t THEN round(t, 2)::DECIMAL(28,6) ELSE x END "
           "AS rp FROM v, s) ")

WINSORIZE_PRICES_SQL = (
    _PRICES + "SELECT source_file, source_line, coalesce(order_id, '<NULL>'), price, t, rp, "
    "true FROM p WHERE x > t")

CAP_FREIGHT_SQL = (
    _PRICES + f", q AS (SELECT *, CASE WHEN {_NUM.format(c='freight_value')} THEN "
    "TRY_CAST(trim(freight_value) AS DECIMAL(28,6)) END AS fv FROM p), "
    "f AS (SELECT avg(fv::DOUBLE) + 2 * stddev_samp(fv::DOUBLE) AS ft FROM q), "
    "r AS (SELECT q.*, coalesce(fv::DOUBLE > ft, false) AS logged, "
    "coalesce(rp IS NOT NULL AND fv > 2 * rp, false) AS changed FROM q, f) "
    "SELECT source_file, source_line, coalesce(order_id, '<NULL>'), freight_value, logged, "
    "CASE WHEN changed THEN (2 * rp)::DECIMAL(28,6) ELSE fv END FROM r WHERE logged OR changed")

ITEM_PRICE_REPAIR_REPORT_SQL = (
    _PRICES + "SELECT source_file, source_line, order_id, 'I006', price, NULL::DECIMAL(28,6) "
    f"FROM p WHERE price IS NOT NULL AND NOT {_POS.format(c='price')} UNION ALL "
    "SELECT source_file, source_line, order_id, 'I007', price, rp FROM p WHERE x > t")

_VALID = ("(CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND "
          "try_strptime({c}, '%Y-%m-%d')::DATE BETWEEN DATE '2000-01-01' AND DATE '2025-01-01' "
          "THEN try_strptime({c}, '%Y-%m-%d')::DATE END)")
_PAIR = ("'purchased_at: ' || coalesce(purchased_at, '') || ', delivered_at: ' || "
         "coalesce(delivered_at, '')")
_DATES = (f"WITH o AS (SELECT *, {_VALID.format(c='purchased_at')} AS vp, "
          f"{_VALID.format(c='delivered_at')} AS vd FROM (SELECT DISTINCT * FROM orders_raw)) ")

NULLIFY_DATES_SQL = (
    _DATES + f"SELECT source_file, source_line, coalesce(order_id, '<NULL>'), {_PAIR}, vp, vd "
    "FROM o WHERE vp IS NULL OR vd IS NULL")

FIX_SEQUENCE_SQL = (
    _DATES + f"SELECT source_file, source_line, coalesce(order_id, '<NULL>'), {_PAIR}, vp, "
    "NULL::DATE FROM o WHERE vd < vp")

WINSORIZE_PAYMENTS_SQL = (
    f"WITH v AS (SELECT *, {_X.format(c='payment_value')} AS x "
    "FROM (SELECT DISTINCT * FROM payments_raw)), "
    "s AS (SELECT round(avg(x::DOUBLE) + 2 * stddev_samp(x::DOUBLE), 6)::DECIMAL(28,6) AS t, "
    "round(round(avg(x::DOUBLE) + 2 * stddev_samp(x::DOUBLE), 6)::DECIMAL(28,6), 2) AS r "
    "FROM v) SELECT source_file, source_line, coalesce(order_id, '<NULL>'), payment_value, t, "
    "CASE WHEN x > r THEN r::DECIMAL(28,6) ELSE x END, x > t FROM v, s WHERE x > t OR x > r")
