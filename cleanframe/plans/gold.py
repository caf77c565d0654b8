"""Analytical metrics for dashboards: sales, categories, customers, delivery, payments.

They read the landed tables directly and apply the validity rules of the
cleaning pass on the fly: an order counts when its first landed line in load
order has a valid purchase date, and an amount counts when it is a number
above zero.  Large joins are preceded by aggregation so that a hot key (the
best-selling product, the busiest customer) is folded inside each task
before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import CATEGORY_SYNONYMS, map_values, normalize_text
from ..functions.values import (AMOUNT_TYPE, amount, is_amount, is_negative_amount,
                                is_positive_amount, valid_day)
from ..operators.integrity import keep_matched, key_set
from ..operators.lines import first_per_key
from ..operators.metrics import month_start, nearest_rank_percentiles, share_of_total
from ..sources.landing import LOAD_ORDER, read_table
from .context import lines
from .publishing import cleaned


def counted_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose first landed line has a valid purchase date.

    One row per order id: its customer, purchase day and delivery day as of
    that first line (delivery NULL when invalid or before the purchase).
    """
    orders = lines(spark, folder, "orders_raw").where(F.col("order_id").isNotNull())
    first = first_per_key(orders, ["order_id"], LOAD_ORDER,
                          ["customer_id", "purchased_at", "delivered_at"])
    bought, delivered = valid_day("purchased_at"), valid_day("delivered_at")
    return (first.select("order_id", "customer_id", bought.alias("purchase_day"),
                         F.when(delivered >= bought, delivered).alias("delivery_day"))
            .where(F.col("purchase_day").isNotNull()))


def gold_monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly orders, item lines, revenue, freight and average ticket of valid orders."""
    orders = counted_orders(spark, folder).select("order_id",
                                                  month_start("purchase_day").alias("month"))
    items = lines(spark, folder, "order_items_raw").where(is_positive_amount("price"))
    freight = F.when(is_amount("freight_value") & ~is_negative_amount("freight_value"),
                     amount("freight_value"))
    per_order = (items.groupBy("order_id")
                 .agg(F.count(F.lit(1)).alias("lines"), F.sum(amount("price")).alias("revenue"),
                      F.sum(freight).alias("freight")))
    joined = orders.join(per_order, "order_id", "left")
    zero = F.lit(0).cast(AMOUNT_TYPE)
    monthly = joined.groupBy("month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("lines"), F.lit(0)).cast("long").alias("item_lines"),
        F.coalesce(F.sum("revenue"), zero).cast(AMOUNT_TYPE).alias("revenue"),
        F.coalesce(F.sum("freight"), zero).cast(AMOUNT_TYPE).alias("freight"),
        F.count("lines").alias("_with_lines"))
    return monthly.select(
        "month", "orders", "item_lines", "revenue", "freight",
        F.when(F.col("_with_lines") > 0,
               F.col("revenue").cast("double") / F.col("_with_lines")).alias("average_ticket"))


def gold_category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Item lines and revenue per standardised product category."""
    items = lines(spark, folder, "order_items_raw").where(is_positive_amount("price"))
    per_product = (items.groupBy("product_id")
                   .agg(F.count(F.lit(1)).alias("lines"), F.sum(amount("price")).alias("rev")))
    products = first_per_key(lines(spark, folder, "products_raw")
                             .where(F.col("product_id").isNotNull()),
                             ["product_id"], LOAD_ORDER, ["category"])
    category = map_values(normalize_text("category", keep_digits=True), CATEGORY_SYNONYMS)
    labelled = per_product.join(products.select("product_id", category.alias("category")),
                                "product_id", "left")
    return labelled.groupBy("category").agg(
        F.sum("lines").cast("long").alias("item_lines"),
        F.sum("rev").cast(AMOUNT_TYPE).alias("revenue"))


def gold_repeat_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Per purchase year, customers who bought and those who bought more than once."""
    orders = counted_orders(spark, folder).where(F.col("customer_id").isNotNull())
    per_customer = (orders.groupBy(F.year("purchase_day").alias("year"), "customer_id")
                    .agg(F.count(F.lit(1)).alias("n")))
    return per_customer.groupBy("year").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("n") >= 2).alias("repeat_customers")).withColumn(
        "repeat_rate", F.col("repeat_customers") / F.col("customers"))


def gold_delivery_times(spark: SparkSession, folder: str) -> DataFrame:
    """Per purchase month: delivered orders and mean, median and 90th percentile days."""
    delivered = (counted_orders(spark, folder).where(F.col("delivery_day").isNotNull())
                 .select(month_start("purchase_day").alias("month"),
                         F.datediff("delivery_day", "purchase_day").alias("days")))
    stats = delivered.groupBy("month").agg(F.count(F.lit(1)).alias("delivered_orders"),
                                           F.avg("days").alias("mean_days"))
    pct = nearest_rank_percentiles(delivered, "month", "days",
                                   {"p50_days": 50, "p90_days": 90})
    return stats.join(pct, "month").select("month", "delivered_orders", "mean_days",
                                           F.col("p50_days").cast("int"),
                                           F.col("p90_days").cast("int"))


def delivery_sla_breaches(spark: SparkSession, folder: str, max_days: int = 15) -> DataFrame:
    """Orders delivered later than ``max_days`` after purchase, per month and customer city.

    Counts orders of a known customer with an item line of a known product.
    They are summed per customer before the city is attached, so a busy
    customer is one row per month in that join.
    """
    items = keep_matched(lines(spark, folder, "order_items_raw").select("order_id", "product_id"),
                         key_set(read_table(spark, folder, "products_raw"), "product_id"),
                         "product_id", hot_split=True)
    delivered = keep_matched(counted_orders(spark, folder).where("delivery_day is not null"),
                             key_set(items, "order_id"), "order_id")
    days = F.datediff("delivery_day", "purchase_day")
    per_customer = (delivered.groupBy(month_start("purchase_day").alias("month"), "customer_id")
                    .agg(F.count_if(days > max_days).alias("late"), F.count(F.lit(1)).alias("n"),
                         F.max(days).alias("longest")))
    customers = first_per_key(lines(spark, folder, "customers_raw").where("customer_id is not null"),
                              ["customer_id"], LOAD_ORDER, ["customer_id", "customer_city"])
    return (per_customer.join(customers, "customer_id")
            .groupBy("month", normalize_text("customer_city").alias("customer_city"))
            .agg(F.sum("late").alias("late_orders"), F.sum("n").alias("delivered_orders"),
                 F.max("longest").cast("int").alias("longest_days"))
            .where("late_orders > 0"))


def payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose payments differ from their item prices plus freight by more than a cent.

    Amounts are first repaired as in the cleaning pass.  Orders of unknown
    customers, items of unknown products and repeated (order, product) lines
    don't count; an order without payments has paid 0.
    """
    def total(*columns: str):
        zero = F.lit(0).cast(AMOUNT_TYPE)
        return sum(F.sum(F.coalesce(amount(c), zero)) for c in columns).cast(AMOUNT_TYPE)

    items = keep_matched(cleaned(spark, folder, "order_items_raw"),
                         key_set(read_table(spark, folder, "products_raw"), "product_id"),
                         "product_id", hot_split=True, stored=True)
    due = (first_per_key(items, ["order_id", "product_id"], LOAD_ORDER,
                         ["price", "freight_value"])
           .groupBy("order_id").agg(total("price", "freight_value").alias("item_total")))

    paid = (cleaned(spark, folder, "payments_raw").groupBy("order_id")
            .agg(total("payment_value").alias("payment_total")))
    orders = first_per_key(lines(spark, folder, "orders_raw").where("order_id is not null"),
                           ["order_id"], LOAD_ORDER, ["customer_id"])
    orders = keep_matched(orders, key_set(read_table(spark, folder, "customers_raw"),
                                          "customer_id"), "customer_id", hot_split=True)
    return (orders.select("order_id").join(due, "order_id").join(paid, "order_id", "left")
            .withColumn("payment_total",
                        F.coalesce("payment_total", F.lit(0)).cast(AMOUNT_TYPE))
            .select("order_id", "item_total", "payment_total",
                    (F.col("payment_total") - F.col("item_total")).cast(AMOUNT_TYPE)
                    .alias("difference"))
            .where("abs(difference) > 0.01"))


def gold_payment_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Payment lines, orders, value and value share per payment type."""
    pays = lines(spark, folder, "payments_raw")
    value = F.when(is_positive_amount("payment_value"), amount("payment_value"))
    mix = (pays.groupBy(F.lower(F.trim("payment_type")).alias("payment_type"))
           .agg(F.count(F.lit(1)).alias("payment_lines"),
                F.count_distinct("order_id").alias("orders"),
                F.coalesce(F.sum(value), F.lit(0).cast(AMOUNT_TYPE)).cast(AMOUNT_TYPE)
                .alias("total_value")))
    return share_of_total(mix, "total_value", "value_share")


# DuckDB statements of the same results, used to test the jobs above.
_VALID = ("(CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND "
          "try_strptime({c}, '%Y-%m-%d')::DATE BETWEEN DATE '2000-01-01' AND DATE '2025-01-01' "
          "THEN try_strptime({c}, '%Y-%m-%d')::DATE END)")
_NUM = "regexp_full_match(trim({c}), '[+-]?[0-9]+(\\.[0-9]+)?')"
_POS = f"coalesce({_NUM} AND TRY_CAST(trim({{c}}) AS DECIMAL(38,10)) > 0, false)"
_COUNTED = (
    "co AS (SELECT order_id, customer_id, pd, CASE WHEN dd >= pd THEN dd END AS dd FROM "
    f"(SELECT *, {_VALID.format(c='purchased_at')} AS pd, {_VALID.format(c='delivered_at')} AS dd,"
    " row_number() OVER (PARTITION BY order_id ORDER BY loaded_at, source_file, source_line) rn "
    "FROM (SELECT DISTINCT * FROM orders_raw) WHERE order_id IS NOT NULL) "
    "WHERE rn = 1 AND pd IS NOT NULL)")

GOLD_MONTHLY_SALES_SQL = (
    f"WITH {_COUNTED}, li AS (SELECT order_id, TRY_CAST(trim(price) AS DECIMAL(28,6)) AS p, "
    f"CASE WHEN {_NUM.format(c='freight_value')} AND "
    "TRY_CAST(trim(freight_value) AS DECIMAL(38,10)) >= 0 "
    "THEN TRY_CAST(trim(freight_value) AS DECIMAL(28,6)) END AS f "
    f"FROM (SELECT DISTINCT * FROM order_items_raw) WHERE {_POS.format(c='price')}), "
    "po AS (SELECT order_id, count(*) AS n, sum(p) AS r, sum(f) AS f FROM li GROUP BY order_id) "
    "SELECT date_trunc('month', pd)::DATE AS month, count(*)::BIGINT, "
    "coalesce(sum(n), 0)::BIGINT, coalesce(sum(r), 0)::DECIMAL(28,6), "
    "coalesce(sum(f), 0)::DECIMAL(28,6), "
    "CASE WHEN count(n) > 0 THEN sum(r)::DOUBLE / count(n) END "
    "FROM co LEFT JOIN po USING (order_id) GROUP BY month")

_CAT = ("array_to_string(list_transform(regexp_extract_all(lower(translate(trim(regexp_replace("
        "regexp_replace(category, '[^A-Za-zÁÉÍÓÚÂÊÔÃÕÀÜÇáéíóúâêôãõàüç'' 0-9]', '', 'g'), ' +', "
        "' ', 'g')), 'ÁÉÍÓÚÂÊÔÃÕÀÜÇáéíóúâêôãõàüç', 'AEIOUAEOAOAUCaeiouaeoaoauc')), "
        "'[a-z0-9]+|[^a-z0-9]+'), lambda w: upper(w[1]) || w[2:]), '')")

GOLD_CATEGORY_REVENUE_SQL = (
    f"WITH pr AS (SELECT product_id, {_CAT} AS c FROM (SELECT *, row_number() OVER "
    "(PARTITION BY product_id ORDER BY loaded_at, source_file, source_line) rn FROM "
    "(SELECT DISTINCT * FROM products_raw) WHERE product_id IS NOT NULL) WHERE rn = 1), "
    "pc AS (SELECT product_id, CASE WHEN c IN ('Eletranicos', 'Eletronic') THEN 'Eletronicos' "
    "ELSE c END AS category FROM pr) "
    "SELECT category, count(*)::BIGINT, sum(TRY_CAST(trim(price) AS DECIMAL(28,6)))::DECIMAL(28,6)"
    f" FROM (SELECT DISTINCT * FROM order_items_raw) i LEFT JOIN pc USING (product_id) "
    f"WHERE {_POS.format(c='price')} GROUP BY category")

GOLD_REPEAT_CUSTOMERS_SQL = (
    f"WITH {_COUNTED}, pc AS (SELECT year(pd) AS y, customer_id, count(*) AS n FROM co "
    "WHERE customer_id IS NOT NULL GROUP BY ALL) "
    "SELECT y::INT, count(*)::BIGINT, count_if(n >= 2)::BIGINT, count_if(n >= 2) / count(*) "
    "FROM pc GROUP BY y")

GOLD_DELIVERY_TIMES_SQL = (
    f"WITH {_COUNTED}, d AS (SELECT date_trunc('month', pd)::DATE AS m, "
    "datediff('day', pd, dd) AS days FROM co WHERE dd IS NOT NULL), "
    "r AS (SELECT m, days, row_number() OVER (PARTITION BY m ORDER BY days) AS k, "
    "count(*) OVER (PARTITION BY m) AS n FROM d) "
    "SELECT m, count(*)::BIGINT, avg(days), "
    "min(CASE WHEN k >= ceil(0.5 * n) THEN days END)::INT, "
    "min(CASE WHEN k >= ceil(0.9 * n) THEN days END)::INT FROM r GROUP BY m")

GOLD_PAYMENT_MIX_SQL = (
    "WITH m AS (SELECT lower(trim(payment_type)) AS t, count(*)::BIGINT AS n, "
    "count(DISTINCT order_id)::BIGINT AS o, coalesce(sum(CASE WHEN "
    f"{_POS.format(c='payment_value')} THEN TRY_CAST(trim(payment_value) AS DECIMAL(28,6)) END)"
    ", 0)::DECIMAL(28,6) AS v FROM (SELECT DISTINCT * FROM payments_raw) GROUP BY t) "
    "SELECT t, n, o, v, v::DOUBLE / (SELECT sum(v) FROM m)::DOUBLE FROM m")

PAYMENT_RECONCILIATION_SQL = (
    f"WITH i AS (SELECT *, CASE WHEN {_POS.format(c='price')} THEN "
    "TRY_CAST(trim(price) AS DECIMAL(28,6)) END AS p, "
    f"CASE WHEN {_NUM.format(c='freight_value')} THEN "
    "TRY_CAST(trim(freight_value) AS DECIMAL(28,6)) END AS f "
    "FROM (SELECT DISTINCT * FROM order_items_raw)), "
    "it AS (SELECT avg(p) + 2 * stddev_samp(p::DOUBLE) AS t FROM i), "
    "c AS (SELECT * REPLACE (CASE WHEN p > t THEN round(t, 2)::DECIMAL(28,6) ELSE p END AS p), "
    "row_number() OVER (PARTITION BY order_id, product_id ORDER BY loaded_at, source_file, "
    "source_line) AS n FROM i, it WHERE product_id IN (SELECT product_id FROM products_raw "
    "WHERE product_id IS NOT NULL)), "
    "due AS (SELECT order_id, sum(coalesce(p, 0) + coalesce(CASE WHEN f > 2 * p THEN 2 * p "
    "ELSE f END, 0)) AS d FROM c WHERE n = 1 GROUP BY order_id), "
    f"y AS (SELECT order_id, CASE WHEN {_POS.format(c='payment_value')} THEN "
    "TRY_CAST(trim(payment_value) AS DECIMAL(28,6)) END AS v "
    "FROM (SELECT DISTINCT * FROM payments_raw)), "
    "yt AS (SELECT round(avg(v) + 2 * stddev_samp(v::DOUBLE), 2)::DECIMAL(28,6) AS r FROM y), "
    "paid AS (SELECT order_id, sum(CASE WHEN v > r THEN r ELSE v END) AS s FROM y, yt "
    "GROUP BY order_id), "
    "o AS (SELECT order_id, customer_id, row_number() OVER (PARTITION BY order_id ORDER BY "
    "loaded_at, source_file, source_line) AS n FROM (SELECT DISTINCT * FROM orders_raw)) "
    "SELECT order_id, d::DECIMAL(28,6), coalesce(s, 0)::DECIMAL(28,6), "
    "(coalesce(s, 0) - d)::DECIMAL(28,6) FROM o JOIN due USING (order_id) LEFT JOIN paid "
    "USING (order_id) WHERE n = 1 AND customer_id IN (SELECT customer_id FROM customers_raw "
    "WHERE customer_id IS NOT NULL) AND abs(coalesce(s, 0) - d) > 0.01")

# Late orders per purchase month, whatever the city.
LATE_ORDERS_BY_MONTH_SQL = (
    "WITH o AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY "
    "loaded_at, source_file, source_line) rn FROM (SELECT DISTINCT * FROM orders_raw) "
    "WHERE order_id IS NOT NULL) WHERE rn = 1), "
    f"d AS (SELECT *, {_VALID.format(c='purchased_at')} AS p, {_VALID.format(c='delivered_at')} "
    "AS r FROM o) "
    "SELECT date_trunc('month', p)::DATE, count(*)::BIGINT FROM d WHERE r - p > 15 AND customer_id "
    "IN (SELECT customer_id FROM customers_raw WHERE customer_id IS NOT NULL) AND order_id IN "
    "(SELECT order_id FROM order_items_raw WHERE product_id IN (SELECT product_id FROM "
    "products_raw WHERE product_id IS NOT NULL) AND order_id IS NOT NULL) GROUP BY 1")
