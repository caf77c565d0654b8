"""Referential-integrity jobs: orphans, childless orders and the cascade.

Keys compare as exact text.  Each job that deletes or flags also writes the
repaired tables and the audit rows of its step to a new run folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.values import key_text
from ..operators import audit as A
from ..operators import integrity as I
from ..session import materialize
from ..sources.landing import landed_lines, read_table
from .context import lines, persist

ITEMS, ORDERS, PAYMENTS = "order_items_staging", "orders_staging", "payments_staging"
PRODUCTS, CUSTOMERS = "products_staging", "customers_staging"


def _orphan_rows(changes: DataFrame, record_id: str, key: str) -> DataFrame:
    return changes.select("source_file", "source_line", key_text(record_id).alias("record_id"),
                          key_text(key).alias("missing_parent_id"))


def drop_items_unknown_product(spark: SparkSession, folder: str) -> DataFrame:
    """Item lines whose product is unknown: removed, logged (I011) and registered."""
    result = I.drop_orphans(lines(spark, folder, "order_items_raw"),
                            read_table(spark, folder, "products_raw"), "product_id",
                            "product_id", "order_id", ITEMS, PRODUCTS, hot_split=True)
    persist(spark, folder, "drop-unknown-products", ITEMS, result, with_registry=True)
    return _orphan_rows(result.changes, "order_id", "product_id")


def _orders_without_customer(spark: SparkSession, folder: str) -> tuple[DataFrame, I.Result]:
    orders = lines(spark, folder, "orders_raw")
    return orders, I.drop_orphans(orders, read_table(spark, folder, "customers_raw"),
                                  "customer_id", "customer_id", "order_id", ORDERS, CUSTOMERS,
                                  hot_split=True)


def drop_orders_unknown_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines whose customer is unknown: removed, logged and registered.

    The ids of orders left with no line are written as ``removed_order_ids``
    for the steps that flag the orders' items and payments.
    """
    orders, result = _orders_without_customer(spark, folder)
    store = persist(spark, folder, "drop-unknown-customers", ORDERS, result, with_registry=True)
    store.write(I.removed_keys(orders, result.data, "order_id"), "removed_order_ids")
    return _orphan_rows(result.changes, "order_id", "customer_id")


def drop_technical_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Item and payment lines whose order never landed: removed, logged and registered."""
    orders = read_table(spark, folder, "orders_raw")
    results = {t: I.drop_orphans(lines(spark, folder, raw), orders, "order_id", "order_id",
                                 "order_id", t, ORDERS)
               for t, raw in [(ITEMS, "order_items_raw"), (PAYMENTS, "payments_raw")]}
    persist(spark, folder, "drop-technical-orphans", ITEMS, results[ITEMS],
            with_registry=True, more={PAYMENTS: results[PAYMENTS]})
    return reduce(DataFrame.unionByName, [
        r.changes.select(F.lit(t).alias("child_table"), "source_file", "source_line",
                         key_text("order_id").alias("record_id"))
        for t, r in results.items()])


def _removed_orders(spark: SparkSession, folder: str) -> DataFrame:
    orders, result = _orders_without_customer(spark, folder)
    return materialize(I.removed_keys(orders, result.data, "order_id"), "removed-orders")


def flag_induced_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Item and payment lines of orders removed for an unknown customer, left OPEN."""
    removed = _removed_orders(spark, folder)
    results = {t: I.flag_orphans(lines(spark, folder, raw), removed, "order_id", "order_id",
                                 t, ORDERS, "order_id")
               for t, raw in [(ITEMS, "order_items_raw"), (PAYMENTS, "payments_raw")]}
    persist(spark, folder, "flag-induced-orphans", ITEMS, results[ITEMS], with_registry=True,
            more={PAYMENTS: results[PAYMENTS]})
    return reduce(DataFrame.unionByName, [
        r.changes.select(F.lit(t).alias("child_table"), "source_file", "source_line",
                         F.col("order_id").alias("record_id"), F.lit("OPEN").alias("status"))
        for t, r in results.items()])


def _surviving_items(spark: SparkSession, folder: str) -> DataFrame:
    """Item lines whose product exists, written once: several outputs read them."""
    items = lines(spark, folder, "order_items_raw")
    products = I.key_set(read_table(spark, folder, "products_raw"), "product_id")
    return materialize(I.keep_matched(items, products, "product_id", hot_split=True),
                       "surviving-items")


def flag_childless_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Order ids no item line names once unknown-product lines are removed (I017, OPEN)."""
    result = I.flag_childless(lines(spark, folder, "orders_raw"),
                              _surviving_items(spark, folder), "order_id", ORDERS,
                              all_children=read_table(spark, folder, "order_items_raw"))
    persist(spark, folder, "flag-childless-orders", ORDERS, result)
    return result.changes.select("order_id", "had_items")


def drop_childless_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines that keep at least one surviving item line; open I017 issues resolved."""
    orders = lines(spark, folder, "orders_raw")
    items = _surviving_items(spark, folder)
    flagged = I.flag_childless(orders, items, "order_id", ORDERS)
    flagged.issues = flagged.issues.withColumn("status", F.lit("RESOLVED"))
    flagged.data = I.drop_childless(orders, items, "order_id")
    persist(spark, folder, "drop-childless-orders", ORDERS, flagged,
            log_update=lambda log: A.resolve_issues(log, F.col("issue_id") == "I017",
                                                    "Order removed: it has no items."))
    return flagged.data.select("source_file", "source_line", "order_id")


def flag_stranded_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Payments of existing orders that have no surviving item line (I020, OPEN)."""
    result = I.flag_unreferenced(lines(spark, folder, "payments_raw"),
                                 [_surviving_items(spark, folder)], "order_id", PAYMENTS,
                                 within=read_table(spark, folder, "orders_raw"))
    persist(spark, folder, "flag-stranded-payments", PAYMENTS, result)
    return result.changes.select("source_file", "source_line",
                                 F.col("order_id").alias("record_id"))


def cascade_delete_children(spark: SparkSession, folder: str) -> DataFrame:
    """Item and payment lines whose order did not survive cleaning, deleted.

    An order survives when one of its lines names a known customer and a
    surviving item line names it.  Open I011 and I020 issues on order ids
    are resolved.
    """
    items = _surviving_items(spark, folder)
    orders = I.keep_matched(read_table(spark, folder, "orders_raw"),
                            I.key_set(read_table(spark, folder, "customers_raw"), "customer_id"),
                            "customer_id", hot_split=True)
    orders = materialize(I.key_set(I.drop_childless(orders, items, "order_id"), "order_id",
                                   "order_id"), "surviving-orders")
    results = I.cascade(orders, {ITEMS: items, PAYMENTS: lines(spark, folder, "payments_raw")},
                        "order_id")
    persist(spark, folder, "cascade-delete", ITEMS, results[ITEMS],
            more={PAYMENTS: results[PAYMENTS]},
            log_update=lambda log: A.close_issues(log, [ITEMS, PAYMENTS], "order_id",
                                                  ["I011", "I020"],
                                                  "Closed by the cascade delete."))
    return reduce(DataFrame.unionByName, [
        r.changes.select(F.lit(t).alias("child_table"), "source_file", "source_line",
                         "order_id") for t, r in results.items()])


def cascade_orphans_to_fixpoint(spark: SparkSession, folder: str) -> DataFrame:
    """Orders left after removing orphans and childless orders until nothing changes."""
    frames = {"customers": read_table(spark, folder, "customers_raw").select("customer_id"),
              "products": read_table(spark, folder, "products_raw").select("product_id"),
              "orders": landed_lines(spark, folder, "orders_raw", ["order_id", "customer_id"], []),
              "items": landed_lines(spark, folder, "order_items_raw", ["order_id", "product_id"], []),
              "payments": landed_lines(spark, folder, "payments_raw", ["order_id"], [])}
    links = [("orders", "customer_id", "customers", "customer_id"),
             ("items", "product_id", "products", "product_id"),
             ("items", "order_id", "orders", "order_id"),
             ("orders", "order_id", "items", "order_id"),
             ("payments", "order_id", "orders", "order_id")]
    left = I.prune_to_fixpoint(frames, links, hot_split_keys=["customer_id", "product_id"])

    def per_order(name: str, alias: str) -> DataFrame:
        return left[name].groupBy("order_id").agg(F.count(F.lit(1)).alias(alias))

    return (per_order("orders", "order_lines")
            .join(per_order("items", "item_lines"), "order_id", "left")
            .join(per_order("payments", "payment_lines"), "order_id", "left")
            .select("order_id", "order_lines",
                    F.coalesce("item_lines", F.lit(0)).alias("item_lines"),
                    F.coalesce("payment_lines", F.lit(0)).alias("payment_lines")))


# DuckDB statements of the same results, used to test the jobs above.
_D = "(SELECT DISTINCT * FROM {t})"
_SI = ("(SELECT * FROM (SELECT DISTINCT * FROM order_items_raw) i WHERE EXISTS "
       "(SELECT 1 FROM products_raw p WHERE p.product_id = i.product_id))")

DROP_ITEMS_UNKNOWN_PRODUCT_SQL = (
    "SELECT source_file, source_line, coalesce(order_id, '<NULL>'), "
    "coalesce(product_id, '<NULL>') FROM (SELECT DISTINCT * FROM order_items_raw) i "
    "WHERE NOT EXISTS (SELECT 1 FROM products_raw p WHERE p.product_id = i.product_id)")

DROP_ORDERS_UNKNOWN_CUSTOMER_SQL = (
    "SELECT source_file, source_line, coalesce(order_id, '<NULL>'), "
    "coalesce(customer_id, '<NULL>') FROM (SELECT DISTINCT * FROM orders_raw) o "
    "WHERE NOT EXISTS (SELECT 1 FROM customers_raw c WHERE c.customer_id = o.customer_id)")

DROP_TECHNICAL_ORPHANS_SQL = " UNION ALL ".join(
    f"SELECT '{name}', source_file, source_line, coalesce(order_id, '<NULL>') "
    f"FROM {_D.format(t=t)} x WHERE NOT EXISTS "
    "(SELECT 1 FROM orders_raw o WHERE o.order_id = x.order_id)"
    for name, t in [(ITEMS, "order_items_raw"), (PAYMENTS, "payments_raw")])

_REMOVED = ("(SELECT order_id FROM orders_raw WHERE order_id IS NOT NULL GROUP BY order_id "
            "HAVING count_if(coalesce(customer_id IN (SELECT customer_id FROM customers_raw "
            "WHERE customer_id IS NOT NULL), false)) = 0)")

FLAG_INDUCED_ORPHANS_SQL = " UNION ALL ".join(
    f"SELECT '{name}', source_file, source_line, order_id, 'OPEN' FROM {_D.format(t=t)} "
    f"WHERE order_id IN {_REMOVED}"
    for name, t in [(ITEMS, "order_items_raw"), (PAYMENTS, "payments_raw")])

FLAG_CHILDLESS_ORDERS_SQL = (
    "SELECT DISTINCT coalesce(o.order_id, '<NULL>'), coalesce(o.order_id IN "
    "(SELECT order_id FROM order_items_raw WHERE order_id IS NOT NULL), false) "
    f"FROM orders_raw o WHERE o.order_id IS NULL OR o.order_id NOT IN "
    f"(SELECT order_id FROM {_SI} WHERE order_id IS NOT NULL)")

DROP_CHILDLESS_ORDERS_SQL = (
    "SELECT source_file, source_line, order_id FROM (SELECT DISTINCT * FROM orders_raw) "
    f"WHERE order_id IN (SELECT order_id FROM {_SI})")

FLAG_STRANDED_PAYMENTS_SQL = (
    "SELECT source_file, source_line, order_id FROM (SELECT DISTINCT * FROM payments_raw) "
    "WHERE order_id IN (SELECT order_id FROM orders_raw) AND order_id NOT IN "
    f"(SELECT order_id FROM {_SI} WHERE order_id IS NOT NULL)")

_SURVIVING_ORDERS = (
    "(SELECT order_id FROM orders_raw WHERE customer_id IN (SELECT customer_id FROM "
    f"customers_raw) AND order_id IS NOT NULL INTERSECT SELECT order_id FROM {_SI})")

CASCADE_DELETE_CHILDREN_SQL = (
    f"SELECT '{ITEMS}', source_file, source_line, order_id FROM {_SI} WHERE order_id IS NULL "
    f"OR order_id NOT IN {_SURVIVING_ORDERS} UNION ALL "
    f"SELECT '{PAYMENTS}', source_file, source_line, order_id FROM (SELECT DISTINCT * FROM "
    f"payments_raw) WHERE order_id IS NULL OR order_id NOT IN {_SURVIVING_ORDERS}")

CASCADE_TO_FIXPOINT_SQL = (
    "WITH RECURSIVE o0 AS (SELECT * FROM (SELECT DISTINCT * FROM orders_raw) "
    "WHERE customer_id IN (SELECT customer_id FROM customers_raw)), "
    f"i0 AS (SELECT * FROM {_SI}), "
    "i1 AS (SELECT * FROM i0 WHERE order_id IN (SELECT order_id FROM o0)), "
    "o1 AS (SELECT * FROM o0 WHERE order_id IN (SELECT order_id FROM i1)), "
    "i2 AS (SELECT * FROM i1 WHERE order_id IN (SELECT order_id FROM o1)), "
    "o2 AS (SELECT * FROM o1 WHERE order_id IN (SELECT order_id FROM i2)), "
    "p AS (SELECT * FROM (SELECT DISTINCT * FROM payments_raw) "
    "WHERE order_id IN (SELECT order_id FROM o2)) "
    "SELECT o.order_id, o.n, coalesce(i.n, 0), coalesce(p.n, 0) FROM "
    "(SELECT order_id, count(*)::BIGINT n FROM o2 GROUP BY order_id) o "
    "LEFT JOIN (SELECT order_id, count(*)::BIGINT n FROM i2 GROUP BY order_id) i USING (order_id) "
    "LEFT JOIN (SELECT order_id, count(*)::BIGINT n FROM p GROUP BY order_id) p USING (order_id)")
