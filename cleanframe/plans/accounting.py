"""What became of every landed row, and which money texts no cast can read."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.values import AMOUNT_TYPE, amount, is_amount, is_positive_amount
from ..operators.integrity import keep_matched, key_set, mark_matched
from ..session import materialize
from ..sources.landing import LOAD_ORDER, RAW_TABLES, landed_lines, read_table

MONEY = {"order_items_raw": "price", "payments_raw": "payment_value"}
KEYS = {"customers_raw": ["customer_id"], "products_raw": ["product_id"], "orders_raw": ["order_id"],
        "order_items_raw": ["order_id", "product_id"], "payments_raw": []}


def _lines(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Each landed line once, with its money as ``value`` and how many copies of it landed besides."""
    columns = list(dict.fromkeys([*KEYS[name], *(c for c in RAW_TABLES[name] if c.endswith("_id")),
                                  *([MONEY[name]] if name in MONEY else []), *LOAD_ORDER]))
    lines = (read_table(spark, folder, name).groupBy(*columns)
             .agg((F.count(F.lit(1)) - 1).alias("copies")))
    money = MONEY.get(name)
    value = F.when(is_positive_amount(money), amount(money)) if money else F.lit(None).cast(AMOUNT_TYPE)
    return materialize(lines.withColumn("value", value), f"lines-{name}")


def _total(rows: DataFrame, name: str, outcome: Column, count: str = "1", value: str = "value") -> DataFrame:
    """Rows and money per outcome; ``count`` and ``value`` say what one input row stands for."""
    money = F.coalesce(F.sum(F.expr(value)), F.lit(0)) if name in MONEY else F.lit(None)
    return (rows.groupBy(outcome.alias("outcome"))
            .agg(F.sum(F.expr(count)).cast("long").alias("row_count"), money.cast(AMOUNT_TYPE).alias("amount"))
            .where("row_count > 0").select(F.lit(name).alias("table_name"), "*"))


def _first_lines(lines: DataFrame, name: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The first line of each key, the totals of the later ones, and the lines without a whole key."""
    keys = KEYS[name]
    payload = [c for c in lines.columns if c not in (*keys, *LOAD_ORDER, "copies")]
    whole = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    found = materialize(
        lines.where(whole).groupBy(*keys)
        .agg(F.min(F.struct(*LOAD_ORDER, *payload)).alias("first"), F.count(F.lit(1)).alias("n"),
             F.sum("value").alias("total"))
        .select(*keys, F.struct(*[F.col(f"first.{c}") for c in payload]).alias("first"), "n", "total"),
        f"first-lines-{name}")
    repeated = _total(found, name, F.lit("repeated_key"), "n - 1",
                      "coalesce(total, 0) - coalesce(first.value, 0)")
    firsts = found.select(*keys, *[F.col(f"first.{c}").alias(c) for c in payload])
    return firsts, repeated, lines.where(~whole).select(*keys, *payload)


def cleaning_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and money per raw table and outcome; the rows of a table add up to all that landed.

    An outcome is the first thing that applies to a row: it is a copy of a line, lacks its own key,
    repeats a key, names an unknown parent, goes with an order that is removed, or is clean.
    """
    lines = {name: _lines(spark, folder, name) for name in RAW_TABLES}
    totals = [_total(df, name, F.lit("copy"), "copies", "value * copies")
              for name, df in lines.items()]
    firsts = {}
    for name, keys in KEYS.items():
        if keys:
            firsts[name], repeated, keyless = _first_lines(lines[name], name)
            totals.append(repeated)
            if len(keys) == 1:
                totals.append(_total(keyless, name, F.lit("null_key")))
            else:
                firsts[name] = firsts[name].unionByName(keyless)
    totals += [_total(firsts[name], name, F.lit("clean")) for name in ("customers_raw", "products_raw")]

    products = key_set(firsts["products_raw"], "product_id")
    sold = key_set(keep_matched(lines["order_items_raw"], products, "product_id", hot_split=True,
                                stored=True), "order_id")
    orders = mark_matched(firsts["orders_raw"], key_set(firsts["customers_raw"], "customer_id"),
                          "customer_id", hot_split=True, stored=True).withColumnRenamed("_found", "known")
    outcome = (F.when(F.col("known").isNull(), "unknown_parent")
               .when(F.col("_found").isNull(), "cascade").otherwise("clean"))
    orders = materialize(mark_matched(orders, sold, "order_id")
                         .select("order_id", "value", outcome.alias("outcome")), "order-outcomes")
    totals.append(_total(orders, "orders_raw", F.col("outcome")))

    items = mark_matched(firsts["order_items_raw"], products, "product_id", hot_split=True, stored=True)
    payments = lines["payments_raw"].withColumn("_found", F.lit(True))
    parents = orders.select("order_id", F.col("outcome").alias("parent"))
    for name, rows in (("order_items_raw", items), ("payments_raw", payments)):
        with_order = rows.where("order_id is not null").join(parents, "order_id", "left")
        keyless = rows.where("order_id is null").withColumn("parent", F.lit(None).cast("string"))
        outcome = (F.when(F.col("_found").isNull() | F.col("parent").isNull(), "unknown_parent")
                   .when(F.col("parent") != "clean", "cascade").otherwise("clean"))
        totals.append(_total(with_order.unionByName(keyless), name, outcome))
    return reduce(DataFrame.unionByName, totals).groupBy("table_name", "outcome").agg(
        F.sum("row_count").alias("row_count"), F.sum("amount").cast(AMOUNT_TYPE).alias("amount"))


def cleaning_loss_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many rows of each table stay clean, and what removed the others, with their money."""
    return cleaning_outcomes(spark, folder)


def check_amount_casts(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed money text that is no number, so that none turns into NULL unseen."""
    found = []
    for name, column in (("order_items_raw", "price"), ("order_items_raw", "freight_value"),
                         ("payments_raw", "payment_value")):
        lines = landed_lines(spark, folder, name, ["order_id", column], [])
        found.append(lines.where(~is_amount(column)).select(
            F.lit(name).alias("table_name"), "source_file", "source_line",
            F.lit(column).alias("column_name"), "order_id", F.col(column).alias("value")))
    return reduce(DataFrame.unionByName, found)


_NUMBER = "regexp_full_match(trim({0}, ' '), '[+-]?[0-9]+(\\.[0-9]+)?')"

# DuckDB statements of the same results, used to test the jobs above.
CHECK_AMOUNT_CASTS_SQL = " UNION ALL ".join(
    f"SELECT DISTINCT '{t}', source_file, source_line, '{c}', order_id, {c} FROM {t} "
    f"WHERE NOT {_NUMBER.format(c)}"
    for t, c in (("order_items_raw", "price"), ("order_items_raw", "freight_value"),
                 ("payments_raw", "payment_value")))


def _ranked(name: str) -> str:
    """Rows with their number among the copies of a line and among the lines of a key."""
    keys = ", ".join(KEYS[name]) or "source_file, source_line"
    money = (f"CASE WHEN {_NUMBER.format(MONEY[name])} AND trim({MONEY[name]}, ' ')::DECIMAL(28,6) > 0 "
             f"THEN trim({MONEY[name]}, ' ')::DECIMAL(28,6) ELSE 0 END" if name in MONEY
             else "NULL::DECIMAL(28,6)")
    whole = " AND ".join(f"{k} IS NOT NULL" for k in KEYS[name]) or "true"
    return f"""{name}_x AS (SELECT *, {money} AS money, {whole} AS whole, CASE WHEN copy = 1 THEN row_number() OVER (
        PARTITION BY copy, {keys} ORDER BY loaded_at, source_file, source_line) END AS nth
        FROM (SELECT *, row_number() OVER (PARTITION BY source_file, source_line) AS copy FROM {name}))"""


_OWN = ("WHEN copy > 1 THEN 'copy' WHEN NOT whole AND {0} THEN 'null_key' "
        "WHEN whole AND nth > 1 THEN 'repeated_key' ")
CLEANING_LOSS_REPORT_SQL = f"""
WITH {", ".join(_ranked(name) for name in RAW_TABLES)},
o AS (SELECT *, CASE {_OWN.format("true")}
    WHEN customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM customers_raw WHERE customer_id IS NOT NULL)
    THEN 'unknown_parent' WHEN order_id NOT IN (SELECT order_id FROM order_items_raw JOIN products_raw USING (product_id)
    WHERE order_id IS NOT NULL) THEN 'cascade' ELSE 'clean' END AS outcome FROM orders_raw_x),
firsts AS (SELECT order_id, outcome FROM o WHERE copy = 1 AND whole AND nth = 1),
rows AS (
    SELECT 'customers_raw' AS t, CASE {_OWN.format("true")} ELSE 'clean' END AS outcome, money FROM customers_raw_x
    UNION ALL SELECT 'products_raw', CASE {_OWN.format("true")} ELSE 'clean' END, money FROM products_raw_x
    UNION ALL SELECT 'orders_raw', outcome, money FROM o
    UNION ALL SELECT 'order_items_raw', CASE {_OWN.format("false")} WHEN product_id IS NULL OR product_id NOT IN
        (SELECT product_id FROM products_raw WHERE product_id IS NOT NULL) OR f.outcome IS NULL THEN 'unknown_parent'
        WHEN f.outcome <> 'clean' THEN 'cascade' ELSE 'clean' END, money
        FROM order_items_raw_x LEFT JOIN firsts f USING (order_id)
    UNION ALL SELECT 'payments_raw', CASE WHEN copy > 1 THEN 'copy' WHEN f.outcome IS NULL THEN 'unknown_parent'
        WHEN f.outcome <> 'clean' THEN 'cascade' ELSE 'clean' END, money
        FROM payments_raw_x LEFT JOIN firsts f USING (order_id))
SELECT t, outcome, count(*), sum(money)::DECIMAL(28,6) FROM rows GROUP BY t, outcome"""
