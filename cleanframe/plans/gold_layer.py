"""The gold layer: facts, dimensions and dashboard metrics from the clean tables.

Facts keep one row per clean item line or payment with the order's customer
and dates attached; metrics aggregate the facts.  Orders flagged as not
valid for analysis are left out of the facts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.metrics import month_start, nearest_rank_percentiles, share_of_total
from .commerce import run_pipeline
from .store import RunStore


def gold_tables(clean: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Facts, dimensions and metrics computed from published clean tables."""
    orders = (clean["orders"].where("is_valid_for_analysis")
              .select("order_id", "customer_id", "purchased_at", "delivered_at"))
    items = clean["order_items"].join(orders, "order_id")
    payments = clean["payments"].join(orders, "order_id")
    fact_items = items.select("order_id", "product_id", "customer_id", "purchased_at",
                              "delivered_at", "price", "freight_value")
    fact_payments = payments.select("payment_id", "order_id", "customer_id", "purchased_at",
                                    "payment_type", "payment_value")

    per_order = items.groupBy("order_id").agg(F.count(F.lit(1)).alias("lines"),
                                              F.sum("price").alias("revenue"),
                                              F.sum("freight_value").alias("freight"))
    monthly = (orders.where(F.col("purchased_at").isNotNull())
               .join(per_order, "order_id", "left")
               .groupBy(month_start("purchased_at").alias("month"))
               .agg(F.count(F.lit(1)).alias("orders"),
                    F.coalesce(F.sum("lines"), F.lit(0)).alias("item_lines"),
                    F.sum("revenue").alias("revenue"), F.sum("freight").alias("freight"),
                    (F.sum("revenue").cast("double") / F.count("lines")).alias("average_ticket")))

    per_product = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines"),
                                                  F.sum("price").alias("revenue"))
    category = (per_product.join(clean["products"].select("product_id", "category"),
                                 "product_id", "left")
                .groupBy("category").agg(F.sum("lines").alias("item_lines"),
                                         F.sum("revenue").alias("revenue")))

    per_customer = (orders.where(F.col("purchased_at").isNotNull())
                    .groupBy(F.year("purchased_at").alias("year"), "customer_id")
                    .agg(F.count(F.lit(1)).alias("n")))
    repeat = per_customer.groupBy("year").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("n") >= 2).alias("repeat_customers")).withColumn(
        "repeat_rate", F.col("repeat_customers") / F.col("customers"))

    delivered = (orders.where(F.col("delivered_at").isNotNull()
                              & F.col("purchased_at").isNotNull())
                 .select(month_start("purchased_at").alias("month"),
                         F.datediff("delivered_at", "purchased_at").alias("days")))
    delivery = (delivered.groupBy("month").agg(F.count(F.lit(1)).alias("delivered_orders"),
                                               F.avg("days").alias("mean_days"))
                .join(nearest_rank_percentiles(delivered, "month", "days",
                                               {"p50_days": 50, "p90_days": 90}), "month"))

    mix = share_of_total(
        payments.groupBy("payment_type").agg(F.count(F.lit(1)).alias("payment_lines"),
                                             F.count_distinct("order_id").alias("orders"),
                                             F.coalesce(F.sum("payment_value"), F.lit(0))
                                             .alias("total_value")),
        "total_value", "value_share")
    return {"dim_customers": clean["customers"], "dim_products": clean["products"],
            "fact_order_items": fact_items, "fact_payments": fact_payments,
            "monthly_sales": monthly, "category_revenue": category,
            "repeat_customers": repeat, "delivery_times": delivery, "payment_mix": mix}


def build_gold_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the landed tables, build the gold layer and write it; rows per gold table."""
    store = RunStore(spark, label="gold")
    clean = run_pipeline(spark, folder, store)
    written = {name: store.write(df, f"gold/{name}") for name, df in gold_tables(clean).items()}
    return reduce(DataFrame.unionByName, [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"),
                                                             "row_count")
        for name, df in written.items()])
