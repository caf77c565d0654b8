"""The landed commerce tables: their columns, load order and readers.

Each landed table holds business columns, all text exactly as landed, and
three landing columns: the file a line came from, its line number in that
file and the time the file landed.  A file line can land twice; its copies
are identical, so (source_file, source_line) identifies a landed line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.lines import add_dense_id
from ..session import materialize

# Business columns of the five landed tables, in landing order.
RAW_TABLES: dict[str, list[str]] = {
    "customers_raw": ["customer_id", "customer_name", "customer_city"],
    "products_raw": ["product_id", "product_name", "category"],
    "orders_raw": ["order_id", "customer_id", "purchased_at", "delivered_at"],
    "order_items_raw": ["order_id", "product_id", "price", "freight_value"],
    "payments_raw": ["order_id", "payment_type", "payment_value"],
}

# Entity name of each landed table, used to name staging and clean tables.
ENTITIES = {
    "customers_raw": "customers",
    "products_raw": "products",
    "orders_raw": "orders",
    "order_items_raw": "order_items",
    "payments_raw": "payments",
}

LINE_ID = ["source_file", "source_line"]
# Dense id of a line in load order, given when a landed table enters the raw layer.
ROW_ID = "_row_id"
LANDING_COLUMNS = ["source_file", "source_line", "loaded_at"]
LOAD_ORDER = ["loaded_at", "source_file", "source_line"]

AUDIT_TABLES = ["issue_reference", "issue_log", "orphan_records"]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored table of a landing folder, as Parquet."""
    return spark.read.parquet(table_path(folder, name))


def distinct_lines(df: DataFrame) -> DataFrame:
    """One row per landed line: drop the copies of a line that landed twice.

    Rows that share (source_file, source_line) are identical copies, so a
    plain ``distinct`` over the selected columns, which must include those
    two, keeps exactly one row per line.  It runs as a hash aggregate with a
    map-side combine, with no sort; the line id is close to unique, so the
    shuffle is even.
    """
    missing = [c for c in LINE_ID if c not in df.columns]
    if missing:
        raise ValueError(f"distinct_lines needs the line id columns, missing {missing}")
    return df.distinct()


# Up to so many blocks that hold a line twice, their hashes (8 bytes each) are sent to all tasks.
MOST_COPIED = 1_000_000
BLOCK = 8       # neighbouring lines of a file that are looked at together


def drop_copies(df: DataFrame) -> DataFrame:
    """The rows of ``distinct_lines``, for wide rows of which few have copies: only these are moved.

    Blocks of neighbouring lines are counted, which needs one row per block where a file's lines lie
    together.  A block with more rows than different line numbers may hold a line twice, and its rows
    are compared.  All other rows stay where they are.
    """
    block = F.xxhash64("source_file", F.floor(F.col("source_line") / BLOCK))
    numbers = F.expr(f"bit_count(bit_or(shiftleft(1, cast(pmod(source_line, {BLOCK}) AS int))))")
    copied = materialize(df.groupBy(block.alias("_block"))
                         .agg((F.count(F.lit(1)) > F.coalesce(numbers, F.lit(0))).alias("_copied"))
                         .where("_copied").select("_block"), "copied-lines")
    if copied.count() > MOST_COPIED:
        return distinct_lines(df)
    copied = F.broadcast(copied)
    among = block == copied["_block"]
    return df.join(copied, among, "left_anti").unionByName(df.join(copied, among, "left_semi").distinct())


# Up to so many landed files, their places in load order are sent to all tasks.
MOST_FILES = 200_000


def number_lines(lines: DataFrame, name: str, start: int = 1) -> DataFrame:
    """Number distinct landed lines ``start``, ``start``+1, ... in load order, with no gaps.

    Where a file's line numbers have no gap, the lines before the file and the line number give
    the id, and its lines stay where they are.  Only lines of other files are sorted.
    """
    span = F.max("source_line") - F.min("source_line") + 1
    files = materialize(lines.groupBy(F.col("loaded_at").alias("_at"), F.col("source_file").alias("_file"))
                        .agg(F.min("source_line").alias("_first"), F.count(F.lit(1)).alias("_n"),
                             F.coalesce(F.count(F.lit(1)) == span, F.lit(False)).alias("_whole")), "landed-files")
    others = [c for c in lines.columns if c not in LOAD_ORDER]
    if files.count() > MOST_FILES:
        return add_dense_id(lines, name, LOAD_ORDER + others, start)
    before = Window.orderBy("_at", "_file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.withColumns({
        "_before": F.coalesce(F.sum("_n").over(before), F.lit(0)),
        "_sorted_before": F.coalesce(F.sum(F.when(~F.col("_whole"), F.col("_n"))).over(before), F.lit(0))})
    placed = lines.join(F.broadcast(files), F.col("loaded_at").eqNullSafe(F.col("_at"))
                        & F.col("source_file").eqNullSafe(F.col("_file")))
    numbered = placed.where("_whole").withColumn(
        name, F.col("_before") + F.col("source_line") - F.col("_first") + F.lit(start))
    if not files.where("not _whole").isEmpty():
        rest = add_dense_id(placed.where("not _whole"), "_nth", LOAD_ORDER + others, 0)
        numbered = numbered.unionByName(rest.withColumn(
            name, F.col("_before") + F.col("_nth") - F.col("_sorted_before") + F.lit(start)).drop("_nth"))
    return numbered.select(*lines.columns, name)


def landed_lines(spark: SparkSession, folder: str, name: str,
                 columns: list[str] | None = None,
                 landing: list[str] | None = None) -> DataFrame:
    """The distinct landed lines of a table, pruned to the columns asked for.

    Selecting first lets the Parquet scan read only those columns.
    """
    business = RAW_TABLES[name] if columns is None else columns
    landing = LANDING_COLUMNS if landing is None else landing
    keep = list(dict.fromkeys(business + LINE_ID + landing))
    table = read_table(spark, folder, name)
    if ROW_ID in table.columns:
        # A raw-layer table already holds each landed line once.
        return table.select(*keep)
    rows = table.select(*keep)
    return drop_copies(rows) if set(keep) == set(table.columns) else distinct_lines(rows)
