"""Row identity and order: first row per key and dense ids in a given order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                  columns: Sequence[str], count_as: str | None = None) -> DataFrame:
    """For each key, the values of the row that sorts first by ``order_by``.

    Written as ``min`` over a struct that leads with the ordering columns, an
    aggregate with a map-side combine: a key that holds a third of all rows
    is folded down inside each task before the shuffle, where a window would
    pull every row of that key into one task.  NULL keys form one group.
    ``count_as`` adds the number of rows of the key.
    """
    payload = [c for c in columns if c not in keys and c not in order_by]
    first = F.min(F.struct(*[F.col(c) for c in list(order_by) + payload])).alias("_first")
    aggs = [first] + ([F.count(F.lit(1)).alias(count_as)] if count_as else [])
    out = df.groupBy(*keys).agg(*aggs)
    picked = [F.col(f"_first.{c}").alias(c) for c in list(order_by) + payload
              if c in columns]
    extra = [count_as] if count_as else []
    return out.select(*keys, *picked, *extra)


PLACE = "_place"         # partition and position of a row in a sorted table


def add_dense_id(df: DataFrame, name: str, order_by: Sequence[str | Column],
                 start: int | Column = 1) -> DataFrame:
    """Number rows ``start``, ``start``+1, ... in ``order_by`` order, with no gaps.

    A global ``row_number`` would move the whole table into one task.  This
    sorts with range partitioning instead, tags each row with its partition
    and position, and writes that to the checkpoint folder, so the numbering
    is fixed and the lineage cut.  ``order_by`` must be unique.
    """
    placed = df.orderBy(*order_by).withColumn(PLACE, F.monotonically_increasing_id())
    return number_places(materialize(placed, "dense-ids"), name, start)


def number_places(tagged: DataFrame, name: str, start: int | Column = 1) -> DataFrame:
    """Turn the ``_place`` of stored rows into a dense id.

    Counting the rows of each partition gives a table with one row per partition; its running
    sum is the offset of each partition, and that small table is broadcast back.
    """
    part = F.shiftright(F.col(PLACE), _LOCAL_BITS)
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0))
                            .alias("_offset"))
    local = F.col(PLACE).bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (tagged.join(F.broadcast(offsets), part == F.col("_part"))
            .withColumn(name, (start_col + F.col("_offset") + local).cast("long"))
            .drop(PLACE, "_part", "_offset"))
