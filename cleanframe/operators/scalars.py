"""One-row statistics brought back as literals.

A threshold or total is a one-row aggregate.  Reading its single value and
planning it as a literal keeps the rows it is compared with in one
projection, with no join at all, and fixes the value for every output that
uses it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def scalar(stats: DataFrame) -> Column:
    """The value of a one-row, one-column aggregate, as a literal of its type."""
    field = stats.schema.fields[0]
    return F.lit(stats.first()[0]).cast(field.dataType)


def count_pair(first: DataFrame, second: DataFrame, first_name: str,
               second_name: str) -> DataFrame:
    """One row with the row counts of two frames, from one aggregate."""
    tagged = (first.select(F.lit(1).alias(first_name), F.lit(0).alias(second_name))
              .unionByName(second.select(F.lit(0).alias(first_name),
                                         F.lit(1).alias(second_name))))
    return tagged.agg(F.coalesce(F.sum(first_name), F.lit(0)).cast("long").alias(first_name),
                      F.coalesce(F.sum(second_name), F.lit(0)).cast("long").alias(second_name))
