"""Connected components of a graph given as links between 64-bit ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
                 .first())


def components(links: DataFrame) -> DataFrame:
    """(id, root) for every linked id: the smallest id of its component.

    ``links`` has columns a and b.  Each round points the larger neighbours
    of every id at its smallest neighbour, then does the same with the
    smaller ones, until every id points at its root; long chains shorten fast.
    Rounds are written to the checkpoint folder, and every
    aggregate combines before it shuffles, so an id with very many links is no burden.
    """
    def ordered(df: DataFrame) -> DataFrame:
        return (df.where("a <> b")
                .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())

    links = materialize(ordered(links), "links")
    before = _digest(links)
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        large = ordered(both.join(least, "a").where("b > a")
                        .select(F.col("root").alias("a"), "b"))
        least = large.groupBy("b").agg(F.min("a").alias("root"))
        small = large.join(least, "b").select(
            F.explode(F.array(F.struct(F.col("root").alias("a"), F.col("b").alias("b")),
                              F.struct(F.col("root").alias("a"), F.col("a").alias("b"))))
            .alias("link")).select("link.a", "link.b")
        links = materialize(ordered(small), "links")
        after = _digest(links)
        if after == before:
            break
        before = after
    return links.select(F.col("b").alias("id"), F.col("a").alias("root")).unionByName(
        links.select(F.col("a").alias("id"), F.col("a").alias("root")).distinct())
