"""Nearest neighbours of many query vectors, with distances abandoned early.

Vectors are split into lists around centres, and a query looks into the lists
whose centres are nearest.  All vectors are rotated at random, so any few of their
columns carry a fair share of a distance.  A list is scanned in column blocks:
after each, a hypothesis test on the partial distance drops the candidates that are
almost surely farther than the neighbours already known.  Survivors are
measured exactly on the original vectors.  Every query starts with its nearest
vectors of a sample, whichever lists they are in, so it never ends with too few.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

NEIGHBOURS = 10
SAMPLE = 10_000        # vectors the centres are fitted on
LIST_SIZE = 512        # vectors per list, about
MOST_LISTS = 1024
RECALL = 0.97          # share of the sample's neighbours that the probed lists must hold
COLUMNS = 16           # columns per block
CERTAINTY = 2.1        # standard widths a partial distance must exceed to be dropped
QUERY_BLOCK = 1024     # queries held while a list is streamed past them


@dataclass
class Index:
    centres: np.ndarray
    rotation: np.ndarray
    probes: int
    sample: np.ndarray

    def lists(self, vectors: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` nearest lists of each vector, in no order."""
        far = (self.centres ** 2).sum(1) - 2 * vectors @ self.centres.T
        if n >= len(self.centres):
            return np.tile(np.arange(len(self.centres)), (len(vectors), 1))
        return np.argpartition(far, n - 1, axis=1)[:, :n]


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a ** 2).sum(1)[:, None] + (b ** 2).sum(1) - 2 * a @ b.T, 0)


def fit(sample: np.ndarray, n_lists: int, seed: int = 1) -> Index:
    """Centres by k-means, and the number of lists to probe for the recall wanted.

    Neighbours within the sample lie farther apart than in the whole table, so the
    number of lists they need errs on the safe side.
    """
    rng = np.random.default_rng(seed)
    n_lists = max(1, min(n_lists, len(sample)))
    centres = sample[rng.permutation(len(sample))[:n_lists]].copy()
    for _ in range(10):
        nearest = _squares(sample, centres).argmin(1)
        for i in np.unique(nearest):
            centres[i] = sample[nearest == i].mean(0)
    rotation = np.linalg.qr(rng.normal(size=(sample.shape[1], sample.shape[1])))[0]
    asked = sample[:500]
    away = _squares(asked, sample)
    away[np.arange(len(asked)), np.arange(len(asked))] = np.inf
    found = np.argsort(away, axis=1)[:, :min(NEIGHBOURS, len(sample) - 1)]
    order = np.argsort(np.argsort(_squares(asked, centres), axis=1), axis=1)
    home = _squares(sample, centres).argmin(1)
    ranks = np.take_along_axis(order, home[found], axis=1).ravel()
    probes = int(np.quantile(ranks, RECALL)) + 1 if len(ranks) else 1
    return Index(centres, rotation.astype(np.float32), probes, sample)


def usable(vector: str | Column) -> Column:
    """Whether a vector can be compared: not NULL, empty or zero, and finite throughout."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~odd & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 1)


class _Query:
    """One query's nearest candidates so far."""

    def __init__(self, query_id: int, vector: np.ndarray, bound: float, rotation: np.ndarray):
        self.query_id, self.bound = query_id, bound
        self.vector = vector.astype(np.float64)
        self.rotated = vector @ rotation
        self.distances, self.ids = np.zeros(0), np.zeros(0, np.int64)

    def scan(self, ids: np.ndarray, vectors: np.ndarray, rotated: np.ndarray) -> None:
        size = rotated.shape[1]
        alive, partial = np.arange(len(ids)), np.zeros(len(ids))
        for begin in range(0, size, COLUMNS):
            seen = min(begin + COLUMNS, size)
            gap = rotated[alive, begin:seen] - self.rotated[begin:seen]
            partial = partial + np.einsum("ij,ij->i", gap, gap)
            slack = 1 + CERTAINTY / np.sqrt(seen) if seen < size else 1 + 1e-3
            keep = partial <= self.bound ** 2 * seen / size * slack ** 2
            alive, partial = alive[keep], partial[keep]
            if not len(alive):
                return
        exact = np.sqrt(((vectors[alive].astype(np.float64) - self.vector) ** 2).sum(1))
        distances = np.concatenate([self.distances, exact])
        found = np.concatenate([self.ids, ids[alive]])
        best = np.lexsort((found, distances))[:NEIGHBOURS + 1]
        self.distances, self.ids = distances[best], found[best]
        if len(best) > NEIGHBOURS:
            self.bound = min(self.bound, self.distances[-1])


def nearest(vectors: DataFrame, queries: DataFrame, key: str = "vec_id",
            vector: str = "embedding") -> DataFrame:
    """The nearest vectors of every query: query_id, rank, vec_id, score (Euclidean distance).

    Every query gets ``NEIGHBOURS`` rows if the table holds so many other vectors.
    Every vector is indexed.  Vectors that are not ``usable``, or of another
    length than most, take no part; ties go to the smaller key; a query never finds its own key.
    Of equal vectors only the first few keys can be among the nearest, so the rest
    are left out before the search, and equal queries are answered once.
    """
    def read(df: DataFrame) -> DataFrame:
        return (df.where(F.col(key).isNotNull()).where(usable(vector))
                .select(F.col(key).cast("long").alias("id"),
                        F.col(vector).cast("array<float>").alias("v")).distinct())

    space = read(vectors)
    sizes = space.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], schema)
    size, count = sizes["size"], sizes["count"]
    copies = Window.partitionBy("v").orderBy("id")
    space = (space.where(F.size("v") == size).withColumn("copy", F.row_number().over(copies))
             .where(F.col("copy") <= NEIGHBOURS + 1))
    asked = read(queries).where(F.size("v") == size)
    first = asked.groupBy("v").agg(F.min("id").alias("id"))
    drawn = (space.where("copy = 1").orderBy(F.xxhash64("v")).limit(SAMPLE)
             .select("id", "v").collect())
    sample = np.array([r["v"] for r in drawn], np.float32)
    sample_ids = np.array([r["id"] for r in drawn], np.int64)
    index = fit(sample, min(MOST_LISTS, -(-count // LIST_SIZE)))
    if len(sample) <= NEIGHBOURS:       # the other neighbours are copies, in any list
        index.probes = len(index.centres)

    def place(batches):
        for batch in batches:
            lists = index.lists(_matrix(batch.column("v")), 1)[:, 0]
            yield pa.RecordBatch.from_arrays(
                [pa.array(lists, pa.int32()), batch.column("id"), batch.column("v")],
                ["list", "id", "v"])

    def ask(batches):
        for batch in batches:
            found = _matrix(batch.column("v"))
            if not len(found):
                continue
            lists = index.lists(found, index.probes)
            away = np.sqrt(_squares(found.astype(np.float64), index.sample.astype(np.float64)))
            rank = min(NEIGHBOURS + 1, away.shape[1]) - 1
            bound = np.partition(away, rank, axis=1)[:, rank] * (1 + 1e-6) + 1e-6
            if away.shape[1] <= NEIGHBOURS:
                bound[:] = 1e18
            at = pa.array(np.repeat(np.arange(len(found)), lists.shape[1]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(lists.ravel(), pa.int32()), batch.column("id").take(at),
                 batch.column("v").take(at), pa.array(np.repeat(bound, lists.shape[1]))],
                ["list", "id", "v", "bound"])

    def start(batches):
        """The nearest sample vectors of each query, measured exactly."""
        exact = index.sample.astype(np.float64)
        for batch in batches:
            found = _matrix(batch.column("v")).astype(np.float64)
            if not len(found):
                continue
            n = min(NEIGHBOURS + 1, len(exact))
            best = np.argpartition(_squares(found, exact), n - 1, axis=1)[:, :n]
            away = [np.sqrt(((exact[b] - v) ** 2).sum(1)) for b, v in zip(best, found)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(np.repeat(np.arange(len(found)), n))),
                 pa.array(sample_ids[best.ravel()]), pa.array(np.concatenate(away))],
                ["query", "id", "score"])

    placed = space.select("id", "v").mapInArrow(place, "list int, id long, v array<float>")
    wanted = first.select("id", "v").mapInArrow(
        ask, "list int, id long, v array<float>, bound double")
    blocks = wanted.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / QUERY_BLOCK).alias("blocks"))
    wanted = wanted.join(blocks, "list").withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    scanned = placed.join(blocks, "list").withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))

    def scan(batches):
        held: list[_Query] = []
        at = None

        def answers():
            return pa.RecordBatch.from_arrays(
                [pa.array(np.repeat([q.query_id for q in held], [len(q.ids) for q in held]),
                          pa.int64()),
                 pa.array(np.concatenate([q.ids for q in held])),
                 pa.array(np.concatenate([q.distances for q in held]))], ["query", "id", "score"])

        for batch in batches:
            rows = list(zip(batch.column("list").to_pylist(), batch.column("block").to_pylist(),
                            batch.column("role").to_pylist()))
            begin = 0
            for (block, role), part in groupby(rows, key=lambda r: (r[:2], r[2])):
                end = begin + len(list(part))
                piece, begin = batch.slice(begin, end - begin), end
                if block != at:
                    if held:
                        yield answers()
                    held, at = [], block
                found, ids = _matrix(piece.column("v")), piece.column("id").to_numpy()
                if role == 0:
                    held += [_Query(i, v, b, index.rotation) for i, v, b in
                             zip(ids.tolist(), found, piece.column("bound").to_numpy())]
                elif held:
                    rotated = found @ index.rotation
                    for query in held:
                        query.scan(ids, found, rotated)
        if held:
            yield answers()

    columns = ["list", "block", "role", "id", "v", "bound"]
    found = (wanted.withColumn("role", F.lit(0)).select(columns)
             .unionByName(scanned.withColumn("role", F.lit(1)).withColumn("bound", F.lit(0.0))
                          .select(columns))
             .repartition("list", "block").sortWithinPartitions("list", "block", "role")
             .mapInArrow(scan, "query long, id long, score double"))
    known = first.select("id", "v").mapInArrow(start, "query long, id long, score double")
    found = (found.unionByName(known).repartition("query")
             .groupBy("query", "id").agg(F.min("score").alias("score")))
    best = Window.partitionBy("query").orderBy("score", "id")
    found = (found.withColumn("place", F.row_number().over(best))
             .where(F.col("place") <= NEIGHBOURS + 1))
    everyone = (asked.join(first.withColumnRenamed("id", "query"), "v")
                .select(F.col("id").alias("query_id"), "query"))
    ranked = Window.partitionBy("query_id").orderBy("score", "id")
    return (everyone.join(found, "query").where(F.col("query_id") != F.col("id"))
            .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= NEIGHBOURS)
            .select("query_id", "rank", F.col("id").alias("vec_id"), "score"))


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest(vectors, vectors.where("vec_id % 100 = 0"))
