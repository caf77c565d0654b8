"""Groups of near-duplicate documents by an exact n-gram Jaccard join.

A document is the set of its five-word shingles, in one global order with rare
shingles first.  Two sets as similar as asked for share a shingle within the
first fifth or so of each, so an index of those prefixes finds every
candidate.  A short sketch of each set bounds the overlap of a pair and clears most
candidates.  The others are compared in blocks: the sets of a block form a
prefix tree, which each other set walks once.  Paths share the
overlap counted so far, and a subtree is left as soon as the shingles
remaining cannot reach the overlap needed.

Only the groups matter, not every link, so sets already known to be connected
are not compared again.  First each set meets one other per shared shingle;
then those still apart meet block by block.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from .components import components
from .membership import bitmap_of, may_hold
from .words import mix, shingle_sets, text_blocks, words_of

SHINGLE = 5
PERCENT = 80              # least similarity
FREQUENT = 1 << 17        # most frequent shingles, which come last in the global order
COUNTED_TOGETHER = 1 << 22
BLOCK = 128               # sets per prefix tree, about
LEAST_SKETCH = 1024       # bits; larger sets have about one per shingle


def least_overlap(sizes, percent: int):
    """Shingles two sets have to share, from the sum of their sizes."""
    return -(-percent * sizes // (100 + percent))


def prefix_length(size: int, percent: int) -> int:
    return size - -(-percent * size // 100) + 1


class Order:
    """The global order of shingles: by hash, with the frequent ones last, rarest first."""

    def __init__(self, shingles: np.ndarray):
        """``shingles`` are the frequent ones, rarest first."""
        by_hash = np.argsort(shingles)
        self.frequent, self.rank = shingles[by_hash], by_hash

    def apply(self, found: np.ndarray) -> np.ndarray:
        """An ascending set in the global order."""
        if not len(self.frequent) or not len(found):
            return found
        at = np.minimum(np.searchsorted(self.frequent, found), len(self.frequent) - 1)
        known = self.frequent[at] == found
        return np.concatenate([found[~known], found[known][np.argsort(self.rank[at[known]])]])


def _sets_in(texts: list[bytes]) -> list[np.ndarray]:
    hashes, bounds = words_of(texts)
    return shingle_sets(hashes[0], bounds, SHINGLE)


def _sets(column: pa.Array, packed: bool = False) -> Iterator[tuple[int, list[np.ndarray]]]:
    for first, texts in text_blocks(column, packed=packed):
        yield first, _sets_in(texts)


def set_key(shingles: np.ndarray) -> int:
    """A signed 64-bit id of a set, the same for equal sets."""
    total = np.array([mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))])
    return int(mix(total).view(np.int64)[0])


def sketch(shingles: np.ndarray) -> bytes:
    """One bit per hash value modulo the number of bits: whether an odd number of shingles has it.

    Every bit in which two sketches differ takes a shingle that only one of the sets has.
    """
    bits = max(LEAST_SKETCH, 1 << (len(shingles) - 1).bit_length()) if len(shingles) else 0
    counts = np.bincount((shingles & np.uint64(max(bits, 1) - 1)).astype(np.int64), minlength=bits)
    return np.packbits(counts[:bits] & 1).tobytes()


def folded(sketches: np.ndarray, width: int) -> np.ndarray:
    """Sketches, one per row of 64-bit words, as they would be with only ``width`` words."""
    return np.bitwise_xor.reduce(sketches.reshape(len(sketches), -1, width), axis=1)


def frequent_shingles(docs: DataFrame) -> np.ndarray:
    """The most frequent shingles of all documents, rarest first.

    Tasks count some millions of shingles at a time and pass on those they
    saw more than once.  What that misses is rare everywhere; the order only decides how
    many candidates there are, never which documents link.
    """
    def count(batches):
        waiting, held = [], 0

        def flush():
            found, counts = np.unique_counts(np.sort(np.concatenate(waiting)))
            often = counts > 1
            return pa.RecordBatch.from_arrays(
                [pa.array(found[often].view(np.int64)), pa.array(counts[often].astype(np.int64))],
                ["shingle", "n"])

        for batch in batches:
            for _, sets in _sets(batch.column(0)):
                waiting += sets
                held += sum(map(len, sets))
                if held >= COUNTED_TOGETHER:
                    yield flush()
                    waiting, held = [], 0
        if waiting:
            yield flush()

    rows = (docs.select("text").mapInArrow(count, "shingle long, n long")
            .groupBy("shingle").agg(F.sum("n").alias("n")).where("n > 8")
            .orderBy(F.desc("n"), "shingle").limit(FREQUENT).collect())
    return np.array([r["shingle"] for r in reversed(rows)], np.int64).view(np.uint64)


def indexed_sets(docs: DataFrame, order: Order, percent: int) -> DataFrame:
    """For every document its set's size and key, and the prefix shingles other sets share."""
    def prefixes(batches):
        for batch in batches:
            for _, sets in _sets(batch.column("text")):
                distinct = {set_key(s): s for s in sets if len(s)}
                heads = {k: order.apply(s)[:prefix_length(len(s), percent)]
                         for k, s in distinct.items()}
                if heads:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(list(heads.values())).view(np.int64)),
                         pa.array(np.repeat(list(heads), [len(h) for h in heads.values()]))],
                        ["shingle", "key"])

    shared = (docs.select("text").mapInArrow(prefixes, "shingle long, key long")
              .groupBy("shingle").agg(F.min("key").alias("least"), F.max("key").alias("most"))
              .where("least < most"))
    known = bitmap_of(shared, "shingle")

    def index(batches):
        for batch in batches:
            for first, sets in _sets(batch.column("text")):
                keys, shingles, places, sketches = [], [], [], []
                for found in sets:
                    head = order.apply(found)[:prefix_length(len(found), percent)]
                    at = np.flatnonzero(may_hold(known, head)) if len(found) else head
                    keys.append(set_key(found) if len(found) else None)
                    shingles.append(head[at.astype(np.int64)].view(np.int64))
                    places.append(at.astype(np.int32))
                    sketches.append(sketch(found))
                part = batch.slice(first, len(sets))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc"), part.column("row"),
                     pa.array([len(s) for s in sets], pa.int64()), pa.array(keys, pa.int64()),
                     pa.array(shingles, pa.list_(pa.int64())), pa.array(places, pa.list_(pa.int32())),
                     pa.array(sketches, pa.binary())],
                    ["doc", "row", "n", "key", "shingles", "places", "sketch"])

    return materialize(docs.mapInArrow(
        index, "doc long, row long, n long, key long, shingles array<long>, places array<int>, "
               "sketch binary"), "shingle-index")


class Groups:
    """Groups of sets that links found so far have joined."""

    def __init__(self):
        self.parent: dict[int, int] = {}

    def root(self, group: int) -> int:
        while group in self.parent:
            above = self.parent[group]
            if above in self.parent:
                self.parent[group] = self.parent[above]
            group = above
        return group

    def join(self, a: int, b: int) -> None:
        self.parent[self.root(a)] = self.root(b)


class PrefixTree:
    """Sets as paths from their most frequent shingle on, with common beginnings shared.

    Sorted paths hold the tree: each continues the one before from the depth up to which
    they agree.
    """

    def __init__(self, members: list[tuple]):
        """``members`` are (key, group, path)."""
        self.members = sorted(members, key=lambda m: m[2].tobytes())
        self.groups = Groups()
        self.shared = [0]
        for (*_, before), (*_, path) in zip(self.members, self.members[1:]):
            n = min(len(before), len(path))
            differ = before[:n] != path[:n]
            self.shared.append(int(differ.argmax()) if differ.any() else n)

    def matches(self, key: int, group: int, path: np.ndarray, percent: int) -> Iterator[int]:
        """Keys of similar members whose groups no link has joined yet, which these links do."""
        probe = np.sort(path)
        hits = np.zeros(max(len(m[2]) for m in self.members) + 1, dtype=np.int64)
        known = 0                            # hits[d] is the overlap of the first d shingles
        for (other, other_group, member), shared in zip(self.members, self.shared):
            known = min(known, shared)
            size = len(member)
            if (self.groups.root(other_group) == self.groups.root(group)
                    or 100 * min(size, len(probe)) < percent * max(size, len(probe))):
                continue
            need = least_overlap(size + len(probe), percent)
            step = 64
            while known < size and hits[known] + size - known >= need:
                part = member[known:known + step]
                at = np.minimum(np.searchsorted(probe, part), len(probe) - 1)
                np.cumsum(probe[at] == part, out=hits[known + 1:known + len(part) + 1])
                hits[known + 1:known + len(part) + 1] += hits[known]
                known += len(part)
                step *= 2
            if known == size and hits[size] >= need:
                self.groups.join(group, other_group)
                yield other


def texts_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(key, text) of the documents whose ``row`` is in ``wanted``, and of a few others.

    Texts travel compressed: they take a fraction of the room of their sets.
    """
    known = bitmap_of(wanted, "row")

    def read(batches):
        for batch in batches:
            rows = batch.column("row").to_numpy().view(np.uint64)
            few = batch.filter(pa.array(may_hold(known, rows)))
            for _, texts in text_blocks(few.column("text")):
                found = {set_key(s): t for s, t in zip(_sets_in(texts), texts) if len(s)}
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(found), pa.int64()),
                     pa.array([zlib.compress(t) for t in found.values()], pa.binary())],
                    ["key", "text"])

    return docs.select("row", "text").mapInArrow(read, "key long, text binary")


def with_paths(batches: Iterator[pa.RecordBatch], order: Order) -> Iterator[pa.RecordBatch]:
    """The batches with each compressed text, their last column, replaced by its set's path."""
    for batch in batches:
        for first, sets in _sets(batch.columns[-1], packed=True):
            paths = pa.array([order.apply(s)[::-1].tobytes() for s in sets], pa.binary())
            part = batch.slice(first, len(sets))
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], paths], batch.schema.names)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, Iterator[tuple]]]:
    """Rows sorted by block and role, as (block, role, rows) one after the other."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    return ((*at, part) for at, part in groupby(rows, key=lambda r: r[:2]))


def plausible(both: DataFrame, percent: int) -> DataFrame:
    """The rows of ``both`` whose sketch allows a match with the other role in their block.

    Rows have block, role (0 for members, 1 for probes), key, group, n and sketch.
    """
    def near(held: dict, group: int, n: int, found: bytes) -> bool:
        """Mark the members that may match one probe; whether there are any."""
        probe, hit = np.frombuffer(found, np.uint64)[None, :], False
        for width, (groups, sizes, bits, met) in held.items():
            close = ((groups != group)
                     & (100 * np.minimum(sizes, n) >= percent * np.maximum(sizes, n)))
            if not close.any():
                continue
            common = min(width, probe.shape[1])
            differ = np.bitwise_count(folded(bits[close], common) ^ folded(probe, common))
            both_sizes = sizes[close] + n
            close[close] = (both_sizes - differ.sum(axis=1, dtype=np.int64)
                            >= 2 * least_overlap(both_sizes, percent))
            met |= close
            hit |= bool(close.any())
        return hit

    def check(batches):
        members, held, block = {}, {}, None
        for at, role, part in _parts(batches):
            if role == 0:
                members, block = {}, at
                for row in part:             # by length of sketch, in words
                    members.setdefault(len(row[5]) // 8, []).append(row)
                held = {width: (np.array([m[3] for m in rows]), np.array([m[4] for m in rows]),
                                np.frombuffer(b"".join(m[5] for m in rows), np.uint64)
                                .reshape(len(rows), width), np.zeros(len(rows), dtype=bool))
                        for width, rows in members.items()}
                continue
            if at != block:
                continue
            kept = [(at, 1, key, group) for _, _, key, group, n, found in part
                    if near(held, group, n, found)]
            kept += [m[:4] for width, rows in members.items()
                     for m, hit in zip(rows, held[width][3]) if hit]
            if kept:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*kept)],
                                                 ["block", "role", "key", "group"])

    return (both.repartition("block").sortWithinPartitions("block", "role")
            .mapInArrow(check, "block long, role long, key long, group long"))


def compare(docs: DataFrame, members: DataFrame, probes: DataFrame, sets: DataFrame, order: Order,
            percent: int) -> DataFrame:
    """Links (a, b) that join the groups of the probes and members of each block.

    Both have block, key and group; sets of one group are already connected, and a block
    gives fewer links than it has groups.  The members of a block are held as a tree, its
    probes are streamed past it.
    """
    def walk(batches):
        tree, block, links = None, None, []
        for at, role, part in _parts(with_paths(batches, order)):
            paths = ((key, group, np.frombuffer(path, np.uint64)) for *_, key, group, path in part)
            if role == 0:
                tree, block = PrefixTree(list(paths)), at
            elif at == block:
                for key, group, path in paths:
                    links += [(key, other) for other in tree.matches(key, group, path, percent)]
        if links:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*links)],
                                             ["a", "b"])

    both = (members.select("block", F.lit(0).cast("long").alias("role"), "key", "group")
            .unionByName(probes.select("block", F.lit(1).cast("long").alias("role"), "key", "group")))
    left = materialize(plausible(both.join(sets.select("key", "n", "sketch"), "key")
                                 .select("block", "role", "key", "group", "n", "sketch"), percent),
                       "plausible-pairs")
    wanted = sets.select("key", "row").join(left.select("key").distinct(), "key", "left_semi")
    return materialize(
        left.join(texts_of(docs, wanted), "key")
        .select("block", "role", "key", "group", "text")
        .repartition("block").sortWithinPartitions("block", "role")
        .mapInArrow(walk, "a long, b long"), "set-links")


def _may_reach(n, rest, other_n, other_rest, percent: int):
    """Whether two sets can be similar when this is the first shingle they share."""
    return ((100 * F.least(n, other_n) >= percent * F.greatest(n, other_n))
            & ((100 + percent) * F.least(rest, other_rest) >= percent * (n + other_n)))


def link_sets(docs: DataFrame, index: DataFrame, order: Order, percent: int) -> DataFrame:
    """(id, root) of every set that is connected to another one."""
    sets = materialize(
        index.where("key is not null").groupBy("key")
        .agg(F.min(F.struct("row", "n", "shingles", "places", "sketch")).alias("s"))
        .select("key", "s.*"), "distinct-sets")
    shared = (sets.select("key", "n", F.explode(F.arrays_zip("shingles", "places")).alias("e"))
              .select("key", "n", F.col("e.shingles").alias("shingle"),
                      (F.col("n") - F.col("e.places")).alias("rest")))

    # First each set meets the one set that stands for a shingle they share.
    hubs = shared.groupBy("shingle").agg(F.min(F.struct("key", "n", "rest")).alias("hub"))
    met = materialize(
        shared.join(hubs, "shingle").where(F.col("key") != F.col("hub.key"))
        .where(_may_reach(F.col("n"), F.col("rest"), F.col("hub.n"), F.col("hub.rest"), percent))
        .select("key", F.col("hub.key").alias("hub")).distinct(), "first-meetings")
    hub = F.col("hub").alias("block")
    links = compare(docs, met.select(hub, F.col("hub").alias("key"), F.col("hub").alias("group"))
                    .distinct(), met.select(hub, "key", F.col("key").alias("group")),
                    sets, order, percent)
    roots = components(links)

    # Then sets still apart meet in blocks of sets that met the same one.
    family = (met.groupBy("key").agg(F.min("hub").alias("hub"))
              .join(roots.withColumnRenamed("id", "key"), "key", "full_outer")
              .select("key", F.coalesce("root", "key").alias("group"),
                      F.coalesce("root", "hub").alias("family")))
    placed = (shared.join(family, "key", "left")
              .select("key", "n", "shingle", "rest", F.coalesce("group", "key").alias("group"),
                      F.coalesce("family", "key").alias("family")))
    apart = placed.groupBy("shingle").agg(F.min("group").alias("g"), F.max("group").alias("h"))
    placed = materialize(placed.join(apart.where("g < h"), "shingle", "left_semi"), "sets-apart")
    sizes = (placed.select("family", "key").distinct().groupBy("family")
             .agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks")))
    placed = placed.join(sizes, "family").withColumn(
        "block", F.xxhash64("family", F.pmod(F.xxhash64("key"), "blocks")))
    blocks = placed.groupBy("shingle", "block").agg(
        F.min("group").alias("g"), F.max("group").alias("h"), F.min("n").alias("least"),
        F.max("n").alias("most"), F.max("rest").alias("left"))
    p, b = placed.alias("p"), blocks.alias("b")
    near = F.greatest(F.least("p.n", "b.most"), "b.least")   # the closest size in the block
    meetings = materialize(
        p.join(b, (F.col("p.shingle") == F.col("b.shingle")) & (F.col("p.block") <= F.col("b.block"))
               & ((F.col("b.g") != F.col("p.group")) | (F.col("b.h") != F.col("p.group")))
               & (100 * F.least("p.n", near) >= percent * F.greatest("p.n", near))
               & ((100 + percent) * F.least("p.rest", "b.left")
                  >= percent * (F.col("p.n") + F.greatest("b.least", F.col("p.n") * percent / 100))))
        .select("p.key", "p.group", "b.block").distinct(), "later-meetings")
    members = (placed.select("block", "key", "group").distinct()
               .join(meetings.select("block").distinct(), "block", "left_semi"))
    return components(links.unionByName(compare(docs, members, meetings, sets, order, percent)))


def _row_id(key: str, text: str):
    """A hash by which a document is found again; repeated rows share it."""
    return F.xxhash64(F.col(key).cast("long"), F.col(text))


def _grouped(docs: DataFrame, key: str, text: str, percent: int) -> DataFrame:
    """Every row's doc, row, n and root, the id of its group; NULL for texts without words."""
    docs = docs.select(F.col(key).cast("long").alias("doc"), _row_id(key, text).alias("row"),
                       F.col(text).alias("text"))
    order = Order(frequent_shingles(docs))
    index = indexed_sets(docs, order, percent)
    roots = link_sets(docs, index, order, percent).withColumnRenamed("id", "key")
    return (index.select("doc", "row", "n", "key").join(roots, "key", "left")
            .select("doc", "row", "n", F.coalesce("root", "key").alias("root")))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    percent: int = PERCENT) -> DataFrame:
    """For every row of ``docs``: key, n_shingles and component_id.

    Documents whose sets are at least ``percent`` similar are linked;
    component_id is the smallest key reachable by links.  Words are runs of anything but white
    space, A-Z in lower case; fewer than five are one shingle.  A
    document without words links with nothing.  Rows with a NULL key take
    part, and have a NULL component unless linked with others.
    """
    rows = _grouped(docs, key, text, percent)
    first = (rows.where("root is not null").groupBy("root")
             .agg(F.min("doc").alias("component_id")))
    return (rows.join(first, "root", "left")
            .select(F.col("doc").alias(key), F.col("n").alias("n_shingles"),
                    F.coalesce("component_id", "doc").alias("component_id")))


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                         percent: int = PERCENT) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, that of the smallest key.

    Documents without words are in no group and all stay.
    """
    first = (_grouped(docs, key, text, percent).where("root is not null")
             .groupBy("root").agg(F.min(F.struct("doc", "row")).alias("first"))
             .select(F.col("first.row").alias("_row")))
    has_words = F.coalesce(F.col(text).rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    kept = (docs.where(has_words).withColumn("_row", _row_id(key, text)).join(first, "_row")
            .dropDuplicates(["_row"]).select(docs.columns))
    return kept.unionByName(docs.where(~has_words))


def group_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
