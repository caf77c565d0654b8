"""Passages that documents share, kept in the first document only.

A text is cut into sentences and clauses, and long ones further, at words chosen
by their hash among their neighbours.  Copies of a passage are thus cut alike,
whatever surrounds them.  Runs of several consecutive pieces are hashed and
compared with the runs of all documents.  The first occurrence of a run stays;
the words that any later one covers are removed.  Runs overlap, so a shared
passage is removed as a whole, and every passage of 50 words holds a run.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.lines import add_dense_id
from ..session import materialize
from .membership import bitmap_of, may_hold
from .words import bounds_of, find_words, hash_runs, join_texts, mix, separators, text_blocks

RUN = 3            # consecutive clauses hashed together
LEAST_WORDS = 8    # shorter runs of clauses repeat by chance
PIECE = 8          # most words of a piece
# Words of a run that may begin or end within a clause.  Such a run has up to 23 words; with up
# to 2 * PIECE words before the first cut that copies share, and PIECE after the last, it fits in 50.
LEAST_PART = 16

# Chinese and Japanese put no space between words: each of their characters counts as a
# word.  It is set apart with a byte that no UTF-8 text holds.
_APART = 0xFF
_WIDE_MARKS = "。！？，；、："
_WIDE = re.compile(f"[{_WIDE_MARKS}\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\U00020000-\U0003ffff]")
_BETWEEN = separators((9, 13), (32, 32), (_APART, _APART))
# A clause ends after a word with one of these marks, given by their last three bytes, or at a line break.
_MARKS = np.array([ord(c) for c in ".!?,;:"], np.uint32)
_LONG_MARKS = np.array([int.from_bytes(c.encode()) for c in "…" + _WIDE_MARKS], np.uint32)


class Words:
    """The words of some texts: hashes, byte offsets, the text of each and where clauses begin."""

    def __init__(self, texts: list[bytes]):
        texts = [_set_apart(t) for t in texts]
        self.data = data = join_texts(texts)
        self.starts, self.ends, (self.hashes,) = find_words(data, _BETWEEN)
        self.bounds = bounds_of(texts, self.starts)
        last = data[self.ends - 1].astype(np.uint32)
        mark = np.isin(last, _MARKS)
        long = np.flatnonzero((last >= 0x80) & (self.ends - self.starts >= 3))
        end = self.ends[long]
        mark[long] = np.isin(last[long] | data[end - 2].astype(np.uint32) << 8
                             | data[end - 3].astype(np.uint32) << 16, _LONG_MARKS)
        line = np.cumsum(data == 10, dtype=np.int64)[self.starts]
        begins = np.ones(len(mark), bool)
        begins[1:] = mark[:-1] | (line[1:] != line[:-1])
        begins[self.bounds[:-1][self.bounds[:-1] < len(mark)]] = True
        self.clauses = np.append(np.flatnonzero(begins), len(mark))


def _set_apart(text: bytes) -> bytes:
    """The text with the byte ``_APART`` around each character that is a word."""
    if text.isascii() or not _WIDE.search(decoded := text.decode()):
        return text
    apart = _WIDE.sub(lambda m: f"\udcff{m[0]}\udcff", decoded)
    return apart.encode("utf-8", "surrogateescape")


def _inner_cuts(words: Words) -> np.ndarray:
    """Words before which long clauses are cut: the last with the least hash of every ``PIECE`` in a row."""
    order, clauses = words.hashes, words.clauses
    size = np.diff(clauses)
    # Windows lie within a clause, after its first word.
    windows = np.maximum(size - PIECE, 0)
    at = np.repeat(clauses[:-1] + 1 - np.cumsum(windows) + windows, windows) + np.arange(windows.sum())
    best, least = at.copy(), order[at]
    for i in range(1, PIECE):
        value = order[at + i]
        lower = value <= least
        best[lower] = at[lower] + i
        least = np.minimum(least, value)
    return np.unique(best)


def runs_of(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, end and hash of every run of the texts, ordered by first word.

    Runs are ``RUN`` whole clauses, and from and up to every cut the fewest pieces
    with ``LEAST_PART`` words, unless clauses of no more words than these can have do.
    """
    text_end = np.repeat(words.bounds[1:], np.diff(words.bounds))
    text_start = np.repeat(words.bounds[:-1], np.diff(words.bounds))
    cuts = np.union1d(words.clauses, _inner_cuts(words))
    begin, end = words.clauses[:-RUN], words.clauses[RUN:]
    keep = (end - begin >= LEAST_WORDS) & (end <= text_end[begin])
    begin, end = begin[keep], end[keep]
    short = end - begin <= RUN * PIECE

    ahead = np.setdiff1d(cuts[:-1], begin[short])
    until = np.searchsorted(cuts, ahead + LEAST_PART)
    there = until < len(cuts)
    ahead, until = ahead[there], cuts[until[there]]
    there = until <= text_end[ahead]
    ahead, until = ahead[there], until[there]

    back = np.setdiff1d(cuts[1:], end[short])
    since = np.searchsorted(cuts, back - LEAST_PART, "right") - 1
    there = since >= 0
    back, since = back[there], cuts[since[there]]
    there = since >= text_start[back - 1]
    back, since = back[there], since[there]

    begin, end = np.concatenate([begin, ahead, since]), np.concatenate([end, until, back])
    runs = np.unique(begin * (len(text_end) + 1) + end)
    begin, end = np.divmod(runs, len(text_end) + 1)
    return begin, end, hash_runs(words.hashes, begin, end)


def run_hashes(text: str) -> np.ndarray:
    """Hashes of the runs of one text."""
    return runs_of(Words([text.encode()]))[2]


def without_words(text: bytes, removed: np.ndarray) -> tuple[str, int]:
    """The text without the given ranges of its words, and how many that are; the rest keeps its spacing."""
    data = join_texts([_set_apart(text)])
    starts = find_words(data, _BETWEEN)[0]
    offsets = np.append(starts - np.cumsum(data == _APART)[starts], len(text))
    offsets[0] = 0
    change = np.zeros(len(offsets), np.int64)
    np.add.at(change, removed[:, 0], 1)
    np.add.at(change, removed[:, 1], -1)
    gone = np.cumsum(change)[:-1] > 0
    edges = offsets[np.flatnonzero(np.diff(np.concatenate([[True], gone, [True]])))]
    kept = b"".join(text[a:b] for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()))
    return kept.decode().rstrip(), int(gone.sum())


def _all_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct run hashes of each block of texts, with whether the block repeats them."""
    for batch in batches:
        for _, texts in text_blocks(batch.column(0)):
            runs, counts = np.unique_counts(runs_of(Words(texts))[2])
            yield pa.RecordBatch.from_arrays(
                [pa.array(runs.view(np.int64)), pa.array(np.minimum(counts, 2))], ["run", "n"])


def repeated_runs(docs: DataFrame) -> DataFrame:
    """Every occurrence of the runs that occur more than once: run, doc, words, again.

    ``docs`` has columns doc and text.  ``words`` holds the first word in its upper half and the end
    in its lower one; ``again`` tells that the document has the run before.
    """
    repeated = (docs.select("text").mapInArrow(_all_runs, "run long, n long")
                .groupBy("run").agg(F.sum("n").alias("n")).where("n > 1"))
    known = bitmap_of(repeated, "run")

    def occurrences(batches):
        for batch in batches:
            for row, texts in text_blocks(batch.column("text")):
                words = Words(texts)
                begin, end, runs = runs_of(words)
                keep = may_hold(known, runs)
                begin, end, runs = begin[keep], end[keep], runs[keep]
                text = np.searchsorted(words.bounds, begin, "right") - 1
                again = np.ones(len(runs), bool)
                again[np.unique(mix(runs + text.astype(np.uint64)), return_index=True)[1]] = False
                first = words.bounds[text]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(runs.view(np.int64)), batch.column("doc").take(pa.array(row + text)),
                     pa.array((begin - first) << 32 | end - first), pa.array(again)],
                    ["run", "doc", "words", "again"])

    return docs.mapInArrow(occurrences, "run long, doc long, words long, again boolean")


def _numbered(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``docs`` with ``_doc``: the key if each row has its own, else a number by key and text."""
    rows, keys = docs.agg(F.count(F.lit(1)), F.count_distinct(key)).first()
    if rows == keys:
        return docs.withColumn("_doc", F.col(key).cast("long"))
    identity = [F.col(key).cast("long").alias("_key"), F.xxhash64(text).alias("_body")]
    places = add_dense_id(docs.select(*identity).distinct(), "_doc",
                          [F.asc_nulls_first("_key"), "_body"])
    same = F.col(key).cast("long").eqNullSafe(places["_key"]) & (F.xxhash64(text) == places["_body"])
    return docs.join(places, same).drop("_key", "_body")


def later_occurrences(runs: DataFrame) -> DataFrame:
    """Doc and words of all occurrences but the first of each run.

    A run that makes up more than a thousandth of all is matched by broadcast; there are fewer than
    a thousand of them.
    """
    owners = materialize(
        runs.groupBy("run").agg(F.min("doc").alias("_first"), F.max("doc").alias("_last"),
                                F.count(F.lit(1)).alias("_n")).where("_first < _last").drop("_last"),
        "first-occurrences")
    total = owners.agg(F.sum("_n")).first()[0] or 0
    hot = F.broadcast(owners.where(F.col("_n") * 1000 > total).drop("_n"))
    once = runs.where("not again")
    rest = once.join(hot.select("run"), "run", "left_anti").join(
        owners.where(F.col("_n") * 1000 <= total).drop("_n"), "run")
    return (once.join(hot, "run").unionByName(rest).where("doc > _first").select("doc", "words")
            .unionByName(runs.where("again").select("doc", "words")))


def remove_repeated(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with later occurrences of shared passages cut from ``text``.

    Adds ``n_removed``, the number of words removed, in place of any such column.  Documents are
    ordered by key (NULL first), then by a hash of their text.  Rows equal in key and
    text are one document and keep the same text; NULL text stays NULL.
    """
    columns = [c for c in docs.columns if c != "n_removed"]
    docs = _numbered(docs.select(*[F.col(f"`{c}`") for c in columns]), key, text)
    runs = materialize(repeated_runs(docs.select(F.col("_doc").alias("doc"), F.col(text).alias("text"))),
                       "run-occurrences")
    covered = (later_occurrences(runs).groupBy("doc")
               .agg(F.collect_list("words").alias("_removed")).withColumnRenamed("doc", "_covered"))

    def cut(texts: pa.Array, removed: pa.Array) -> pa.Array:
        found = []
        for value, ranges in zip(texts, removed):
            if ranges.is_valid:
                words = np.array(ranges.values)
                value, n = without_words(value.as_py().encode(),
                                         np.stack([words >> 32, words & 0xFFFFFFFF], axis=1))
            else:
                value, n = value.as_py(), 0
            found.append({"text": value, "n": n})
        return pa.array(found, pa.struct([("text", pa.string()), ("n", pa.int64())]))

    cut.__annotations__ = {"texts": pa.Array, "removed": pa.Array, "return": pa.Array}
    kept = docs.join(covered, F.col("_doc") == F.col("_covered"), "left").withColumn(
        "_kept", F.arrow_udf(cut, "struct<text:string,n:bigint>")(F.col(text), F.col("_removed")))
    return kept.select(*[F.col("_kept.text").alias(c) if c == text else F.col(f"`{c}`") for c in columns],
                       F.col("_kept.n").alias("n_removed"))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the passages that an earlier one holds removed from its text."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return remove_repeated(docs)
