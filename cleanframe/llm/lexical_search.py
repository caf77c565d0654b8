"""Documents ranked for many queries at once by the terms they share.

The terms of the queries are dealt to owners, rare terms first.  Documents are
indexed in chunks of bounded size.  For each chunk a bundle of all queries visits
one owner after another: a cogroup hands it the owner's postings of that chunk, and
it adds their contributions to the scores it carries.  It holds only documents that
some term has reached, so it grows last, with the frequent terms of the last owner, and
there it ends: its best documents are all that leaves the chunk.

All scores are integers, so they do not depend on the order of additions.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import materialize
from .words import bounds_of, find_words, join_texts, separators, text_blocks

# Terms are runs of ASCII letters and digits and of all other characters beyond ASCII.
BETWEEN = separators((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))
# Share of all postings that the owners up to each one hold; the last owner has the rest.
OWNER_SHARES = (1 / 16, 1 / 4)
QUERY_BYTES = 1 << 20   # text of the queries that visit the index together
TOP = 20

_INDEX = ("chunk long, doc_ids array<bigint>, sizes binary, n_docs long, n_terms long, "
          "terms binary, docs binary, counts binary")
_BUNDLE = "chunk long, queries binary, docs binary, scores binary"
_RANKED = "query int, item_id long, doc_id long, score long"


@dataclass(frozen=True)
class Queries:
    """Queries that visit the index together, their terms numbered by ascending hash."""

    ids: list[int | None]
    hashes: np.ndarray                      # of all terms, ascending
    terms: list[list[tuple[int, int]]]      # per query: term number, occurrences


def read_queries(rows: list[tuple[int | None, str]]) -> Queries:
    """Split the texts of ``rows`` into terms like the documents'."""
    texts = [text.encode() for _, text in rows]
    starts, _, (hashes,) = find_words(join_texts(texts), BETWEEN)
    bounds = bounds_of(texts, starts)
    known, number = np.unique(hashes, return_inverse=True)
    terms = [sorted(Counter(number[a:b].tolist()).items()) for a, b in zip(bounds, bounds[1:])]
    return Queries([key for key, _ in rows], known, terms)


def query_blocks(items: DataFrame, key: str, text: str) -> Iterator[Queries]:
    """Distinct queries in blocks of about ``QUERY_BYTES``, so that tasks can hold a block."""
    items = items.where(F.col(text).isNotNull()).select(
        F.col(key).cast("long").alias("key"), F.col(text).alias("text")).distinct()
    blocks = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("key", "text"), F.lit(blocks)) == block)
        found = [(r["key"], r["text"]) for r in rows.toLocalIterator()]
        yield read_queries(sorted(found, key=lambda r: (r[0] is not None, r[0] or 0, r[1])))


def build_index(docs: DataFrame, known: np.ndarray) -> DataFrame:
    """Postings of the ``known`` terms: one row per chunk of a few megabytes of text.

    Within a chunk, documents are numbered and postings ordered by term.
    """
    def index(batches):
        for batch in batches:
            for first, texts in text_blocks(batch.column("text")):
                starts, _, (hashes,) = find_words(join_texts(texts), BETWEEN)
                bounds = bounds_of(texts, starts)
                sizes = np.diff(bounds)
                at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                hit = np.flatnonzero(known[at] == hashes) if len(known) else at[:0]
                doc = np.repeat(np.arange(len(texts)), sizes)[hit]
                posting, counts = np.unique(at[hit] * len(texts) + doc, return_counts=True)
                term, doc = np.divmod(posting, len(texts))
                yield pa.RecordBatch.from_pylist([{
                    "chunk": batch.column("row")[first].as_py(),
                    "doc_ids": batch.column("key").slice(first, len(texts)).to_pylist(),
                    "sizes": sizes.astype(np.int64).tobytes(), "n_docs": int((sizes > 0).sum()),
                    "n_terms": int(sizes.sum()), "terms": term.astype(np.int32).tobytes(),
                    "docs": doc.astype(np.int32).tobytes(),
                    "counts": counts.astype(np.int32).tobytes()}], schema=schema)

    schema = pa.schema([("chunk", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                        ("sizes", pa.binary()), ("n_docs", pa.int64()), ("n_terms", pa.int64()),
                        ("terms", pa.binary()), ("docs", pa.binary()), ("counts", pa.binary())])
    numbered = docs.withColumn("row", F.monotonically_increasing_id())
    return materialize(numbered.mapInArrow(index, _INDEX), "lexical-index")


def document_counts(index: DataFrame, n_terms: int) -> np.ndarray:
    """In how many documents each term occurs."""
    def count(batches):
        total = np.zeros(n_terms, dtype=np.int64)
        for batch in batches:
            for terms in batch.column(0):
                total += np.bincount(np.frombuffer(terms.as_py(), np.int32), minlength=n_terms)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["term", "n"])

    found = np.zeros(n_terms, dtype=np.int64)
    counts = index.select("terms").mapInArrow(count, "term long, n long")
    for row in counts.groupBy("term").agg(F.sum("n").alias("n")).toLocalIterator():
        found[row["term"]] = row["n"]
    return found


def term_owners(df: np.ndarray) -> np.ndarray:
    """The owner of each term: rare terms first, by their share of all postings."""
    order = np.argsort(df, kind="stable")
    share = np.cumsum(df[order]) / max(df.sum(), 1)
    owners = np.empty(len(df), dtype=np.int64)
    owners[order] = np.searchsorted(OWNER_SHARES, share)
    return owners


def _add_postings(queries: Queries, weights: np.ndarray, owned: np.ndarray, n: int, total: int,
                  last: bool, top: int):
    """The visit of a chunk's bundle to an owner, as the function of a cogroup."""
    def visit(bundles: pa.Table, postings: pa.Table) -> pa.Table:
        chunk = postings.to_pylist()[0]
        terms, docs, counts = (np.frombuffer(chunk[c], np.int32) for c in ("terms", "docs", "counts"))
        size = np.frombuffer(chunk["sizes"], np.int64)
        mine = owned[terms]
        terms, docs, counts = terms[mine], docs[mine], counts[mine].astype(np.int64)
        length = 75 + 25 * size * n // max(total, 1)
        gain = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 12 * length[docs]))
        begin = np.searchsorted(terms, np.arange(len(owned) + 1))
        carried = [np.frombuffer(bundles.column(c)[0].as_py(), kind) for c, kind in
                   (("queries", np.int32), ("docs", np.int32), ("scores", np.int64))]
        since = np.searchsorted(carried[0], np.arange(len(queries.ids) + 1))
        keys = pa.array(chunk["doc_ids"], pa.int64())
        order = np.array(keys.fill_null(np.iinfo(np.int64).min))
        scores, out = np.zeros(len(size), dtype=np.int64), []
        for query, wanted in enumerate(queries.terms):
            a, b = since[query], since[query + 1]
            scores[carried[1][a:b]] = carried[2][a:b]
            for term, times in wanted:
                if owned[term]:
                    hit = slice(begin[term], begin[term + 1])
                    scores[docs[hit]] += times * gain[hit]
            found = np.flatnonzero(scores)
            value = scores[found]
            scores[found] = 0
            if last and len(found) > top:
                best = value >= np.partition(value, -top)[-top]
                found, value = found[best], value[best]
                best = np.lexsort((order[found], -value))[:top]
                found, value = found[best], value[best]
            out.append((np.full(len(found), query, np.int32), found.astype(np.int32), value))
        query, doc, score = (np.concatenate(part) for part in zip(*out))
        if last:
            ids = pa.array(queries.ids, pa.int64())
            return pa.table({"query": query, "item_id": ids.take(pa.array(query)),
                             "doc_id": keys.take(pa.array(doc)), "score": score})
        return pa.table({"chunk": pa.array([chunk["chunk"]], pa.int64()),
                         "queries": pa.array([query.tobytes()]), "docs": pa.array([doc.tobytes()]),
                         "scores": pa.array([score.tobytes()])})

    visit.__annotations__ = {"bundles": pa.Table, "postings": pa.Table, "return": pa.Table}
    return visit


def _rank_block(docs: DataFrame, queries: Queries, top: int) -> DataFrame:
    index = build_index(docs, queries.hashes)
    n, total = index.agg(F.sum("n_docs"), F.sum("n_terms")).first()
    n, total = n or 0, total or 0
    df = document_counts(index, len(queries.hashes))
    weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * d + 1))) for d in df.tolist()],
                       dtype=np.int64)
    owners = term_owners(df)
    empty = F.lit(b"")
    bundles = index.select("chunk", empty.alias("queries"), empty.alias("docs"), empty.alias("scores"))
    for owner in range(len(OWNER_SHARES) + 1):
        last = owner == len(OWNER_SHARES)
        visit = _add_postings(queries, weights, owners == owner, n, total, last, top)
        bundles = bundles.groupBy("chunk").cogroup(index.groupBy("chunk")).applyInArrow(
            visit, _RANKED if last else _BUNDLE)
    best = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_first("doc_id"))
    return (bundles.where("score > 0").withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score"))


def rank_documents(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                   item_key: str = "item_id", item_text: str = "text", top: int = TOP) -> DataFrame:
    """The ``top`` documents of each item by score: item_id, rank, doc_id, score.

    A term adds its weight, which falls with the documents that hold it, times a
    factor that rises with its occurrences and falls with the document's length.
    Equal scores are ranked by key, NULL first.  Repeated documents are ranked each.
    Repeated items count once; items that share an id are ranked separately.  Texts that are NULL or without
    terms match nothing.
    """
    docs = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    found = [_rank_block(docs, block, top) for block in query_blocks(items, item_key, item_text)]
    none = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return reduce(DataFrame.unionByName, found) if found else none


def rank_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that rank highest for each benchmark item."""
    return rank_documents(spark.read.parquet(f"{folder}/documents.parquet"),
                          spark.read.parquet(f"{folder}/benchmark.parquet"))
