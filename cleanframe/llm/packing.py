"""Packing documents into training sequences of several permitted lengths.

Longest pieces first, each piece goes to the open sequence with the least
room that still holds it.  Where none does, a new sequence opens at the length with the
least cost per word of room; in the end every sequence shrinks to the
cheapest permitted length that holds its contents.  Which lengths are worth
opening depends on the documents, so each choice of the longest
one is tried and the cheapest result kept.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Permitted lengths in words, each with what a sequence of it costs: its words
# and a fixed share for starting one.
SEQUENCE_COSTS = {512: 512 + 32, 1024: 1024 + 32, 2048: 2048 + 32, 4096: 4096 + 32}
PACK_BYTES = 32 << 20    # text packed together: bounds a task's memory, not the result

_MEMBER = pa.struct([("doc_id", pa.int64()), ("first_word", pa.int64()), ("n_words", pa.int64())])
_SCHEMA = pa.schema([("sequence_id", pa.string()), ("capacity", pa.int32()),
                     ("n_words", pa.int32()), ("members", pa.list_(_MEMBER)),
                     ("text", pa.string())])


@dataclass
class Bin:
    room: int
    pieces: list[int]


def best_fit(sizes: Sequence[int], costs: Mapping[int, int]) -> list[Bin]:
    """Pieces by number in bins opened at the length that is cheapest per word of room.

    Open bins are kept by their room; one bit per room that occurs
    gives the tightest fit without a search.
    """
    longest = max(costs)
    by_room: list[list[Bin]] = [[] for _ in range(longest + 1)]
    rooms, bins = 0, []
    for piece in np.argsort(-np.asarray(sizes), kind="stable").tolist():
        size = sizes[piece]
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room = min((c for c in costs if c >= size), key=lambda c: (costs[c] / c, c))
            chosen = Bin(room, [])
            bins.append(chosen)
        chosen.pieces.append(piece)
        chosen.room = room - size
        if not by_room[chosen.room]:
            rooms |= 1 << chosen.room
        by_room[chosen.room].append(chosen)
    return bins


def pack(sizes: Sequence[int], costs: Mapping[int, int]) -> list[tuple[int, list[int]]]:
    """The cheapest packing found: for each sequence its length and its pieces."""
    best, least = [], None
    for longest in sorted(costs):
        if sizes and longest < max(sizes):
            continue
        packed = []
        for b in best_fit(sizes, {c: costs[c] for c in costs if c <= longest}):
            used = sum(sizes[p] for p in b.pieces)
            packed.append((min((c for c in costs if c >= used), key=lambda c: (costs[c], c)),
                           b.pieces))
        total = sum(costs[c] for c, _ in packed)
        if least is None or total < least:
            best, least = packed, total
    return best


def pieces_of(text: str, longest: int) -> Iterator[tuple[int, int, str]]:
    """A text in runs of at most ``longest`` words: first word, number of words, text."""
    n = len(text.split())
    if n <= longest:
        if n:
            yield 0, n, text.strip()
        return
    runs = re.finditer(r"(?:\S+\s*){1,%d}" % longest, text)
    for first, run in zip(range(0, n, longest), runs):
        yield first, min(longest, n - first), run[0].strip()


def pack_documents(docs: DataFrame, key: str = "doc_id", text: str = "text",
                   costs: Mapping[int, int] = SEQUENCE_COSTS) -> DataFrame:
    """Training sequences that hold every word of ``docs`` once.

    A document longer than the longest sequence is cut into pieces.  Each row gives
    the permitted length, the words used, the pieces in order and their
    text, one piece per paragraph.  Documents without words are in no sequence;
    NULL keys and repeated rows are packed like any other.  Tasks pack their own rows, so
    nothing is shuffled; every ``PACK_BYTES`` of text leaves at most one
    poorly filled sequence.
    """
    costs, longest = dict(costs), max(costs)

    def rows(pieces: list[tuple], name: str) -> pa.RecordBatch:
        packed = pack([n for _, _, n, _ in pieces], costs)
        out = []
        for number, (capacity, members) in enumerate(packed):
            chosen = [pieces[p] for p in members]
            out.append({
                "sequence_id": f"{name}-{number}", "capacity": capacity,
                "n_words": sum(n for _, _, n, _ in chosen),
                "members": [{"doc_id": k, "first_word": f, "n_words": n}
                            for k, f, n, _ in chosen],
                "text": "\n\n".join(t for *_, t in chosen)})
        return pa.RecordBatch.from_pylist(out, schema=_SCHEMA)

    def pack_rows(batches):
        waiting, held, name = [], 0, ""
        for batch in batches:
            for row, doc, body in zip(*batch.columns):
                name = name or str(row.as_py())
                body = body.as_py() or ""
                waiting += [(doc.as_py(), *piece) for piece in pieces_of(body, longest)]
                held += len(body)
                if held >= PACK_BYTES:
                    yield rows(waiting, name)
                    waiting, held, name = [], 0, ""
        if waiting:
            yield rows(waiting, name)

    numbered = docs.select(F.monotonically_increasing_id().alias("_row"),
                           F.col(key).cast("long").alias("_key"), F.col(text).alias("_text"))
    return numbered.mapInArrow(
        pack_rows, "sequence_id string, capacity int, n_words int, members "
                   "array<struct<doc_id:bigint,first_word:bigint,n_words:bigint>>, text string")


def pack_all(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"))
