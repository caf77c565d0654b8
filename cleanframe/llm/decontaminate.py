"""Benchmark items that occur in documents, up to a few edits.

An item may differ from the text by an error budget of single-character
edits.  Cut into one piece more than that budget, an item within the budget
leaves at least one piece untouched, so exact hits of pieces find every
place worth checking.  Myers' bit-parallel algorithm then measures the edit
distance between the item and the text around the hit.

Texts are compared in lower case with every run of white space as one space.
Items of a few words must occur exactly, and not inside longer words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ERROR_RATE = 0.06      # edits allowed per character of an item
LEAST_CHARS = 25       # shorter items allow no edits and count only as whole words
BLOCK_BYTES = 4 << 20  # item text that one scan of the documents looks for

_FOUND = pa.list_(pa.struct([("item_id", pa.int64()), ("distance", pa.int32())]))


def normalize(text: str | None) -> str:
    return " ".join((text or "").lower().split())


@dataclass(frozen=True)
class Item:
    item_id: int
    text: str

    @property
    def budget(self) -> int:
        return int(len(self.text) * ERROR_RATE) if len(self.text) >= LEAST_CHARS else 0

    def pieces(self) -> Iterator[tuple[int, str]]:
        """``budget`` + 1 pieces of nearly equal length, with their offsets."""
        n = self.budget + 1
        cuts = [len(self.text) * i // n for i in range(n + 1)]
        return ((a, self.text[a:b]) for a, b in zip(cuts, cuts[1:]))


def best_distance(pattern: str, text: str, most: int) -> int | None:
    """Least edit distance between ``pattern`` and any part of ``text``, if at most ``most``.

    One column of the distance table is held as two bit vectors, of rows
    that are one more and one less than the row above; each character of the text updates
    all rows at once.
    """
    size = len(pattern)
    full, top = (1 << size) - 1, 1 << (size - 1)
    rows: dict[str, int] = defaultdict(int)
    for i, char in enumerate(pattern):
        rows[char] |= 1 << i
    more, less, distance, best = full, 0, size, size
    for char in text:
        equal = rows.get(char, 0)
        diagonal = (((equal & more) + more) ^ more) | equal | less
        right_more = less | ~(diagonal | more) & full
        right_less = more & diagonal
        if right_more & top:
            distance += 1
        elif right_less & top:
            distance -= 1
            if distance < best:
                best = distance
        right_more = right_more << 1 & full
        right_less = right_less << 1 & full
        vertical = equal | less
        more = right_less | ~(vertical | right_more) & full
        less = right_more & vertical
    return best if best <= most else None


def _automaton(items: list[Item]):
    places: dict[str, list[tuple[int, int]]] = defaultdict(list)
    for n, item in enumerate(items):
        for offset, piece in item.pieces():
            places[piece].append((n, offset))
    found = ahocorasick.Automaton()
    for piece, where in places.items():
        found.add_word(piece, (len(piece), where))
    found.make_automaton()
    return found


def inside_word(text: str, at: int) -> bool:
    """Whether a cut at ``at`` would split a word; characters of scripts without spaces are words."""
    if not 0 < at < len(text):
        return False
    pair = text[at - 1:at + 1]
    return pair.isalnum() and not any("\u3040" <= c <= "\u9fff" or c >= "\U00020000" for c in pair)


def items_in(text: str, items: list[Item], pieces) -> dict[int, int]:
    """Distance of every item found in a normalized text, by its number.

    Edits before a piece shift it by the budget at most.  The places where an item
    may start are checked in cells of budget + 1 characters, each once, with a
    window that holds every occurrence belonging to the cell.
    """
    distance: dict[int, int] = {}
    checked: set[tuple[int, int]] = set()
    for end, (size, where) in pieces.iter(text):
        for n, offset in where:
            if distance.get(n) == 0:
                continue
            item = items[n]
            start, length, budget = end + 1 - size - offset, len(item.text), item.budget
            if length < LEAST_CHARS:
                if not (inside_word(text, start) or inside_word(text, start + length)):
                    distance[n] = 0
                continue
            cell = start // (budget + 1)
            if (n, cell) in checked:
                continue
            checked.add((n, cell))
            first = cell * (budget + 1)
            window = text[max(first - budget, 0):max(first + length + 2 * budget, 0)]
            found = best_distance(item.text, window, budget)
            if found is not None and found < distance.get(n, budget + 1):
                distance[n] = found
    return distance


def find_items(text: str | Column, items: list[Item]) -> Column:
    """Array of (item_id, distance) of the items that occur in a text column."""

    def search(column: pa.Array) -> pa.Array:
        pieces = _automaton(items)
        found = []
        for value in column:
            hits = items_in(normalize(value.as_py()), items, pieces) if items else {}
            found.append([{"item_id": items[n].item_id, "distance": d}
                          for n, d in sorted(hits.items())])
        return pa.array(found, type=_FOUND)

    search.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return F.arrow_udf(search, "array<struct<item_id:bigint,distance:int>>")(text)


def item_blocks(benchmark: DataFrame) -> Iterator[list[Item]]:
    """The items in blocks of about ``BLOCK_BYTES``, each small enough for every task.

    Items without an id or without words are left out, repeated ones count once.
    """
    items = (benchmark.where("item_id is not null and text is not null")
             .select(F.col("item_id").cast("long"), "text").distinct())
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        found = [Item(r["item_id"], normalize(r["text"])) for r in rows.toLocalIterator()]
        yield sorted((i for i in found if i.text), key=lambda i: (i.item_id, i.text))


def contaminated(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """One row per document and benchmark item found in it: key, item_id, distance.

    NULL and empty texts hold no item; a repeated document is reported as
    often as it occurs.
    """
    none = docs.select(key).limit(0).selectExpr(f"`{key}`", "0L as item_id", "0 as distance")
    found = none
    for items in item_blocks(benchmark):
        hits = docs.select(key, F.explode(find_items(text, items)).alias("_hit"))
        found = found.unionByName(hits.select(key, "_hit.item_id", "_hit.distance"))
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without those in which a benchmark item occurs."""
    for items in item_blocks(benchmark):
        docs = docs.where(F.size(find_items(text, items)) == 0)
    return docs


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item in every document, with the edit distance of its best match."""
    return contaminated(spark.read.parquet(f"{folder}/documents.parquet"),
                        spark.read.parquet(f"{folder}/benchmark.parquet"))
