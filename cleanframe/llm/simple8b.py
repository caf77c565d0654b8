"""Unsigned 32-bit ids packed into 64-bit words, decoded with numpy.

The top four bits of a word say how many ids it holds and how many bits each
has; as many ids as fit share a word.  A field with all bits set is an escape: its id stands in a
list of its own, so that one large id does not widen its neighbours.  Ids are packed in
blocks, and a table holds the first word and escape of each, so any block can be decoded alone.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BLOCK = 1024   # ids

# Ids per word and bits per id, by selector.
FIELDS = [(60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12),
          (4, 15), (3, 20), (2, 30), (1, 60)]
_COUNT = np.array([count for count, _ in FIELDS])
_LIMITS = (np.uint64(1) << np.arange(1, 33, dtype=np.uint64)) - np.uint64(1)
# How many ids share a word if one of them has so many bits.
_SHARING = np.array([max(count for count, width in FIELDS if width >= bits) for bits in range(34)])


@dataclass(frozen=True)
class Packed:
    """Packed ids: their number, the words, the escaped ids, and where each block begins in both."""

    n: int
    words: np.ndarray       # uint64
    escapes: np.ndarray     # uint32
    blocks: np.ndarray      # uint32, first word and first escape of each block and of the end


def _bits(ids: np.ndarray) -> np.ndarray:
    """Bits of the narrowest field that can hold each id and isn't all ones with it."""
    return np.searchsorted(_LIMITS, ids, side="right") + 1


def _escaped(bits: np.ndarray) -> np.ndarray:
    """Which ids of each row cost less as escapes, given the bits of all of them.

    The word of a wide id has few fields, and its neighbours there need only the bits
    that are usual in the row.  Where that wastes more than an escape takes, the id escapes.
    """
    usual = np.median(bits, axis=1)[:, None]
    return 60 - _SHARING[bits] * usual > 32


def pack(ids: np.ndarray) -> Packed:
    """Pack ids in their order."""
    n, most = len(ids), max(count for count, _ in FIELDS)
    rows = -(-n // BLOCK)
    values = np.zeros((rows, BLOCK), np.uint64)
    values.ravel()[:n] = ids
    bits = _bits(values)
    escaped = _escaped(bits)
    escaped.ravel()[n:] = False
    bits[escaped] = 1
    bits.ravel()[n:] = 0
    at = np.arange(BLOCK, dtype=np.int32)
    choice = np.empty((rows, BLOCK), np.int8)
    for selector in reversed(range(len(FIELDS))):
        count, width = FIELDS[selector]
        wide = np.where(bits > width, at, np.int32(BLOCK + most))
        until = np.minimum.accumulate(wide[:, ::-1], axis=1)[:, ::-1]
        choice[until - at >= count] = selector
    # All blocks are cut into words side by side.
    place, cuts = np.zeros(rows, np.int64), []
    left = np.arange(rows)
    while len(left):
        cuts.append(left * BLOCK + place[left])
        place[left] += _COUNT[choice[left, place[left]]]
        left = left[place[left] < BLOCK]
    starts = np.sort(np.concatenate(cuts)) if cuts else np.zeros(0, np.int64)
    starts = starts[starts < n]
    chosen = choice.ravel()[starts]
    words = chosen.astype(np.uint64) << np.uint64(60)
    padded = np.zeros((rows, BLOCK + most), np.uint64)
    padded[:, :BLOCK] = values
    marks = np.zeros((rows, BLOCK + most), bool)
    marks[:, :BLOCK] = escaped
    row, column = np.divmod(starts, BLOCK)
    for selector in np.unique(chosen).tolist():
        count, width = FIELDS[selector]
        mine = np.flatnonzero(chosen == selector)
        fields = (row[mine, None], column[mine, None] + np.arange(count))
        found = np.where(marks[fields], np.uint64((1 << width) - 1), padded[fields])
        words[mine] |= np.bitwise_or.reduce(
            found << (np.arange(count, dtype=np.uint64) * np.uint64(width)), axis=1)
    edges = np.arange(rows + 1)
    blocks = np.stack([np.searchsorted(row, edges),
                       np.concatenate([[0], np.cumsum(escaped.sum(axis=1))])], axis=1)
    return Packed(n, words, values[escaped].astype(np.uint32), blocks.astype(np.uint32))


def unpack(packed: Packed, first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids of blocks ``first`` up to ``last``, or of all."""
    last = len(packed.blocks) - 1 if last is None else last
    rows = last - first
    if rows <= 0:
        return np.zeros(0, np.uint32)
    (word, escape), (word_end, escape_end) = packed.blocks[[first, last]].tolist()
    words = packed.words[word:word_end]
    selector = (words >> np.uint64(60)).astype(np.int64)
    row = np.repeat(np.arange(rows), np.diff(packed.blocks[first:last + 1, 0].astype(np.int64)))
    before = np.cumsum(_COUNT[selector]) - _COUNT[selector]
    column = before - before[packed.blocks[first:last, 0].astype(np.int64) - word][row]
    ids = np.zeros((rows, BLOCK + int(_COUNT.max())), np.uint32)
    marks = np.zeros(ids.shape, bool)
    for kind in np.unique(selector).tolist():
        count, width = FIELDS[kind]
        mine = np.flatnonzero(selector == kind)
        full = np.uint64((1 << width) - 1)
        found = words[mine, None] >> (np.arange(count, dtype=np.uint64) * np.uint64(width)) & full
        fields = (row[mine, None], column[mine, None] + np.arange(count))
        ids[fields] = found
        marks[fields] = found == full
    ids, marks = ids[:, :BLOCK].ravel(), marks[:, :BLOCK].ravel()
    ids[marks] = packed.escapes[escape:escape_end]
    return ids[:packed.n - first * BLOCK]
