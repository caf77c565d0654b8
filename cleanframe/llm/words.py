"""Words of many texts at once, as 64-bit hashes computed with numpy.

A word is a maximal run of bytes other than ASCII white space; A-Z count as
a-z.  Texts are handled as UTF-8 bytes, a few megabytes at a time, so the
memory of a task does not depend on the length or number of its texts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 22   # text handed to one call of ``words_of``
_SLICE_BYTES = 1 << 17  # bytes hashed at a time: small enough for the CPU cache
_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)
_BYTE_VALUE = mix(_LOWER + np.uint64(1))


def separators(*ranges: tuple[int, int]) -> np.ndarray:
    """Which of the 256 bytes stand between words, from inclusive ranges of them."""
    found = np.zeros(256, dtype=bool)
    for low, high in ranges:
        found[low:high + 1] = True
    return found


_IS_SPACE = separators((9, 13), (32, 32))


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self):
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            size = 1 << max(17, (n - 1).bit_length())
            self.up = self._grow(_BASE, size)
            self.down = self._grow(pow(_BASE, -1, 1 << 64), size)
        return self.up[:n], self.down[:n]

    @staticmethod
    def _grow(base: int, size: int) -> np.ndarray:
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        return np.cumprod(steps, dtype=np.uint64)


_POWERS = _Powers()


def hash_runs(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for every pair, the same wherever the run stands."""
    up, down = _POWERS.get(len(values) + 1)
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[:-1], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def _hash_slice(data: np.ndarray, prefixes: tuple[int, ...], between: np.ndarray):
    """Start and end offsets of the words of ``data`` and their hashes, one array per length wanted."""
    space = np.ones(len(data) + 2, dtype=np.int8)
    space[1:-1] = between[data]
    edge = np.diff(space)
    starts, ends = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
    up, down = _POWERS.get(len(data))
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUE[data] * up, out=total[1:])
    hashes = []
    for length in (0, *prefixes):
        stop = np.minimum(starts + length, ends) if length else ends
        hashes.append(mix((total[stop] - total[starts]) * down[starts] + np.uint64(length)))
    return starts, ends, hashes


def find_words(data: np.ndarray, between: np.ndarray = _IS_SPACE, prefixes: tuple[int, ...] = ()):
    """``(starts, ends, hashes)`` of the words of ``data``, which must end with a separator."""
    starts, ends, hashes, at = [], [], [], 0
    while at < len(data):
        stop = min(at + _SLICE_BYTES, len(data))
        while stop < len(data) and not between[data[stop - 1]]:  # end on a separator
            ahead = np.flatnonzero(between[data[stop:stop + _SLICE_BYTES]])
            stop = stop + int(ahead[0]) + 1 if len(ahead) else min(stop + _SLICE_BYTES, len(data))
        begins, stops, values = _hash_slice(data[at:stop], prefixes, between)
        starts.append(begins + at)
        ends.append(stops + at)
        hashes.append(values)
        at = stop
    return np.concatenate(starts), np.concatenate(ends), [np.concatenate(h) for h in zip(*hashes)]


def words_of(texts: list[bytes], prefixes: tuple[int, ...] = ()):
    """Hashes of all words of ``texts`` in order, and where each text's words begin.

    Returns ``(hashes, bounds)``: the words of text i are ``hashes[k][bounds[i]:bounds[i+1]]``,
    with ``hashes[0]`` over whole words and one further array per entry of
    ``prefixes`` over the first so many bytes of each word.
    """
    starts, _, hashes = find_words(join_texts(texts), prefixes=prefixes)
    return hashes, bounds_of(texts, starts)


def join_texts(texts: list[bytes]) -> np.ndarray:
    """The bytes of all texts, each followed by a line break."""
    return np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)


def bounds_of(texts: list[bytes], starts: np.ndarray) -> np.ndarray:
    """Number of the first word of each joined text, and of all words."""
    return np.searchsorted(starts, np.cumsum([0] + [len(t) + 1 for t in texts]))


def shingle_sets(words: np.ndarray, bounds: np.ndarray, size: int) -> list[np.ndarray]:
    """For each text, the distinct hashes of every ``size`` consecutive words, ascending.

    A text of fewer words is one shingle as a whole; one without words has none.
    """
    runs = np.full(len(words), size, dtype=np.uint64)
    factor = 1
    for i in range(min(size, len(words))):
        factor = factor * _BASE % (1 << 64)
        runs[:len(runs) - i] += words[i:] * np.uint64(factor)
    runs = mix(runs)
    sets = []
    for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if end - begin >= size:
            found = np.sort(runs[begin:end - size + 1])
            keep = np.empty(len(found), dtype=bool)
            keep[0] = True
            np.not_equal(found[1:], found[:-1], out=keep[1:])
            sets.append(found[keep])
        elif end > begin:
            whole = np.uint64(end - begin)
            for word in words[begin:end]:
                whole = mix(np.array([whole], dtype=np.uint64) * np.uint64(_BASE) + word)[0]
            sets.append(np.array([whole], dtype=np.uint64))
        else:
            sets.append(words[:0])
    return sets


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES,
                packed: bool = False) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive rows of a string column as UTF-8, about ``limit`` bytes at a time.

    Yields the first row's number and the texts; NULL reads as empty.  A text
    longer than the limit comes alone.  ``packed`` texts were compressed with zlib.
    """
    column = column.cast(pa.binary())
    first, size, texts = 0, 0, []
    for row, value in enumerate(column):
        text = value.as_py() or b""
        if packed:
            text = zlib.decompress(text)
        if texts and size + len(text) > limit:
            yield first, texts
            first, size, texts = row, 0, []
        texts.append(text)
        size += len(text)
    if texts:
        yield first, texts
