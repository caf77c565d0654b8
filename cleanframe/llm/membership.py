"""A bitmap of hashes, to leave out rows early inside a task.

A hash that was added is always recognised.  A few others are too, so whatever passes
still has to be joined or counted exactly; the bitmap only keeps most other rows
out of the shuffle.  It has about 16 bits per hash, up to a size that every task
can hold; beyond 67 million hashes it lets more and more others pass.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize

LEAST_BITS = 1 << 20
MOST_BITS = 1 << 30   # 128 MB


def bitmap_of(hashes: DataFrame, column: str) -> np.ndarray:
    """Bitmap of a column of 64-bit hashes, built where the rows are.

    The hashes are stored first, as they are read twice: to count and to build.
    """
    hashes = materialize(hashes.select(column), "hashes")
    bits = min(max(1 << (16 * hashes.count()).bit_length(), LEAST_BITS), MOST_BITS)
    bit = F.col(column).bitwiseAND(F.lit(bits - 1)) + 1
    parts = (hashes.select(bit.alias("bit")).distinct()
             .groupBy(F.bitmap_bucket_number("bit").alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")))
    found = np.zeros(bits // 8, dtype=np.uint8)
    for row in parts.toLocalIterator():
        begin = (row["part"] - 1) * len(row["bits"])
        found[begin:begin + len(row["bits"])] = np.frombuffer(row["bits"], dtype=np.uint8)
    return found


def may_hold(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """For each unsigned hash, whether it may have been added."""
    bit = hashes & np.uint64(8 * len(bitmap) - 1)
    return (bitmap[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1
