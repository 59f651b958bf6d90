"""A Bloom filter over 64-bit hashes, filled by Spark and sized by their number.

The filter is cut into blocks, and both bits of a hash lie in one, so that tasks fill whole
blocks and the driver only puts them side by side.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A block has 2 ** 19 bits (64 KB) and a filter at most 2 ** 13 blocks (512 MB).  With more
# hashes than that is meant for, a filter lets more others through but still knows all its own.
BLOCK_BITS = 19
MOST_BLOCKS = 1 << 13
BITS_PER_HASH = 16


def n_blocks(hashes: int) -> int:
    """The number of blocks, a power of two, for so many distinct hashes."""
    needed = 1
    while needed < MOST_BLOCKS and needed << BLOCK_BITS < hashes * BITS_PER_HASH:
        needed *= 2
    return needed


def _places(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two bits of each hash in its block; the lowest 13 bits name the block."""
    mask = (1 << BLOCK_BITS) - 1
    return hashes >> 13 & mask, hashes >> 32 & mask


def _block(table: pa.Table) -> pa.Table:
    bits = np.zeros(1 << BLOCK_BITS, bool)
    for places in _places(table.column("hash").to_numpy()):
        bits[places] = True
    return pa.table({"block": table.column("block")[:1], "bits": pa.array([np.packbits(bits).tobytes()])})


def hash_filter(hashes: DataFrame) -> np.ndarray:
    """The filter, one row per block, of the only column (long, distinct) of ``hashes``.

    ``hashes`` is read twice, to count and to fill.
    """
    blocks = n_blocks(hashes.count())
    named = hashes.toDF("hash").withColumn("block", F.col("hash").bitwiseAND(F.lit(blocks - 1)))
    filled = np.zeros((blocks, 1 << BLOCK_BITS - 3), np.uint8)
    for row in named.groupBy("block").applyInArrow(_block, "block long, bits binary").toLocalIterator():
        filled[row.block] = np.frombuffer(row.bits, np.uint8)
    return filled


def may_contain(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the (signed) ``hashes`` the filter lets through."""
    block, found = hashes & (len(known) - 1), np.ones(len(hashes), bool)
    for places in _places(hashes):
        found &= (known[block, places >> 3] >> (7 - (places & 7)).astype(np.uint8) & 1).astype(bool)
    return found
