"""A blocked Bloom filter of 64-bit keys: each key lies in one block of 256 bits.

The filter has a fixed largest size, so it can be sent to all tasks however many keys it holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_WORDS = 8
BLOCK = ", ".join(f"w{k} long" for k in range(BLOCK_WORDS))
# One odd multiplier per 32-bit word of a block; each picks the bit to set there.
SALTS = np.array([0x47B6137B, 0x44974D91, 0x8824AD5B, 0xA2B7289D,
                  0x705495C7, 0x2DF1424B, 0x9EFC4947, 0x5C6BFB31], np.uint32)


def _bits(keys: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The block of each key and its bit in each word of the block."""
    keys = keys.view(np.uint64)
    places = (keys.astype(np.uint32)[:, None] * SALTS) >> np.uint32(27)
    return (keys >> np.uint64(32)) % np.uint64(blocks), np.uint32(1) << places


def build_filter(keys: DataFrame, most_bytes: int = 32 << 20) -> np.ndarray:
    """A blocked Bloom filter of the column ``key``: 16 bits a key, ``most_bytes`` at most."""
    blocks = int(min(most_bytes // 32, max(8, keys.count() // 16)))

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block, bits = _bits(batch.column("key").to_numpy(), blocks)
            columns = [pa.array(block.astype(np.int64))]
            columns += [pa.array(bits[:, k].astype(np.int64)) for k in range(BLOCK_WORDS)]
            yield pa.RecordBatch.from_arrays(columns, ["block", *(f"w{k}" for k in range(BLOCK_WORDS))])

    filled = (keys.select("key").mapInArrow(fill, f"block long, {BLOCK}").groupBy("block")
              .agg(*(F.bit_or(f"w{k}").alias(f"w{k}") for k in range(BLOCK_WORDS))).toArrow())
    table = np.zeros((blocks, BLOCK_WORDS), np.uint32)
    for k in range(BLOCK_WORDS):
        table[filled.column("block").to_numpy(), k] = filled.column(f"w{k}").to_numpy()
    return table


def may_hold(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the filter may hold each key; never False for a key that it holds."""
    block, bits = _bits(keys, len(table))
    return ((table[block.astype(np.int64)] & bits) == bits).all(axis=1)


def possible_hits(rows: DataFrame, table: np.ndarray) -> DataFrame:
    """Keep of each array ``keys`` those that the filter may hold."""
    shared = rows.sparkSession.sparkContext.broadcast(table)
    at = rows.columns.index("keys")

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(at)
            sizes, flat = keys.value_lengths().to_numpy(zero_copy_only=False), keys.flatten()
            hit = may_hold(shared.value, flat.to_numpy())
            ends = np.concatenate([[0], np.cumsum(hit)])[np.concatenate([[0], np.cumsum(sizes)])]
            held = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat.filter(pa.array(hit)))
            yield batch.set_column(at, "keys", held)

    return rows.mapInArrow(probe, rows.schema)
