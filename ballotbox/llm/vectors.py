"""Vectors as integers, and sums of matrices over all of them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BATCH = 4096


def finite(column: str) -> Column:
    """Whether an array is there and holds neither nulls nor non-finite numbers."""
    return F.expr(f"{column} is not null and forall({column}, x -> x is not null and x - x = 0)")


def integers(vectors: DataFrame, scale: int, offset: int, most: int) -> DataFrame:
    """``vec_id`` and ``x``, the entries as floor(scale * entry) + offset, of finite vectors.

    Products beyond ``most`` in size, far outside the range of embeddings, count as ``most``.
    """
    value = F.transform(F.col("embedding").cast("array<double>"), lambda c: F.floor(
        F.greatest(F.least(c * scale, F.lit(float(most))), F.lit(float(-most)))) + offset)
    return vectors.where(finite("embedding")).select("vec_id", value.alias("x"))


def matrix(batch: pa.RecordBatch, width: int) -> np.ndarray:
    """The vectors ``x`` of a batch, one a row."""
    return batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches so that work on one stays small."""
    for batch in batches:
        for begin in range(0, batch.num_rows, BATCH):
            yield batch.slice(begin, BATCH)


def summed(rows: DataFrame, width: int, shape: tuple[int, int],
           work: Callable[[np.ndarray], np.ndarray], whole: bool = False) -> np.ndarray:
    """The sum of the matrices of ``shape`` that ``work`` makes of all vectors ``x`` of ``rows``.

    Each task adds up its own before the shuffle, so the driver gets a single matrix. With
    ``whole`` the sums are of integers, and exact.
    """
    kind, dtype = ("long", np.int64) if whole else ("double", np.float64)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, dtype)
        for batch in parts(batches):
            total += work(matrix(batch, width))
        place = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total.ravel()[place])], ["place", "value"])

    found = (rows.select("x").mapInArrow(add, f"place long, value {kind}")
             .groupBy("place").agg(F.sum("value").alias("value")).toArrow())
    total = np.zeros(shape, dtype)
    total.ravel()[found.column("place").to_numpy()] = found.column("value").to_numpy()
    return total
