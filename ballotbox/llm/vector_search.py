"""Approximate nearest neighbours by a hash-prefix forest.

Each tree gives a vector a long string of bits, one per random hyperplane, and keeps the
strings in a sorted array. A query descends each array to the vectors that share its longest
prefix, then all trees ascend together, one bit at a time, and every step adds the vectors
under the shorter prefixes, until enough have been gathered to be compared exactly.

Vectors are dealt into blocks of bounded size with a forest each; queries visit all blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BITS = 32


class PrefixForest:
    """Sorted arrays of bit strings over some vectors, one array per tree."""

    def __init__(self, vectors: np.ndarray, trees: int, seed: int):
        self.planes = np.random.default_rng(seed).standard_normal((vectors.shape[1], trees * BITS))
        hashes = self.hashes(vectors)
        self.order = np.argsort(hashes, axis=1, kind="stable").astype(np.int32)
        self.sorted = np.take_along_axis(hashes, self.order, axis=1)

    def hashes(self, vectors: np.ndarray) -> np.ndarray:
        """The bit string of each vector in each tree; the first plane gives the highest bit."""
        found = []
        for part in np.array_split(vectors, -(-len(vectors) // 2048)):
            bits = (part @ self.planes > 0).reshape(len(part), -1, BITS)
            found.append(np.packbits(bits, axis=2).view(">u4")[:, :, 0].T.astype(np.uint32))
        return np.concatenate(found, axis=1)

    def candidates(self, strings: np.ndarray, least: int) -> Iterator[np.ndarray]:
        """For each query, mark ``least`` vectors or more that share the longest prefixes with it.

        ``strings`` has a row for each tree and a column for each query. All trees ascend
        together from the longest prefix that any vector shares to ever shorter ones.
        """
        spans: dict[int, tuple[np.ndarray, np.ndarray]] = {}

        def under(length: int) -> tuple[np.ndarray, np.ndarray]:
            """Where the vectors under each query's prefix begin and end in each tree."""
            if length not in spans:
                rest = np.uint32((1 << BITS - length) - 1)
                pairs = [(keys.searchsorted(own & ~rest), keys.searchsorted(own | rest, "right"))
                         for keys, own in zip(self.sorted, strings)]
                spans[length] = tuple(np.array(side) for side in zip(*pairs))
            return spans[length]

        for query in range(strings.shape[1]):
            marked = np.zeros(self.order.shape[1], bool)
            for length in range(BITS, -1, -1):
                begin, end = (side[:, query] for side in under(length))
                if length and (end - begin).sum() < least:
                    continue  # all trees together have too few
                for number, order in enumerate(self.order):
                    marked[order[begin[number]:end[number]]] = True
                    if number % 8 == 7 and np.count_nonzero(marked) >= least:
                        break
                if np.count_nonzero(marked) >= least:
                    break
            yield marked


def nearest(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
            most: int, share: float, trees: int, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query id, vector id and inner product of the ``most`` best candidates of each query."""
    forest = PrefixForest(vectors, trees, seed)
    least = max(50 * most, int(share * len(ids)))
    # Single precision ranks the candidates, unless products would overflow it; the best are scored exactly.
    largest = max(np.abs(vectors).max(initial=0), np.abs(queries).max(initial=0))
    kind = np.float32 if largest < 1e15 else np.float64
    rough = vectors.astype(kind)
    found: tuple[list, list, list] = ([], [], [])
    for number, marked in enumerate(forest.candidates(forest.hashes(queries), least)):
        query = queries[number]
        at = np.flatnonzero(marked & (ids != query_ids[number]))
        if len(at) > most:
            scores = rough[at] @ query.astype(kind)
            last = np.partition(scores, len(at) - most)[len(at) - most]
            at = at[scores >= last - 1e-4 * max(1.0, abs(float(last)))]
        scores = (vectors[at] * query).sum(axis=1)
        order = np.lexsort((ids[at], -scores))[:most]
        at, scores = at[order], scores[order]
        found[0].append(np.full(len(at), query_ids[number]))
        found[1].append(ids[at])
        found[2].append(scores)
    return tuple(np.concatenate(part) if part else np.zeros(0) for part in found)


def search(vectors: DataFrame, queries: DataFrame, most: int = 20, share: float = 0.5,
           trees: int = 64, block: int = 20_000, seed: int = 1) -> DataFrame:
    """The ``most`` nearest vectors found for each query, by largest inner product.

    Both tables have ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``; ties go to the smaller id, and a query never finds its own id.
    Vectors that are null, zero, of another length than most, or that hold a null or
    non-finite component take no part, nor do null ids; of repeated ids each row counts.
    ``share`` of a block's vectors, and 50 times ``most`` at least, are compared with a query; more trees and a larger share
    find more of the true neighbours. ``block`` bounds the vectors and queries of a task.
    """
    def usable(rows: DataFrame) -> DataFrame:
        value = F.col("embedding").cast("array<double>")
        return (rows.select(F.col("vec_id").cast("long"), value.alias("embedding"))
                .where("vec_id is not null and size(embedding) > 0 and exists(embedding, x -> x <> 0) and "
                       "forall(embedding, x -> x is not null and x - x = 0)"))

    vectors, queries = usable(vectors), usable(queries)
    sizes = (vectors.groupBy(F.size("embedding").alias("n")).count()
             .orderBy(F.desc("count"), "n").collect())
    width, count = (sizes[0].n, sizes[0]["count"]) if sizes else (0, 0)
    queries = queries.where(F.size("embedding") == width)
    blocks, slices = max(1, -(-count // block)), max(1, -(-queries.count() // block))
    dealt = (vectors.where(F.size("embedding") == width)
             .withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
             .withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1)))))
    asked = (queries.withColumn("slice", F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(slices)).cast("int"))
             .withColumn("block", F.explode(
                 F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>"))))

    def matrix(table: pa.Table) -> np.ndarray:
        flat = table.column("embedding").combine_chunks().flatten()
        return flat.to_numpy(zero_copy_only=False).reshape(-1, width)

    def find(rows: pa.Table, own: pa.Table) -> pa.Table:
        if not len(rows) or not len(own):
            found = (np.zeros(0),) * 3
        else:
            found = nearest(rows.column("vec_id").to_numpy(), matrix(rows),
                            own.column("vec_id").to_numpy(), matrix(own), most, share, trees, seed)
        kinds = (pa.int64(), pa.int64(), pa.float64())
        return pa.table([pa.array(x, k) for x, k in zip(found, kinds)], ["query_id", "vec_id", "score"])

    found = (dealt.groupBy("block", "slice").cogroup(asked.groupBy("block", "slice"))
             .applyInArrow(find, "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (found.withColumn("rank", rank).where(F.col("rank") <= most)
            .select("query_id", "rank", "vec_id", "score"))
