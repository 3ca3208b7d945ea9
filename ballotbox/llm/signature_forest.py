"""Near copies by a forest of sorted MinHash signatures.

Each tree of the forest keeps all signatures in another order: the bytes are turned round, so
that every order begins with other hash values. Similar documents share long prefixes in some
orders and stand next to each other there. A document's candidates are the neighbours with the
longest common prefixes; in a crowded region these are deep, in a sparse one shallow. Whole
signatures weed out most chance neighbours, and full sets confirm the rest.

Signatures are range-partitioned by their whole order, so however many documents begin alike,
several tasks share them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotbox.llm.bloom import build_filter, may_hold
from ballotbox.llm.components import components
from ballotbox.llm.jaccard_join import set_key, text_sets
from ballotbox.llm.tables import stored

VALUES = 64  # hash values of a signature, a byte each
DEPTH = 4  # leading values that neighbours have in common at least
ORDERS = VALUES // DEPTH
NEAR, FAR = 24, 100  # neighbours before a row that are looked at, first and once groups are known
_FACTORS = np.random.default_rng(7).integers(1, 1 << 63, (2, VALUES), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """A row of bytes for each non-empty set; two rows agree in as many as their sets are similar."""
    flat = np.concatenate(sets)
    first = np.cumsum([0, *(len(own) for own in sets[:-1])])
    found = np.empty((len(sets), VALUES), np.uint8)
    for k in range(VALUES):
        least = np.minimum.reduceat((flat ^ _FACTORS[0, k]) * _FACTORS[1, k], first)
        found[:, k] = (least >> np.uint64(24)).astype(np.uint8)
    return found


def least_agreement(percent: int) -> int:
    """How many values agree for all but one in 100,000 pairs of sets with this similarity."""
    share = percent / 100
    return math.floor(VALUES * share - 4.5 * math.sqrt(VALUES * share * (1 - share)))


def neighbours(tree: np.ndarray, path: np.ndarray, group: np.ndarray, reach: int,
               least: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of alike rows of different groups, nearest ones first, in sorted rows."""
    place = np.arange(len(tree))
    apart = np.ones(len(tree), bool)
    apart[1:] = (tree[1:] != tree[:-1]) | (path[1:, :DEPTH] != path[:-1, :DEPTH]).any(axis=1)
    start = np.maximum.accumulate(np.where(apart, place, 0))
    for back in range(1, reach + 1):
        row = np.flatnonzero(place - back >= start)
        if not len(row):
            break
        row = row[group[row] != group[row - back]]
        row = row[(path[row] == path[row - back]).sum(axis=1) >= least]
        yield row, row - back


def _windows(batches: Iterator[pa.RecordBatch], reach: int) -> Iterator[tuple[pa.Table, tuple, int]]:
    """Each batch with the last rows before it, its columns as arrays, and how many were seen."""
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        seen = len(last) if last else 0
        rows = pa.Table.from_batches([batch])
        rows = (pa.concat_tables([last, rows]) if last else rows).combine_chunks()
        path = rows.column("path").combine_chunks().cast(pa.binary(VALUES))
        path = np.frombuffer(path.buffers()[1], np.uint8).reshape(-1, VALUES)[path.offset:][:len(path)]
        yield rows, (rows.column("tree").to_numpy(), path, rows.column("part_of").to_numpy()), seen
        last = rows.slice(max(0, len(rows) - reach))


def _sorted(rows: DataFrame) -> DataFrame:
    """Rows with ``signature`` in the order of each ``tree``."""
    turned = F.concat(F.expr(f"substring(signature, 1 + {DEPTH} * tree)"),
                      F.expr(f"substring(signature, 1, {DEPTH} * tree)"))
    return (rows.withColumn("path", turned).drop("signature")
            .repartitionByRange("tree", "path", "own").sortWithinPartitions("tree", "path", "own"))


def candidates(signed: DataFrame, percent: int, reach: int) -> DataFrame:
    """``tree`` and ``own`` of sets with an alike neighbour there that isn't ``part_of`` the same."""
    least = least_agreement(percent)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, columns, _ in _windows(batches, reach):
            found = [place for pair in neighbours(*columns, reach, least) for place in pair]
            if found:
                place = pa.array(np.unique(np.concatenate(found)))
                yield rows.select(["tree", "own"]).take(place).combine_chunks().to_batches()[0] \
                    if len(place) else pa.RecordBatch.from_pylist([], rows.select(["tree", "own"]).schema)

    trees = F.explode(F.sequence(F.lit(0), F.lit(ORDERS - 1)))
    return _sorted(signed.withColumn("tree", trees)).mapInArrow(find, "tree int, own long").distinct()


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets share ``percent`` % of their union."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    both = np.sort(np.concatenate([a, b]), kind="stable")
    shared = np.count_nonzero(both[1:] == both[:-1])
    return 100 * shared >= percent * (len(both) - shared)


def confirmed(rows: DataFrame, percent: int, reach: int) -> DataFrame:
    """Links ``a``, ``b`` between alike neighbours whose full sets, ``members``, are similar.

    Neighbours already connected through others aren't compared.
    """
    least = least_agreement(percent)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        joined: dict[int, int] = {}

        def group(of: int) -> int:
            while of in joined:
                of = joined[of]
            return of

        for rows, columns, seen in _windows(batches, reach):
            own, members, links = rows.column("own").to_pylist(), rows.column("members"), []
            for later, earlier in neighbours(*columns, reach, least):
                for i, j in zip(later.tolist(), earlier.tolist()):
                    a, b = group(int(columns[2][i])), group(int(columns[2][j]))
                    if i >= seen and a != b and similar(
                            *(np.frombuffer(members[k].as_buffer(), np.uint64) for k in (i, j)), percent):
                        joined[max(a, b)] = min(a, b)
                        links.append((own[i], own[j]))
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*links)], ["a", "b"])

    return _sorted(rows).mapInArrow(compare, "a long, b long")


def near_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group the rows of ``docs`` (``doc_id``, ``text``) that near copies connect.

    A document's set has its distinct runs of ``width`` lower-cased (A-Z) words, or its whole
    sequence if it has fewer; two sets link if they share ``percent`` % of their union. Returns
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id reachable by links) and
    ``kept`` (whether that is the row's own). A text without words, or null, links with nothing;
    a null id is never the smallest and is kept only alone; each repeated row gets a row. Other
    columns don't matter.

    About 1 in 50,000 pairs just at ``percent`` are missed by all orders; more similar ones are
    missed less often, and a document with several near copies needs only one of its links.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # copies within a task's rows are signed once
        for batch, sets in text_sets(batches, width):
            keys = [set_key(own) if len(own) else None for own in sets]
            new = [k for k, key in enumerate(keys) if key is not None and not (key in seen or seen.add(key))]
            signed: list[bytes | None] = [None] * len(sets)
            for k, row in zip(new, signatures([sets[k] for k in new]) if new else ()):
                signed[k] = row.tobytes()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(own) for own in sets], pa.int64()),
                 pa.array(keys, pa.int64()), pa.array(signed, pa.binary())],
                ["doc_id", "n_shingles", "own", "signature"])

    rows = stored(docs.mapInArrow(sign, "doc_id long, n_shingles long, own long, signature binary"), "signatures")
    signed = (rows.where("signature is not null").groupBy("own").agg(F.min("signature").alias("signature"))
              .withColumn("part_of", F.col("own")))
    near = stored(candidates(signed, percent, NEAR), "forest-neighbours")
    wanted = near.select("own").distinct()
    held = docs.sparkSession.sparkContext.broadcast(build_filter(wanted.withColumnRenamed("own", "key")))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for _, sets in text_sets(batches, width):
            keys = np.array([set_key(own) if len(own) else 0 for own in sets], np.int64)
            new = [k for k in np.flatnonzero(may_hold(held.value, keys)).tolist()
                   if len(sets[k]) and not (int(keys[k]) in seen or seen.add(int(keys[k])))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[new]), pa.array([sets[k].tobytes() for k in new], pa.binary())],
                ["own", "members"])

    members = stored(docs.select("text").mapInArrow(fetch, "own long, members binary")
                     .join(wanted, "own", "left_semi").dropDuplicates(["own"]), "full-sets")
    signed = stored(signed.join(wanted, "own", "left_semi"), "near-signatures")
    # Two orders connect most of each large group; all orders then look only between groups.
    first = near.where("tree < 2").join(signed, "own").join(members, "own")
    links = stored(confirmed(first, percent, NEAR), "links")
    groups = components(links).toDF("own", "component")
    signed = stored(signed.join(groups, "own", "left").select(
        "own", "signature", F.coalesce("component", "own").alias("part_of")), "near-groups")
    left = candidates(signed, percent, FAR)
    more = confirmed(left.join(signed, "own").join(members, "own"), percent, FAR)
    groups = components(links.unionByName(more)).toDF("own", "component")
    named = stored(rows.where("own is not null").join(groups, "own", "left")
                   .groupBy("own", F.coalesce("component", "own").alias("component"))
                   .agg(F.min("doc_id").alias("least")), "set-groups")
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    named = stored(named.join(least, "component").select("own", "component_id"), "set-names")
    return (rows.join(named, "own", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
