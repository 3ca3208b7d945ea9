"""Similarity join of documents by the Jaccard similarity of their word n-grams.

Documents with equal n-gram sets are one. The space of n-grams is cut into more parts than a
linked pair can differ in, so a linked pair has a part in common; equal parts gather sets into
candidate groups of bounded size. Each group is searched by T-occurrence with DivideSkip: short
inverted lists are merged, long ones are only asked for the candidates found, by binary search,
and pairs with the required overlap are linked. Pairs already connected are passed over, so a
large group of near copies isn't spelt out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotbox.llm.bloom import build_filter, may_hold
from ballotbox.llm.components import components
from ballotbox.llm.tables import settled, stored
from ballotbox.llm.words import hash_words, mix, shingles, slices

SPARE = 2  # up to so many empty parts needn't be compared


def set_key(own: np.ndarray) -> int:
    """A number that stands for a set of n-grams."""
    return int.from_bytes(hashlib.blake2b(own.tobytes(), digest_size=8).digest(), "little", signed=True)


def text_sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, list]]:
    for batch in slices(batches):
        yield batch, list(shingles(*hash_words(batch.column("text")), width))


@lru_cache(maxsize=100_000)
def differences(size: int, percent: int) -> tuple[int, ...]:
    """In how many n-grams linked sets can differ, for the classes of pairs with one of ``size``.

    Sizes fall into classes such that linked sets are in the same or in neighbouring ones. Sets
    whose smaller one has at most ``top`` members differ in at most top * (100 / percent - 1).
    """
    most, first = [], 1
    while first <= size:
        top = first * 100 // percent
        most.append(top * (100 - percent) // percent)
        first = top + 1
    return tuple(dict.fromkeys(most[-2:]))


def signatures(own: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, int]]:
    """Hashes of the parts of a set, and how many of them linked sets have in common at least."""
    for most in differences(len(own), percent):
        if not most:  # no difference is allowed: the whole set is the part
            yield mix(own.sum(keepdims=True)), 1
            continue
        common = 1 + most // 4
        parts = most + common + SPARE
        part = ((own >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        first = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
        sums, filled = np.add.reduceat(own, first), part[first]
        if parts - len(filled) > SPARE:  # too many empty ones to leave them out
            sums, held = np.zeros(parts, np.uint64), sums
            sums[filled.astype(np.int64)] = held
            filled = np.arange(parts, dtype=np.uint64)
        yield mix(sums + (filled + np.uint64(parts << 32)) * np.uint64(0x9E3779B97F4A7C15)), common


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link neighbours with an equal part, in rows sorted by part."""
    last = np.zeros((3, 0), np.int64)
    for batch in batches:
        rows = np.concatenate([last, np.stack([x.to_numpy() for x in batch.columns])], axis=1)
        linked = np.flatnonzero((rows[0, 1:] == rows[0, :-1]) & (rows[1, 1:] != rows[1, :-1]))
        last = rows[:, -1:]
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (rows[0, linked], rows[2, linked], rows[1, linked], rows[1, linked + 1])],
            ["part", "common", "a", "b"])


def _chained(parts: DataFrame) -> DataFrame:
    return (parts.select("part", "own", "common").repartition("part").sortWithinPartitions("part", "own")
            .mapInArrow(_chain, "part long, common long, a long, b long"))


def candidate_links(docs: DataFrame, width: int, percent: int, portions: int = 4) -> DataFrame:
    """Links ``a``, ``b`` that chain all sets with an equal part.

    A set takes part only if it has as many parts in common with others as a link demands, so
    a passage that many documents share doesn't bring them together. There are far more parts
    than links, so they are compared in ``portions``, and the disks hold one of these at a time.
    """

    def cut(batches: Iterator[pa.RecordBatch], portion: int) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # copies within a task's rows send their parts once
        for _, sets in text_sets(batches, width):
            found = [(parts, np.full(len(parts), key), np.full(len(parts), common))
                     for own in sets
                     if len(own) and (key := set_key(own)) not in seen and not seen.add(key)
                     for parts, common in signatures(own, percent)]
            if found:
                parts, keys, common = map(np.concatenate, zip(*found))
                own = parts % np.uint64(portions) == portion
                parts, keys, common = parts[own], keys[own], common[own]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(parts.view(np.int64)), pa.array(keys), pa.array(common)],
                    ["part", "own", "common"])

    links = reduce(DataFrame.unionByName, [
        stored(_chained(docs.select("text").mapInArrow(partial(cut, portion=k),
                                                       "part long, own long, common long")), "equal-parts")
        for k in range(portions)])
    members = links.select("part", "common", F.explode(F.array("a", "b")).alias("own")).distinct()
    able = (members.groupBy("own", "common").agg(F.count("*").alias("n")).where("n >= common")
            .select("own", "common"))
    return _chained(members.join(able, ["own", "common"])).select("a", "b").distinct()


class Search:
    """T-occurrence search in an inverted index of some sets."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.sets, self.percent = sets, percent
        self.sizes = np.array([len(own) for own in sets])
        flat = np.concatenate(sets)
        order = np.argsort(flat, kind="stable")  # each list is in the order of the sets
        self.members = np.repeat(np.arange(len(sets)), self.sizes)[order]
        self.ngrams, first = np.unique(flat[order], return_index=True)
        self.first = np.append(first, len(flat))

    def linked(self, own: np.ndarray, passed: np.ndarray) -> np.ndarray:
        """Numbers of the sets that link with ``own``, without those marked in ``passed``."""
        size, percent = len(own), self.percent
        at = np.searchsorted(self.ngrams, own)
        at = at[self.ngrams[np.minimum(at, len(self.ngrams) - 1)] == own]
        needed = -(-percent * size // 100)  # the least overlap with any linked set
        if len(at) < needed:
            return at[:0]
        lengths = self.first[at + 1] - self.first[at]
        at = at[np.argsort(lengths, kind="stable")]
        short, long = at[:len(at) - needed + 1], at[len(at) - needed + 1:]
        # Sorted runs are merged; whoever has the overlap is in one of the short lists.
        merged = np.concatenate([self.members[self.first[k]:self.first[k + 1]] for k in short])
        found, shared = np.unique(merged[~passed[merged]], return_counts=True)
        fitting = (100 * self.sizes[found] >= percent * size) & (percent * self.sizes[found] <= 100 * size)
        found, shared = found[fitting], shared[fitting]
        for asked, k in enumerate(long):
            left = len(long) - asked
            able = shared + left >= needed
            found, shared = found[able], shared[able]
            if not len(found):
                break
            members = self.members[self.first[k]:self.first[k + 1]]
            place = np.minimum(np.searchsorted(members, found), len(members) - 1)
            shared = shared + (members[place] == found)
        return found[100 * shared >= percent * (size + self.sizes[found] - shared)]


def links_between(asked: list[np.ndarray], sets: list[np.ndarray], same: bool,
                  percent: int) -> list[tuple[int, int]]:
    """Links that connect what the similar pairs of ``asked`` and ``sets`` connect.

    ``same`` tells that both are one list. A pair already connected isn't compared.
    """
    search, links = Search(sets, percent), []
    group = np.arange(len(sets) + (0 if same else len(asked)))  # each set's group so far
    for number, own in enumerate(asked):
        me = number if same else len(sets) + number
        found = search.linked(own, group[:len(sets)] == group[me])
        groups, first = np.unique(group[found], return_index=True)
        links += [(number, int(k)) for k in found[first]]
        group[np.isin(group, groups)] = group[me]
    return links


def join_similar(docs: DataFrame, width: int = 3, percent: int = 90, block: int = 2000) -> DataFrame:
    """Group the rows of ``docs`` (``doc_id``, ``text``) that similar pairs connect.

    Words are lower-cased (A-Z) runs of characters other than white space; a document's set has
    its distinct runs of ``width`` words, or its whole sequence if it has fewer. Two sets link if
    they share ``percent`` % of their union. Returns ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest id reachable by links. A text without words, or null, has no
    set and links with nothing; a null id is never the smallest; each repeated row gets a row.
    ``block`` bounds the sets one task compares with as many others.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sets in text_sets(batches, width):
            keys = [set_key(own) if len(own) else None for own in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(own) for own in sets], pa.int64()),
                 pa.array(keys, pa.int64())], ["doc_id", "n_shingles", "own"])

    rows = stored(docs.mapInArrow(summarise, "doc_id long, n_shingles long, own long"), "set-keys")
    named = settled(docs.sparkSession, lambda: _set_names(docs, rows, width, percent, block), "set-names")
    return (rows.join(named, "own", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def _set_names(docs: DataFrame, rows: DataFrame, width: int, percent: int, block: int) -> DataFrame:
    """The ``component_id`` of each set ``own`` of ``rows``."""
    groups = settled(docs.sparkSession, lambda: components(candidate_links(docs, width, percent)),
                     "candidate-groups")
    candidates = docs.sparkSession.sparkContext.broadcast(
        build_filter(groups.select(F.col("node").alias("key"))))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for _, sets in text_sets(batches, width):
            keys = np.array([set_key(own) if len(own) else 0 for own in sets], np.int64)
            wanted = [k for k in np.flatnonzero(may_hold(candidates.value, keys)).tolist()
                      if len(sets[k]) and not (int(keys[k]) in seen or seen.add(int(keys[k])))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[wanted]), pa.array([sets[k].tobytes() for k in wanted], pa.binary())],
                ["node", "members"])

    def compare(table: pa.Table) -> pa.Table:
        table = table.group_by("node").aggregate([("members", "min"), ("side", "min")]).sort_by("node")
        nodes, sides = table.column("node").to_numpy(), table.column("side_min").to_numpy()
        sets = [np.frombuffer(own.as_buffer(), np.uint64) for own in table.column("members_min")]
        left, right = np.flatnonzero(sides == 0), np.flatnonzero(sides == 1)
        same = not len(right) or not len(left)
        left, right = (np.arange(len(nodes)),) * 2 if same else (left, right)
        links = links_between([sets[k] for k in left], [sets[k] for k in right], same, percent)
        a, b = (np.array([pair[k] for pair in links], np.int64) for k in (0, 1))
        return pa.table({"a": nodes[left[a]], "b": nodes[right[b]]})

    sizes = groups.groupBy("component").count()
    tasks = F.greatest(F.lit(1), F.ceil(F.lit(groups.count() / block))).cast("int")
    blocks = stored(groups.join(sizes, "component").withColumn(
        "blocks", F.ceil(F.col("count") / block).cast("int")), "blocks")
    fetched = docs.select("text").mapInArrow(fetch, "node long, members binary").join(blocks, "node")
    own, other = F.pmod(F.xxhash64("node"), "blocks").cast("int"), F.col("other")
    # A small group is searched along with others; of a large one, each pair of blocks.
    dealt = (fetched.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("node", "members", (own > other).cast("int").alias("side"),
                     F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), tasks)).otherwise(
                         F.xxhash64("component", F.least(own, other), F.greatest(own, other)))
                     .alias("task")))
    linked = components(dealt.groupBy("task").applyInArrow(compare, "a long, b long"))
    final = stored(rows.where("own is not null").join(linked, rows.own == linked.node, "left")
                   .select("own", F.coalesce("component", "own").alias("component"), "doc_id")
                   .groupBy("own", "component").agg(F.min("doc_id").alias("least")), "set-groups")
    least = final.groupBy("component").agg(F.min("least").alias("component_id"))
    return final.join(least, "component").select("own", "component_id")
