"""A bigram language model held in a log-frequency Bloom filter.

Counts of words and word pairs are quantised to levels on a logarithmic scale. An n-gram of
level L is entered L times, as its pairs with 1 to L; a count comes back by asking for level
after level until one is missing. What is broadcast has a fixed largest size whatever the
corpus. Where the n-grams outgrow it, it holds the frequent ones; rare words are joined, and rare
pairs are sent to the part of the whole filter that holds them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ballotbox.llm.tables import settled, stored
from ballotbox.llm.words import hash_words, mix, slices

END = np.uint64(0x5851F42D4C957F2D)  # stands for the end of a text
PAIR = np.uint64(0x2545F4914F6CDD1D)
LEVEL_BASE = 1.5
SEGMENTS = 256
PROBES = 4
PORTIONS = 4  # of pairs or texts, shuffled one after the other to save disk


def text_tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of each text followed by its end, and the n + 1 borders."""
    words, borders = hash_words(column)
    return np.insert(words, borders[1:], END), borders + np.arange(len(borders))


def pair_keys(tokens: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A key for each token with the one before it, and that one; a text's first follows an end."""
    before = np.empty_like(tokens)
    before[1:] = tokens[:-1]
    before[borders[:-1]] = END
    return mix(before * PAIR + tokens), before


def _count(texts: DataFrame) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in _gathered(text_tokens(batch.column("text"))[0] for batch in slices(batches)):
            words, times = np.unique(held, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(times)],
                                             ["ngram", "times"])

    return (texts.select("text").mapInArrow(count, "ngram long, times long")
            .groupBy("ngram").agg(F.sum("times").alias("times")))


def _gathered(arrays: Iterator[np.ndarray], least: int = 1_500_000) -> Iterator[np.ndarray]:
    """Join arrays until they hold ``least`` values."""
    held, size = [], 0
    for values in arrays:
        held.append(values)
        size += len(values)
        if size > least:
            yield np.concatenate(held)
            held, size = [], 0
    if size:
        yield np.concatenate(held)


def _dealt(keys: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order of ``keys`` by part, the parts that occur, and their borders in that order."""
    part = (keys & np.uint64(parts - 1)).astype(np.int32)
    order = np.argsort(part, kind="stable")
    found, sizes = np.unique(part, return_counts=True)
    return order, found, np.concatenate([[0], np.cumsum(sizes)])


def _packed(values: np.ndarray, borders: np.ndarray) -> pa.Array:
    """The bytes of ``values`` between each two borders."""
    ends = (borders * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(values)])


def _unpacked(column: pa.Array, kind: type, begin: int, end: int) -> np.ndarray:
    """The values packed in rows ``begin`` to ``end`` of a binary column."""
    ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset:]
    if ends[begin] == ends[end]:
        return np.zeros(0, kind)
    return np.frombuffer(column.buffers()[2], np.uint8)[ends[begin]:ends[end]].view(kind)


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[int, int, int]]:
    """Each run of rows with the same ``part``: that part, the run's begin and end."""
    part = batch.column("part").to_numpy()
    borders = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1).tolist(), len(part)]
    return ((int(part[begin]), begin, end) for begin, end in pairwise(borders) if end > begin)


def _count_pairs(texts: DataFrame, parts: int, portion: int) -> DataFrame:
    """Count the pairs of a portion of all ``parts``.

    Returns a row for each pair (``ngram``, ``times``) and one for each part, with its filter ``bits``.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = (pair_keys(*text_tokens(batch.column("text")))[0] for batch in slices(batches))
        for held in _gathered(k[k & np.uint64(PORTIONS - 1) == portion] for k in keys):
            pairs, times = np.unique(held, return_counts=True)
            order, found, borders = _dealt(pairs, parts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found), _packed(pairs[order], borders), _packed(times[order], borders)],
                ["part", "pairs", "times"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, held = None, []
        for batch in batches:
            for part, begin, end in _runs(batch):
                if part != at and held:
                    yield from _merged(at, held)
                    held = []
                at = part
                held.append((_unpacked(batch.column("pairs"), np.uint64, begin, end).copy(),
                             _unpacked(batch.column("times"), np.int64, begin, end).copy()))
        if held:
            yield from _merged(at, held)

    return (texts.select("text").mapInArrow(count, "part int, pairs binary, times binary")
            .repartition("part").sortWithinPartitions("part")
            .mapInArrow(merge, "ngram long, times long, part int, bits binary"))


def _merged(part: int, held: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    pairs, times = map(np.concatenate, zip(*held))
    order = np.argsort(pairs)
    pairs, times = pairs[order], times[order]
    first = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1]]))
    pairs, times = pairs[first], np.add.reduceat(times, first)
    levels = level_of(times)
    bits = np.zeros(filter_size(3 * int(levels.sum()) // 2), np.uint8)
    enter(bits, pairs, levels)
    names = ["ngram", "times", "part", "bits"]
    yield pa.RecordBatch.from_arrays([pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()),
                                      pa.array([part], pa.int32()), pa.array([bits.tobytes()])], names)
    yield pa.RecordBatch.from_arrays([pa.array(pairs.view(np.int64)), pa.array(times),
                                      pa.nulls(len(pairs), pa.int32()), pa.nulls(len(pairs), pa.binary())], names)


def level_of(times: np.ndarray) -> np.ndarray:
    return 1 + np.floor(np.log(times) / math.log(LEVEL_BASE) + 1e-9).astype(np.int64)


# Counts have 63 bits, and so fewer than 110 levels.
_LEAST = np.concatenate([[0.0], np.ceil(LEVEL_BASE ** np.arange(128.0) - 1e-9)])


def least_of(levels: np.ndarray) -> np.ndarray:
    """The smallest count of each level; 0 for level 0."""
    return _LEAST[levels]


def _level(times: str) -> Column:
    """:func:`level_of` as a column expression."""
    return (1 + F.floor(F.log(F.col(times)) / math.log(LEVEL_BASE) + 1e-9)).cast("int")


def _least(level: Column) -> Column:
    """:func:`least_of` as a column expression, for levels from 1."""
    return F.ceil(F.pow(F.lit(LEVEL_BASE), level - 1) - 1e-9)


class CountFilter:
    """Levels of n-grams, from ``skipped`` + 1 up to ``top``; it doesn't hold those below."""

    def __init__(self, bits: np.ndarray, skipped: int, top: int):
        self.bits, self.skipped, self.top = bits, skipped, top

    @staticmethod
    def places(ngrams: np.ndarray, level: int, size: int,
               probes: range = range(PROBES)) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Byte and bit of each probe; all of an n-gram's lie in the segment it belongs to."""
        part = size // SEGMENTS
        start = (ngrams >> np.uint64(56)) * np.uint64(part)
        spread = mix(ngrams + np.uint64(level * int(PAIR) & 0xFFFFFFFFFFFFFFFF))
        step = mix(spread) | np.uint64(1) if probes.stop > 1 else np.uint64(0)
        spread = spread + step * np.uint64(probes.start)
        for _ in probes:
            bit = (spread >> np.uint64(20)) % np.uint64(8 * part)
            yield (start + (bit >> np.uint64(3))).astype(np.int64), \
                np.uint8(1) << (bit & np.uint64(7)).astype(np.uint8)
            spread = spread + step

    def levels(self, ngrams: np.ndarray) -> np.ndarray:
        """The level of each n-gram, 0 if it isn't held, by asking for one after the other."""
        distinct, back = np.unique(ngrams, return_inverse=True)
        found, asked = np.zeros(len(distinct), np.int64), np.arange(len(distinct))
        for level in range(self.skipped + 1, self.top + 1):
            for probes in (range(1), range(1, PROBES)):  # most absent n-grams fail the first
                held = np.ones(len(asked), bool)
                for byte, bit in self.places(distinct[asked], level, len(self.bits), probes):
                    held &= (self.bits[byte] & bit) != 0
                asked = asked[held]
            if not len(asked):
                break
            found[asked] = level
        return found[back]


def filter_size(least: int) -> int:
    """A size in bytes that divides into whole segments."""
    return -(-max(least, 4096) // (8 * SEGMENTS)) * 8 * SEGMENTS


def enter(bits: np.ndarray, ngrams: np.ndarray, levels: np.ndarray, skipped: int = 0) -> None:
    """Set the bits of each n-gram for all levels from ``skipped`` + 1 up to its own."""
    for level in range(skipped + 1, int(levels.max(initial=0)) + 1):
        ngrams, levels = ngrams[levels >= level], levels[levels >= level]
        for byte, bit in CountFilter.places(ngrams, level, len(bits)):
            np.bitwise_or.at(bits, byte, bit)


def build_filter(counts: DataFrame, most_bytes: int) -> CountFilter:
    """Enter ``counts`` (``ngram``, ``times``), leaving out the lowest levels if space demands it.

    A filter has 32 bits for each entry, or as few as 10 to stay within ``most_bytes``. With more
    bits fewer absent n-grams are taken for present, which matters most for pairs of rare words.
    """
    sizes = {r.level: r["count"] for r in counts.groupBy(_level("times").alias("level")).count().collect()}

    def entries_above(level: int) -> int:
        return sum(n * (k - level) for k, n in sizes.items() if k > level)

    skipped = 0
    while entries_above(skipped) > most_bytes * 8 // 10:
        skipped += 1
    entries = entries_above(skipped)
    size = filter_size(min(entries * 4, most_bytes))

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(size, np.uint8)
        for batch in batches:
            ngrams = batch.column("ngram").to_numpy().view(np.uint64)
            enter(bits, ngrams, level_of(batch.column("times").to_numpy()), skipped)
        for number, part in enumerate(bits.reshape(SEGMENTS, -1)):
            if part.any():
                yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([part.tobytes()])],
                                                 ["segment", "bits"])

    # One task fills whole segments, so the driver gets each segment about once.
    dealt = counts.where(_level("times") > skipped).repartition(
        8, F.shiftrightunsigned("ngram", 56))
    bits = np.zeros((SEGMENTS, size // SEGMENTS), np.uint8)
    for row in dealt.mapInArrow(fill, "segment long, bits binary").toLocalIterator():
        bits[row.segment] |= np.frombuffer(row.bits, np.uint8)
    return CountFilter(bits.ravel(), skipped, max(sizes, default=0))


@dataclass
class LanguageModel:
    """Smoothed probabilities from quantised counts.

    The share of a pair among all that follows its first word has ``pair_weight``, the share of
    the second word in the corpus has the rest. Counts of pairs are rounded down and those of
    first words up, so the probabilities after a word don't exceed 1 in sum.
    """

    words: CountFilter
    pairs: CountFilter
    total: float  # of the words' quantised counts, plus 1 for each word and 1 for unknown ones
    pair_weight: float
    parts: int
    pair_filters: DataFrame | None  # of all pairs by part, for those that ``pairs`` doesn't hold

    def ratios(self, first: np.ndarray, own: np.ndarray) -> np.ndarray:
        """What a pair's count is multiplied with, by the levels of its words; 0 leaves a word out."""
        return (self.pair_weight / (1 - self.pair_weight) * self.total
                / np.where(first > 0, least_of(first + 1) - 1, 1) / np.where(own > 0, least_of(own) + 1, 1))

    def pair_gains(self, tokens: np.ndarray,
                   borders: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """What the pairs add to the log10 probabilities of the single words.

        Returns it for each token, then the places of the tokens whose pair must be looked up, and
        for these the pair, the levels of its words, and the words: a count of ``times`` adds
        log10(1 + ratio * ``times``). Words are 0 unless the filter doesn't hold them.
        """
        keys, before = pair_keys(tokens, borders)
        levels = self.words.levels(np.concatenate([tokens, before[borders[:-1]]]))
        own, first = levels[:len(tokens)], np.empty(len(tokens), np.int64)
        first[1:] = own[:-1]
        first[borders[:-1]] = levels[len(tokens):]
        held = (own > 0) & (first > 0)
        most_before, most_own = least_of(first + 1) - 1, least_of(own + 1) - 1
        ratio = self.ratios(first, own)
        pair = np.zeros(len(tokens))
        pair[held] = least_of(self.pairs.levels(keys[held]))
        rare = held & (pair == 0) if self.pairs.skipped else np.zeros(len(tokens), bool)
        at = np.flatnonzero(rare | ~held if self.words.skipped else rare)
        pair = np.minimum(pair, np.minimum(most_before, most_own))  # a pair is no more frequent
        asked = [keys[at], first[at].astype(np.uint8), own[at].astype(np.uint8),
                 np.where(first[at] > 0, np.uint64(0), before[at]), np.where(own[at] > 0, np.uint64(0), tokens[at])]
        return np.log10(1 + ratio * pair), at, asked


def word_counts(texts: DataFrame) -> DataFrame:
    """How often each word, and the end of a text, occurs in ``texts`` (``text``)."""
    return stored(_count(texts), "word-counts")


def learn(texts: DataFrame, words: DataFrame, filter_bytes: int = 24 << 20,
          pair_weight: float = 0.1) -> LanguageModel:
    """Fit the model on all ``texts``, whose :func:`word_counts` are ``words``.

    Each of its two filters takes ``filter_bytes`` at most.
    """
    total, tokens = words.agg(F.sum(_least(_level("times")) + 1), F.sum("times")).first()
    parts = 1 << max(7, ((tokens or 0) // 4_000_000).bit_length())
    frequent = []

    def build() -> DataFrame:
        pairs = reduce(DataFrame.unionByName, [stored(_count_pairs(texts, parts, k), "pair-counts")
                                               for k in range(PORTIONS)])
        frequent.append(build_filter(pairs.where("ngram is not null").select("ngram", "times"), filter_bytes))
        return pairs.where("bits is not null").select("part", "bits")

    filters = settled(texts.sparkSession, build, "pair-filters")
    return LanguageModel(build_filter(words, filter_bytes), frequent[0], (total or 0) + 1, pair_weight,
                         parts, filters)


# Packed columns of the pairs to look up, and what they hold.
PACKED = {"texts": np.int32, "pairs": np.uint64, "before_levels": np.uint8, "word_levels": np.uint8,
          "befores": np.int64, "words": np.int64}
ASKED = ", ".join(["part int", "first long", *(f"{name} binary" for name in PACKED)])


def _asked_blocks(rows: np.ndarray, texts: np.ndarray, asked: list[np.ndarray], parts: int) -> pa.Array:
    """Pairs to look up, one block for each part; ``texts`` are their places in ``rows``."""
    order, found, borders = _dealt(asked[0], parts)
    columns = [(rows[texts] - rows[0]).astype(np.int32), *asked]
    return pa.StructArray.from_arrays(
        [pa.array(found), pa.array(np.full(len(found), rows[0])),
         *(_packed(column[order], borders) for column in columns)],
        ["part", "first", *PACKED])


def _rare_pair_gains(asked: DataFrame, model: LanguageModel, words: DataFrame) -> DataFrame:
    """Per ``row`` what the pairs in blocks ``asked`` add to its score, as ``rare_pair_score``.

    The blocks of a part meet its filter in one task and pass by it one after the other.
    """
    top = model.pairs.top
    scorer = replace(model, words=None, pairs=None, pair_filters=None)  # only its numbers

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, held = None, None
        for batch in batches:
            found = []
            for part, begin, end in _runs(batch):
                if batch.column("bits")[begin].is_valid:
                    at = part
                    held = CountFilter(_unpacked(batch.column("bits"), np.uint8, begin, begin + 1).copy(), 0, top)
                if part != at:
                    continue  # none of this part's pairs was learnt
                texts, pairs, *levels, befores, own = (
                    _unpacked(batch.column(name), kind, begin, end) for name, kind in PACKED.items())
                ends = np.frombuffer(batch.column("texts").buffers()[1], np.int32)[batch.column("texts").offset:]
                first = batch.column("first").fill_null(0).to_numpy()[begin:end]
                rows = np.repeat(first, np.diff(ends[begin:end + 1]) // 4) + texts
                times = least_of(held.levels(pairs))
                hit = times > 0
                ratios = scorer.ratios(*(column.astype(np.int64) for column in levels))
                found.append([c[hit] for c in (rows, ratios * times, befores, own)])
            if found:
                yield from _gains(*map(np.concatenate, zip(*found)))

    met = model.pair_filters.unionByName(asked, allowMissingColumns=True)
    found = (met.repartition("part").sortWithinPartitions("part", F.col("bits").isNull())
             .mapInArrow(look_up, "row long, score double, ratio double, before long, word long"))
    if model.words.skipped:
        level = _level("word_times")
        for word, divisor in (("before", _least(level + 1) - 1), ("word", _least(level) + 1)):
            found = stored(found, "rare-pairs")
            counted = (found.where(F.col(word).isNotNull()).join(words.toDF(word, "word_times"), word)
                       .withColumn("ratio", F.col("ratio") / divisor).drop("word_times"))
            found = found.where(F.col(word).isNull()).unionByName(counted)
        found = found.withColumn("score", F.coalesce("score", F.log10(1 + F.col("ratio"))))
    return found.groupBy("row").agg(F.sum("score").alias("rare_pair_score"))


def _gains(rows: np.ndarray, ratios: np.ndarray, befores: np.ndarray, own: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Sums by row where both words' counts are in ``ratios``, and each other pair by itself."""
    known = (befores == 0) & (own == 0)
    texts, back = np.unique(rows[known], return_inverse=True)
    sums = np.bincount(back, np.log10(1 + ratios[known]), len(texts))
    none = pa.nulls(len(texts), pa.int64())
    names = ["row", "score", "ratio", "before", "word"]
    yield pa.RecordBatch.from_arrays(
        [pa.array(texts), pa.array(sums), none.cast(pa.float64()), none, none], names)
    rows, ratios, befores, own = (c[~known] for c in (rows, ratios, befores, own))
    yield pa.RecordBatch.from_arrays(
        [pa.array(rows), pa.nulls(len(rows), pa.float64()), pa.array(ratios),
         pa.array(befores, mask=befores == 0), pa.array(own, mask=own == 0)], names)


def score_texts(docs: DataFrame, model: LanguageModel, words: DataFrame,
                frequent_words: int = 250_000) -> DataFrame:
    """Score the whole ``text`` of each row of ``docs``.

    Returns the columns of ``docs`` without ``text``, and ``n_tokens`` (words and one end),
    ``n_known`` (those in ``words``), ``base_score`` (log10 probability by add-one word
    counts) and ``score`` (by the model). Null counts as an empty text. The exact counts of up
    to ``frequent_words`` common words go to all tasks; rarer ones are joined. Where the model's
    filter has no room for all pairs, texts are scored in portions, as about as many pairs as
    words must then be looked up.
    """
    spark = docs.sparkSession
    known = words.agg(F.count("*"), F.sum("times")).first()
    scale = math.log10((known[1] or 0) + known[0] + 1)
    least, above = 1, 0
    for r in (words.groupBy(F.floor(F.log2("times")).cast("int").alias("k")).count()
              .orderBy(F.desc("k")).collect()):
        above += r["count"]
        if above > frequent_words:
            least = 2 ** (r.k + 1)
            break
    common = words.where(F.col("times") >= least).toArrow()
    keys = common.column("ngram").to_numpy().view(np.uint64)
    order = np.argsort(keys)
    shared = spark.sparkContext.broadcast(
        (replace(model, pair_filters=None), keys[order], common.column("times").to_numpy()[order]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, keys, times = shared.value
        keys, times = np.append(keys, ~np.uint64(0)), np.append(times, 0)
        for batch in slices(batches, most_bytes=1 << 20):
            tokens, borders = text_tokens(batch.column("text"))
            at = np.searchsorted(keys[:-1], tokens)
            common = keys[at] == tokens
            known = np.where(common, np.log10(times[at] + 1.0), 0.0)
            single = np.where(common, np.log10(least_of(level_of(np.maximum(times[at], 1))) + 1), 0.0)
            gains, asked_at, asked = model.pair_gains(tokens, borders)
            begin = borders[:-1]
            ends = np.concatenate([[0], np.cumsum(~common)])[borders]
            columns = [np.diff(borders), np.add.reduceat(common, begin, dtype=np.int64),
                       np.add.reduceat(known, begin),
                       np.add.reduceat(single + gains, begin)]
            rare = pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                            pa.array(tokens[~common].view(np.int64)))
            blocks = _asked_blocks(batch.column("row").to_numpy(), np.searchsorted(borders, asked_at, "right") - 1,
                                   asked, model.parts)
            # All blocks of these texts stand in the first one's row.
            asked = pa.ListArray.from_arrays(pa.array([0] + [len(blocks)] * batch.num_rows, pa.int32()), blocks)
            names = ["n_tokens", "n_common", "common_score", "model_score", "rare", "asked"]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("given"), *map(pa.array, columns), rare, asked],
                ["row", "given", *names])

    def scores(docs: DataFrame) -> DataFrame:
        results = ("text", "n_tokens", "n_known", "base_score", "score")
        given = F.struct(F.lit(0).alias("_"), *(name for name in docs.columns if name not in results))
        numbered = docs.select(F.monotonically_increasing_id().alias("row"), given.alias("given"), "text")
        added = StructType.fromDDL("n_tokens long, n_common long, common_score double, "
                                   f"model_score double, rare array<long>, asked array<struct<{ASKED}>>")
        kinds = StructType(numbered.drop("text").schema.fields + added.fields)
        scored = stored(numbered.mapInArrow(score, kinds), "scored-texts")
        rare = (scored.select("row", F.explode("rare").alias("ngram")).join(words, "ngram")
                .groupBy("row").agg(F.count("*").alias("n_rare"),
                                    F.sum(F.log10(F.col("times") + 1)).alias("rare_score"),
                                    F.sum(F.log10(_least(_level("times")) + 1)).alias("rare_model_score")))
        joined = scored.drop("rare", "asked").join(rare, "row", "left")
        extra = F.coalesce("rare_model_score", F.lit(0.0))
        if looked_up:
            joined = joined.join(_rare_pair_gains(scored.select(F.inline("asked")), model, words), "row", "left")
            extra += F.coalesce("rare_pair_score", F.lit(0.0))
        n_known = F.col("n_common") + F.coalesce("n_rare", F.lit(0))
        # Each word but the end is followed by one, and the end by the first: as many follow a known one.
        total = (F.col("model_score") + extra + n_known * math.log10(1 - model.pair_weight)
                 - F.col("n_tokens") * math.log10(model.total))
        return joined.select("given.*", "n_tokens", n_known.alias("n_known"),
                             (F.col("common_score") + F.coalesce("rare_score", F.lit(0.0))
                              - F.col("n_tokens") * scale).alias("base_score"), total.alias("score")).drop("_")

    looked_up = model.words.skipped or model.pairs.skipped
    if not looked_up:
        return scores(docs)
    portion = F.pmod(F.xxhash64("text"), F.lit(PORTIONS))
    return reduce(DataFrame.unionByName, [
        settled(spark, lambda k=k: scores(docs.where(portion == k)), "scores") for k in range(PORTIONS)])
