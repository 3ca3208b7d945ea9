"""Language identification by language-bitmask n-gram filters.

A bit-sliced Bloom filter has one slot of bits per hash value, one bit per language. Looking
an n-gram up combines its slots and gives all languages that use it at once. A text's n-grams
are counted per language, the counts are corrected for the filter's false positives, and the
language with the most wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ballotbox.llm.words import mix, slices, text_bytes

PROBES = 3
UNDECIDED = "und"


def _letter_codes() -> np.ndarray:
    """Small letters as they are, all bytes of other alphabets as they are, the rest a blank."""
    codes = np.full(256, 32, np.uint8)
    codes[128:] = np.arange(128, 256)
    codes[97:123] = np.arange(97, 123)
    codes[65:91] = np.arange(97, 123)
    return codes


_LETTERS = _letter_codes()


def ngrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Byte n-grams of a text column, and the n + 1 borders of its rows in them.

    Each position gives the run of four bytes from there, and the run of three, which a
    capital marks. Runs of blanks alone are left in; all languages have them alike.
    """
    data, borders = text_bytes(column)
    # A blank goes before each text and three behind it, so that runs don't cross texts.
    sizes = np.diff(borders) + 4
    places = np.concatenate([[0], np.cumsum(sizes)])
    padded = np.full(places[-1] + 4, 32, np.uint8)
    padded[np.arange(len(data)) + np.repeat(places[:-1] + 1 - borders[:-1], np.diff(borders))] = \
        _LETTERS[data]
    wide = padded.astype(np.uint32)
    count = places[-1]
    three = wide[:count] | wide[1:count + 1] << np.uint32(8) | wide[2:count + 2] << np.uint32(16)
    runs = np.empty((count, 2), np.uint32)
    runs[:, 0] = three | wide[3:count + 3] << np.uint32(24)
    runs[:, 1] = three | np.uint32(65 << 24)
    return runs.ravel(), 2 * places


def _slots(keys: np.ndarray, size: int) -> Iterator[np.ndarray]:
    spread = mix(keys.astype(np.uint64))
    for k in range(PROBES):
        yield (spread >> np.uint64(20 * k)) & np.uint64(size - 1)


class LanguageFilter:
    """Which languages use which n-grams; ``languages`` are in order of their frequency.

    ``masks`` has a row for each of ``keys``, with a bit per language in words of 64.
    """

    def __init__(self, languages: list[str], keys: np.ndarray, masks: np.ndarray):
        self.languages = languages
        kind = np.uint8 if len(languages) <= 8 else np.uint64
        self.size = 1 << min(20, max(10, int(24 * len(keys)).bit_length()))
        self.slots = np.zeros((self.size, masks.shape[1]), kind)
        for slot in _slots(keys, self.size):
            np.bitwise_or.at(self.slots, slot.astype(np.int64), masks.astype(kind))
        self.false_rate = [float(self.bit(self.slots, k).mean()) ** PROBES for k in range(len(languages))]

    @staticmethod
    def bit(masks: np.ndarray, language: int) -> np.ndarray:
        """Whether each mask has the language, as 0 or 1."""
        kind = masks.dtype.type
        return (masks[:, language // 64] >> kind(language % 64)) & kind(1)

    def predict(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The number of the best language for each text, and a score from 0 to 1."""
        keys, borders = ngrams(column)
        found = None
        for slot in _slots(keys, self.size):
            held = self.slots[slot]
            found = held if found is None else found & held
        sizes = np.diff(borders)
        shares = np.empty((len(sizes), len(self.languages)))
        for k, rate in enumerate(self.false_rate):
            hits = np.add.reduceat(self.bit(found, k), borders[:-1], dtype=np.int64)
            shares[:, k] = (hits / sizes - rate) / max(1e-9, 1 - rate)
        return shares.argmax(axis=1), shares.max(axis=1).clip(0, 1)


def learn_languages(labelled: DataFrame, most_documents: int = 4000, least_share: float = 1e-5,
                    least_part: float = 0.2) -> LanguageFilter:
    """Fit the filter on ``text`` and ``lang``; at most about ``most_documents`` per language.

    A language uses an n-gram that makes up at least ``least_share`` of its own n-grams and at
    least ``least_part`` of the share it has in the language where it is most common. Rows
    without text or language are left out.
    """
    labelled = labelled.select("text", "lang").dropna()
    counts = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}  # one row a language
    languages = sorted(counts, key=lambda name: (-counts[name], name))
    if not languages:
        return LanguageFilter([UNDECIDED], np.zeros(0, np.uint32), np.zeros((0, 1), np.uint64))
    words = -(-len(languages) // 64)
    share = F.create_map(*(F.lit(x) for name in languages
                           for x in (name, most_documents / counts[name])))[F.col("lang")]
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / (1 << 20)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most_bytes=1 << 20):
            keys, borders = ngrams(batch.column("text"))
            numbers = np.array([languages.index(x) for x in batch.column("lang").to_pylist()])
            both = np.repeat(numbers.astype(np.int64), np.diff(borders)) << 32 | keys
            both, times = np.unique(both, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(both >> 32), pa.array(both & 0xFFFFFFFF),
                                              pa.array(times)], ["language", "ngram", "times"])

    sums = (labelled.where(draw < share).mapInArrow(count, "language long, ngram long, times long")
            .groupBy("ngram", "language").agg(F.sum("times").alias("times")))
    totals = {r.language: r.times for r in sums.groupBy("language").agg(
        F.sum("times").alias("times")).collect()}
    total = F.create_map(*(F.lit(x) for item in totals.items() for x in item))[F.col("language")] \
        if totals else F.lit(1)
    used = (sums.withColumn("share", F.col("times") / total).where(F.col("share") >= least_share)
            .groupBy("ngram").agg(F.max("share").alias("top"),
                                  F.collect_list(F.struct("language", "share")).alias("each"))
            .selectExpr("ngram", *(f"""aggregate(
                filter(each, e -> e.share >= {least_part} * top and e.language div 64 = {k}), 0L,
                (mask, e) -> mask | shiftleft(1L, cast(e.language % 64 as int))) as mask{k}"""
                                   for k in range(words))).toArrow())
    masks = np.stack([used.column(f"mask{k}").to_numpy().view(np.uint64) for k in range(words)], axis=1)
    return LanguageFilter(languages, used.column("ngram").to_numpy(), masks)


def predict_languages(docs: DataFrame, model: LanguageFilter, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` to all rows of ``docs``, judged by their whole texts.

    A text that is null or has no letter is ``und`` with score 0. Columns of ``docs`` with
    these two names are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index(text)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text, most_bytes=1 << 18):
            best, score = shared.value.predict(batch.column(at))
            letters = np.array([any(map(str.isalpha, x.as_py() or "")) for x in batch.column(at)])
            names = [shared.value.languages[k] if ok else UNDECIDED for k, ok in zip(best, letters)]
            columns = [*batch.columns, pa.array(names), pa.array(np.where(letters, score, 0.0))]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "lang_pred", "score"])

    added = StructType.fromDDL("lang_pred string, score double")
    return docs.mapInArrow(predict, StructType(docs.schema.fields + added.fields))


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo ``folds``; null ids are in 0."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(0))
