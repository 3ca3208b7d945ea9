"""Exact deduplication of texts by Grace hashing.

Texts are equal when they are identical after each run of white space has become one space.
Copies within one batch meet first, so a group of copies sends one text per batch, however
large it is. What is left is dealt out by digest. A task keeps distinct texts in an
open-addressing table that compares complete contents; when they outgrow its memory it
partitions them by further digest bits into spill files, again and again, until each fits.
"""

from __future__ import annotations

import hashlib
import os
import pickle
import tempfile
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotbox.llm.words import slices

FANOUT = 16
# (digest, text, smallest id, number of rows) of equal texts
Record = tuple[bytes, bytes, int | None, int]


def normalise(text: str | None) -> bytes:
    """The UTF-8 text with each run of ASCII white space as one space; null is empty."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = b" ".join(raw.split())
    if not words:
        return raw[:1] and b" "
    return (b" " if raw[:1].isspace() else b"") + words + (b" " if raw[-1:].isspace() else b"")


class ContentTable:
    """An open-addressing table of distinct texts with their smallest id and row count."""

    def __init__(self):
        self.slots: list[int] = [-1] * 64
        self.records: list[Record] = []
        self.size = 0

    def add(self, record: Record) -> None:
        digest, text, doc_id, rows = record
        mask = len(self.slots) - 1
        at = int.from_bytes(digest[-8:], "little") & mask
        while (held := self.slots[at]) >= 0:
            if self.records[held][1] == text:  # complete contents decide
                _, _, other, more = self.records[held]
                least = min((x for x in (doc_id, other) if x is not None), default=None)
                self.records[held] = (digest, text, least, rows + more)
                return
            at = (at + 1) & mask
        self.slots[at] = len(self.records)
        self.records.append(record)
        self.size += len(text) + 200
        if 2 * len(self.records) > len(self.slots):
            self._grow()

    def _grow(self) -> None:
        self.slots = [-1] * (2 * len(self.slots))
        mask = len(self.slots) - 1
        for number, record in enumerate(self.records):
            at = int.from_bytes(record[0][-8:], "little") & mask
            while self.slots[at] >= 0:
                at = (at + 1) & mask
            self.slots[at] = number


def distinct_contents(records: Iterable[Record], memory: int, level: int = 0) -> Iterator[Record]:
    """Merge equal texts, holding at most ``memory`` bytes of distinct ones at a time."""
    table, records = ContentTable(), iter(records)
    for record in records:
        table.add(record)
        if table.size > memory and len(table.records) > 1 and level < 32:
            break
    else:
        yield from table.records
        return
    # The folder belongs to this task alone and goes with it, like Spark's own spill files.
    with tempfile.TemporaryDirectory(prefix="exact-dedup-") as folder:
        names = [os.path.join(folder, str(part)) for part in range(FANOUT)]
        files = [open(name, "wb") for name in names]
        try:
            for part in (table.records, records):
                for record in part:
                    digit = record[0][level // 2] >> 4 * (level % 2) & 15
                    pickle.dump(record, files[digit], pickle.HIGHEST_PROTOCOL)
                table = None
        finally:
            for file in files:
                file.close()
        for name in names:
            yield from distinct_contents(_spilled(name), memory, level + 1)
            os.remove(name)


def _spilled(name: str) -> Iterator[Record]:
    with open(name, "rb") as file:
        while True:
            try:
                yield pickle.load(file)
            except EOFError:
                return


def _rows(records: Iterable[Record], text: bool) -> Iterator[pa.RecordBatch]:
    """Batches of records, with or without their texts."""
    names = ["digest", "text", "keep_id", "group_size"]
    held, size = [], 0
    for record in records:
        held.append(record)
        size += len(record[1]) if text else 1
        if size > 4 << 20 or len(held) >= 50_000:
            yield _batch(held, names, text)
            held, size = [], 0
    if held:
        yield _batch(held, names, text)


def _batch(records: list[Record], names: list[str], text: bool) -> pa.RecordBatch:
    kinds = (pa.binary(), pa.binary(), pa.int64(), pa.int64())
    columns = [pa.array(c, k) for c, k in zip(zip(*records), kinds)]
    keep = [k for k in range(4) if text or k != 1]
    return pa.RecordBatch.from_arrays([columns[k] for k in keep], [names[k] for k in keep])


def copies_of_texts(docs: DataFrame, memory: int = 64 << 20) -> DataFrame:
    """``digest``, ``keep_id`` and ``group_size`` of each distinct text of ``docs``."""

    def meet_in_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most_bytes=16 << 20):
            table = ContentTable()
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                content = normalise(text.as_py())
                table.add((hashlib.sha256(content).digest(), content, doc_id, 1))
            yield from _rows(table.records, text=True)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (tuple(row.values()) for batch in batches for row in _small_lists(batch))
        yield from _rows(distinct_contents(records, memory), text=False)

    met = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        meet_in_batches, "digest binary, text binary, keep_id long, group_size long")
    # The key of the shuffle leaves the table's and the spill files' bits evenly spread.
    return (met.repartition(F.xxhash64("digest"))
            .mapInArrow(meet, "digest binary, keep_id long, group_size long"))


def _small_lists(batch: pa.RecordBatch) -> Iterator[dict]:
    for at in range(0, batch.num_rows, 256):
        yield from batch.slice(at, 256).to_pylist()


def deduplicate(docs: DataFrame, memory: int = 64 << 20) -> DataFrame:
    """Tell for each row of ``docs`` (``doc_id``, ``text``) which of its copies stays.

    Returns ``doc_id``, ``keep_id`` (the smallest id among equal texts), ``group_size``,
    ``kept`` and ``text_sha256``. Null counts as an empty text; a null id never wins over
    another; repeated rows with the staying id are all kept; other columns are ignored; an
    empty table gives no rows. ``memory`` bounds the texts one task holds.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [hashlib.sha256(normalise(x.as_py())).digest() for x in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.binary())],
                                             ["doc_id", "digest"])

    rows = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        digests, "doc_id long, digest binary")
    groups = copies_of_texts(docs, memory).where("group_size > 1")
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return (rows.join(groups, "digest", "left")
            .select("doc_id", keep.alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).alias("group_size"),
                    F.col("doc_id").eqNullSafe(keep).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))
