"""Best-fit packing of tokenised documents into sequences of a fixed length.

Each document becomes its token ids and one end id. Longer ones are cut into pieces of the
full length, of which the first may be shorter. Pieces are dealt into groups of bounded
size; within a group a best-fit start is improved by local search: pieces move, or are
exchanged one for one and two for one, from emptier to fuller sequences. Every step raises
the sum of squared fills, until the emptiest sequences have been emptied.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotbox.llm.tokenizer import WordTokenizer

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
END = (0).to_bytes(4, "little")
_tokenizers: dict[str, WordTokenizer] = {}


def cut_document(ids: bytes, capacity: int) -> list[tuple[int, int, int]]:
    """(start, length, CRC-32) of each piece of a document's little-endian 32-bit ids."""
    size = len(ids) // 4
    borders = [0, *range((size - 1) % capacity + 1, size + 1, capacity)]
    return [(a, b - a, zlib.crc32(ids[4 * a:4 * b])) for a, b in zip(borders, borders[1:])]


def tokenised_pieces(docs: DataFrame, vocabulary_file: str, capacity: int = 2048) -> DataFrame:
    """The pieces of each document (``doc_id``, ``text``); a null text counts as empty."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if vocabulary_file not in _tokenizers:  # kept for the worker's next tasks
            _tokenizers[vocabulary_file] = WordTokenizer(vocabulary_file)
        encode = _tokenizers[vocabulary_file].encode
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                pieces = cut_document(encode(text.as_py() or "") + END, capacity)
                rows += [(doc_id, number, *piece) for number, piece in enumerate(pieces)]
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            names = ("doc_id", "piece", "start", "length", "ids_crc32")
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


class Bins:
    """Sequences under construction: the sorted lengths and the free room of each."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.items: list[list[tuple[int, int]]] = []  # (length, piece) of each bin, sorted
        self.room: list[int] = []
        self.by_room: dict[int, set[int]] = defaultdict(set)
        self.rooms = 0  # bit r is set where some bin has room r

    def _resize(self, number: int, room: int) -> None:
        old = self.room[number]
        self.by_room[old].discard(number)
        if not self.by_room[old]:
            self.rooms &= ~(1 << old)
        self._enter(number, room)

    def _enter(self, number: int, room: int) -> None:
        self.room[number] = room
        self.by_room[room].add(number)
        self.rooms |= 1 << room

    def open(self) -> int:
        self.items.append([])
        self.room.append(0)
        self._enter(len(self.room) - 1, self.capacity)
        return len(self.room) - 1

    def put(self, number: int, item: tuple[int, int]) -> None:
        insort(self.items[number], item)
        self._resize(number, self.room[number] - item[0])

    def take(self, number: int, item: tuple[int, int]) -> None:
        self.items[number].pop(bisect_left(self.items[number], item))
        self._resize(number, self.room[number] + item[0])

    def fullest_with(self, length: int, besides: int) -> int | None:
        """The fullest bin, other than ``besides``, with room for ``length``."""
        fitting = self.rooms >> length << length
        while fitting:
            room = (fitting & -fitting).bit_length() - 1
            for number in self.by_room[room]:
                if number != besides and self.room[number] < self.capacity:
                    return number
            fitting &= fitting - 1
        return None


def improve(bins: Bins, donor: int, tries: int) -> bool:
    """Make one step that moves fill from ``donor`` to a fuller bin, if any is found."""
    own = bins.items[donor]
    for item in reversed(own):  # move a piece
        if (to := bins.fullest_with(item[0], donor)) is not None \
                and bins.room[to] - item[0] < bins.room[donor]:
            bins.take(donor, item)
            bins.put(to, item)
            return True
    pairs = [(own[k], own[k + 1]) for k in range(len(own) - 1)]
    gifts = [(item,) for item in own] + pairs
    seen = 0
    rooms = bins.rooms & ~1
    while rooms and seen < tries:  # exchange one piece, or two, for a smaller one
        room = rooms.bit_length() - 1
        rooms ^= 1 << room
        for to in sorted(bins.by_room[room]):
            if to == donor or room >= bins.room[donor]:
                continue
            seen += 1
            held = bins.items[to]
            for gift in gifts:
                size = sum(length for length, _ in gift)
                at = bisect_left(held, (size - room, -1))
                if at < len(held) and held[at][0] < size:
                    back = held[at]
                    bins.take(to, back)
                    for item in gift:
                        bins.take(donor, item)
                        bins.put(to, item)
                    bins.put(donor, back)
                    return True
            if seen >= tries:
                break
    return False


def pack(lengths: np.ndarray, capacity: int, tries: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset in it of each piece, for lengths from 1 to ``capacity``.

    ``tries`` bounds how many receiving bins a step looks at; it affects how tight the
    result is, never which pieces are packed.
    """
    bins = Bins(capacity)
    for piece in np.lexsort((np.arange(len(lengths)), -lengths)).tolist():
        length = int(lengths[piece])
        to = bins.fullest_with(length, -1) if length < capacity else None
        bins.put(bins.open() if to is None else to, (length, piece))
    for donor in sorted((k for k, room in enumerate(bins.room) if room), key=lambda k: -bins.room[k]):
        while bins.items[donor] and improve(bins, donor, tries):
            pass
    number, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for k, items in enumerate(bins.items):
        at = 0
        for length, piece in items:
            number[piece], offset[piece] = k, at
            at += length
    return number, offset


def pack_pieces(pieces: DataFrame, groups: int, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces, packing ``groups`` groups apart.

    Groups come from a hash of the document and piece, so a rerun packs alike; each group
    leaves at most a few sequences that aren't full.
    """

    def place(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("piece", "ascending"),
                               ("ids_crc32", "ascending"), ("start", "ascending")])
        number, offset = pack(table.column("length").to_numpy(), capacity)
        group = table.column("part")[0].as_py()
        return (table.drop_columns("part")
                .append_column("sequence_id", pa.array((group << 40) + number))
                .append_column("offset", pa.array(offset)))

    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "length"), F.lit(groups)))
    return (dealt.repartition(groups, "part").groupBy("part")
            .applyInArrow(place, f"{PIECES}, sequence_id long, offset long"))


def pack_documents(docs: DataFrame, vocabulary_file: str, capacity: int = 2048,
                   group_documents: int = 40_000) -> DataFrame:
    """Pack all documents (``doc_id``, ``text``) into as few sequences as the search finds.

    Returns each piece with its document, number, start, length, the CRC-32 of its ids, its
    sequence and its place there. A null or empty text is a piece of the end id alone; rows
    with repeated or null ids are packed like any other; an empty table gives no rows; other
    columns are ignored. ``group_documents`` bounds how many documents one task packs.
    """
    groups = max(1, -(-docs.count() // group_documents))
    return pack_pieces(tokenised_pieces(docs, vocabulary_file, capacity), groups, capacity)
