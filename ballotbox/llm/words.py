"""Vectorised words: hashes of the lower-cased words of whole Arrow text columns.

Words are the runs of bytes other than space, tab, line feed, vertical tab, form feed
and carriage return; only ``A-Z`` are lower-cased. A word is identified by a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = b" \t\n\x0b\x0c\r"
SEGMENT_BYTES = 1 << 18
_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _byte_codes() -> np.ndarray:
    """A random 64-bit code for each byte, 0 for white space, capitals as small letters."""
    codes = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
    codes = codes * np.uint64(2) + np.uint64(1)
    codes[ord("A"):ord("Z") + 1] = codes[ord("a"):ord("z") + 1]
    codes[list(SPACES)] = 0
    return codes


_CODES = _byte_codes()
_powers = {base: np.ones(1, dtype=np.uint64) for base in (_BASE, _INVERSE)}


def _power_table(base: int, size: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``size``, kept for the worker's next batches."""
    table = _powers[base]
    while len(table) < size:
        factor = np.uint64(pow(base, len(table), 1 << 64))
        table = np.concatenate([table, table * factor])
        _powers[base] = table
    return table[:size]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a finaliser of multiplications and shifts)."""
    out = values ^ (values >> np.uint64(33))
    out = out * np.uint64(0xFF51AFD7ED558CCD)
    out ^= out >> np.uint64(33)
    out *= np.uint64(0xC4CEB9FE1A85EC53)
    return out ^ (out >> np.uint64(33))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the n + 1 borders of its rows; null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    borders = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:][:len(column) + 1]
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[borders[0]:borders[-1]], borders - borders[0]


def hash_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a text column in order, and the n + 1 borders of its rows."""
    data, borders = text_bytes(column)
    found, starts, at = [], [], 0
    while at < len(data):
        stop = min(len(data), at + SEGMENT_BYTES)
        while stop < len(data) and _CODES[data[stop]] and _row_start(borders, stop) != stop:
            stop += 1  # a segment ends before white space or at a row's border
        hashes, first = _segment(data[at:stop], borders, at)
        found.append(hashes)
        starts.append(first)
        at = stop
    if not found:
        return np.zeros(0, np.uint64), np.zeros(len(borders), np.int64)
    return np.concatenate(found), np.searchsorted(np.concatenate(starts), borders)


def _row_start(borders: np.ndarray, at: int) -> int:
    return borders[np.searchsorted(borders, at)]


def _segment(data: np.ndarray, borders: np.ndarray, at: int) -> tuple[np.ndarray, np.ndarray]:
    codes = _CODES[data]
    inside = codes != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    own = borders[np.searchsorted(borders, at):np.searchsorted(borders, at + len(data))] - at
    begins[own] = inside[own]
    first = np.flatnonzero(begins)
    if not len(first):
        return np.zeros(0, np.uint64), first
    codes *= _power_table(_BASE, len(data))
    sums = np.add.reduceat(codes, first) * _power_table(_INVERSE, len(data))[first]
    return mix(sums), first + at


def shingles(words: np.ndarray, borders: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """Per row the sorted distinct hashes of its runs of ``width`` words.

    A row with fewer words has its whole sequence as its only shingle; one without words
    has none.
    """
    count = max(0, len(words) - width + 1)
    runs = np.zeros(count, np.uint64)
    for k in range(width):
        runs += words[k:k + count] * np.uint64(pow(_BASE, 2 * k + 3, 1 << 64))
    runs = mix(runs)
    for begin, end in zip(borders[:-1].tolist(), borders[1:].tolist()):
        size = end - begin
        if size >= width:
            own = np.sort(runs[begin:end - width + 1])
            yield own[np.concatenate([[True], own[1:] != own[:-1]])]
        elif size:
            odd = sum(int(word) * pow(_BASE, 2 * k + 5, 1 << 64)
                      for k, word in enumerate(words[begin:end])) + size
            yield mix(np.array([odd & _MASK], np.uint64))
        else:
            yield words[:0]


def slices(batches: Iterator[pa.RecordBatch], text: str = "text",
           most_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``most_bytes`` of text, or a single row.

    Once all are used, memory that Arrow keeps for later goes back to the system, since the
    worker may wait for long beside others.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        _, borders = text_bytes(batch.column(text))
        begin = 0
        while begin < batch.num_rows:
            end = int(np.searchsorted(borders, borders[begin] + most_bytes, "right")) - 1
            end = min(batch.num_rows, max(begin + 1, end))
            yield batch.slice(begin, end - begin)
            begin = end
    pa.default_memory_pool().release_unused()
