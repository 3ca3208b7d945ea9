"""Token ids of whole texts by a public byte-level BPE vocabulary.

A text is cut before single spaces and around single line feeds, where no token of this
kind of vocabulary crosses, so the ids of a repeated word are looked up, not worked out anew.
"""

from __future__ import annotations

import json

import numpy as np
import tiktoken

# The pre-tokenisation pattern that belongs to byte-level BPE vocabularies of this family.
PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")


def _printable_bytes() -> dict[str, int]:
    """The letter that a byte-level vocabulary file writes for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class WordTokenizer:
    """Encodes texts to little-endian unsigned 32-bit ids; remembers up to ``most_words`` words."""

    def __init__(self, vocabulary_file: str, most_words: int = 200_000):
        with open(vocabulary_file, encoding="utf-8") as file:
            described = json.load(file)
        letters = _printable_bytes()
        special = {token["content"]: token["id"] for token in described["added_tokens"]}
        self._special = {text: np.array([number], "<u4").tobytes() for text, number in special.items()}
        ranks = {bytes(letters[c] for c in piece): number
                 for piece, number in described["model"]["vocab"].items() if piece not in special}
        self._encode = tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=ranks,
                                         special_tokens={}).encode_ordinary
        self._known: dict[str, bytes] = {}
        self._most = most_words
        self._line_feed = self._ids("\n")
        self._marks = {mark: self._ids(mark) for mark in ".,"}

    def _ids(self, text: str) -> bytes:
        return np.array(self._encode(text), dtype="<u4").tobytes()

    def _line(self, line: str) -> bytes:
        words = line.split(" ")
        words[0] = "\n" + words[0]  # the first word has no space before it
        found = list(map(self._known.get, words))
        if None in found:
            found = [ids or self._learn(word) for ids, word in zip(found, words)]
        return b"".join(found)

    def _learn(self, word: str) -> bytes:
        stem = word[:-1]
        if word[-1] in ".," and stem[-1:].isalpha():  # letters and marks are separate pieces
            ids = (self._known.get(stem) or self._learn(stem)) + self._marks[word[-1]]
        else:
            ids = self._ids(word[1:] if word[0] == "\n" else " " + word)
        if len(self._known) < self._most and len(word) < 64:
            self._known[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        for mark, number in self._special.items():
            if mark in text:  # a single id, wherever it stands
                return number.join(map(self.encode, text.split(mark)))
        lines = text.split("\n")
        if "  " in text or any(not line or line[0].isspace() or line[-1] == " " for line in lines):
            return self._ids(text)  # runs of white space belong together
        return self._line_feed.join([self._line(line) for line in lines])
