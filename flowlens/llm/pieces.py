"""Encode texts into the pieces of a SentencePiece vocabulary, and decode them again.

Spaces become word marks, and each marked word is split into the pieces of highest total score. The
distinct words of a batch are sorted, which lays them out as a trie walked depth-first: a word starts
from the forward scores of the prefix it shares with the word before it.

The vocabulary file ranks its pieces by frequency; a piece of rank r is scored -log(r + 1), the law
that word frequencies follow. Characters outside the vocabulary, and word marks that stand in the text
itself, are written as bytes, so decoding gives back every text exactly.

Defined cases: null and empty texts have no pieces; repeated rows are encoded one by one; a very long text, with or
without spaces, takes memory in proportion to its length; an empty table gives an empty result.
"""

from __future__ import annotations

import math
import struct
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

MARK = "▁"
# Words up to this length are remembered, until they take about so many characters (100 a word on top).
KNOWN_LENGTH = 32
KNOWN_CHARS = 40_000_000
# Characters of the texts whose words are sorted together.
TEXT_CHARS = 4_000_000


def _shared(a: str, b: str) -> int:
    """Length of the longest common prefix."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def _in_parts(texts: list[str | None]) -> Iterator[list[str | None]]:
    """The texts in order, in lists that stop once they hold TEXT_CHARS."""
    part, held = [], 0
    for text in texts:
        part.append(text)
        held += len(text or "")
        if held >= TEXT_CHARS:
            yield part
            part, held = [], 0
    yield part


class PieceCoder:
    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = range(model.vocab_size())
        self.scores, self.bytes_of, self._byte_ids = {}, [b""] * len(ids), [b""] * 256
        for i in ids:
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self._byte_ids[int(piece[1:-1], 16)] = struct.pack("<I", i)
                self.bytes_of[i] = bytes([int(piece[1:-1], 16)])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                self.scores[piece] = (-math.log(i + 1), struct.pack("<I", i), len(piece))
                self.bytes_of[i] = piece.replace(MARK, " ").encode()
        # Lengths of the pieces that end in the same three characters (shorter pieces: in all they have).
        self._lengths: dict[str, set[int]] = {}
        for piece in self.scores:
            self._lengths.setdefault(piece[-3:], set()).add(len(piece))
        self._ending: dict[str, tuple[int, ...]] = {}
        # A byte costs more than any piece, so bytes are a last resort.
        self._byte_score = -2 * math.log(len(ids) + 1)
        self._known: dict[str, bytes] = {}
        self._held = 0

    def split(self, words: list[str]) -> list[bytes]:
        """Packed piece ids of each marked word; neighbours that share a prefix share its work."""
        out, before = [], ""
        # Score of the best split of each prefix of the current word, and its last piece (score, ids, length).
        best, last = [0.0], [None]
        scores, ending = self.scores, self._ending
        for word in words:
            shared = _shared(before, word)
            del best[shared + 1 :], last[shared + 1 :]
            # No piece may hold a mark that stands in the text itself.
            literal = MARK in word[1:]
            for end in range(shared + 1, len(word) + 1):
                top, piece = -math.inf, None
                tail = word[end - 3 if end > 3 else 0 : end]
                for length in ending.get(tail) or self._lengths_ending(tail):
                    start = end - length
                    if start < 0:
                        break
                    found = scores.get(word[start:end])
                    if found and best[start] + found[0] > top and not (literal and MARK in word[max(start, 1) : end]):
                        top, piece = best[start] + found[0], found
                char = word[end - 1]
                if char not in scores or literal and char == MARK:
                    raw = char.encode("utf-8", "surrogatepass")
                    value = best[end - 1] + len(raw) * self._byte_score
                    if value > top:
                        top, piece = value, (value, b"".join([self._byte_ids[b] for b in raw]), 1)
                best.append(top)
                last.append(piece)
            # The best split, read from its end.
            ids, end = [], len(word)
            while end:
                _, piece, length = last[end]
                ids.append(piece)
                end -= length
            ids.reverse()
            out.append(b"".join(ids))
            before = word
        return out

    def _lengths_ending(self, tail: str) -> tuple[int, ...]:
        found = set().union(*(self._lengths.get(tail[i:], ()) for i in range(len(tail))))
        self._ending[tail] = tuple(sorted(found)) or (1,)
        return self._ending[tail]

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        for some in _in_parts(texts):
            split = [t.split(" ") if t else [] for t in some]
            if self._held > KNOWN_CHARS:
                self._known.clear()
                self._held = 0
            new = sorted(set().union(*split).difference(self._known))
            ids = dict(zip(new, self.split([MARK + w for w in new])))
            yield from (b"".join([ids[w] if w in ids else self._known[w] for w in words]) for words in split)
            short = [w for w in new if len(w) <= KNOWN_LENGTH]
            self._held += sum(map(len, short)) + 100 * len(short)
            self._known.update((w, ids[w]) for w in short)

    def decode(self, ids: bytes) -> str:
        table = self.bytes_of
        return b"".join([table[i] for i in np.frombuffer(ids, "<u4").tolist()])[1:].decode("utf-8", "surrogatepass")


@cache
def _coder(path: str) -> PieceCoder:
    """One coder per worker process, so that its tasks share the words they know."""
    return PieceCoder(path)


def encode(text: Column, model: str) -> Column:
    """Piece ids as packed little-endian unsigned 32-bit integers; `model` is the vocabulary file's path."""

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        coder = _coder(model)
        for texts in batches:
            yield pd.Series(list(coder.encode(texts.tolist())), dtype=object)

    return F.pandas_udf(run, "binary")(text)


def encode_checked(text: Column, model: str) -> Column:
    """A struct of the `ids` that `encode` gives and whether decoding them gave back the text (`exact`)."""

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        coder = _coder(model)
        for texts in batches:
            ids, exact = [], []
            for text, coded in zip(texts, coder.encode(texts.tolist())):
                ids.append(coded)
                exact.append(coder.decode(coded) == (text or ""))
            yield pd.DataFrame({"ids": ids, "exact": exact})

    return F.pandas_udf(run, "ids binary, exact boolean")(text)


def decode(ids: Column, model: str) -> Column:
    """The text that `encode` was given; null became empty."""

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        coder = _coder(model)
        for packed in batches:
            yield packed.map(coder.decode)

    return F.pandas_udf(run, "string")(ids)
