"""Encoding texts through their distinct pieces.

Prose repeats its words, so encoding each distinct piece once and looking the rest up costs a
fraction of encoding every text from its first to its last character.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain

import numpy as np

# Every character that any definition of white space counts in.
WHITESPACE = tuple(c for c in map(chr, range(sys.maxunicode + 1)) if c.isspace())

# A piece is the text between two cuts. The first piece of a text is held in a tuple; any
# other stands for itself with one space before it.
Piece = str | tuple[str]


def split_pieces(text: str) -> list[Piece]:
    """Cut ``text`` before each space that follows a visible character.

    Byte-level BPE keeps a space with the word after it and lets no word span one, so the
    pieces encode to the same ids apart as together. White space runs are never cut.
    """
    parts: list = text.split(" ")
    if any(c + " " in text for c in WHITESPACE):
        runs: list[list[str]] = [[parts[0]]]
        for part in parts[1:]:
            before = runs[-1][-1]
            if before and not before[-1].isspace():
                runs.append([part])
            else:
                runs[-1].append(part)
        parts = [" ".join(run) for run in runs]
    parts[0] = (parts[0],)
    return parts


def piece_text(piece: Piece) -> str:
    return piece[0] if isinstance(piece, tuple) else " " + piece


def bounded(texts: Iterable[str | None], most: int = 2_000_000, rows: int = 10_000) -> Iterator[list[str]]:
    """Consecutive texts (null as empty) in lists of about ``most`` characters and at most ``rows`` texts.

    This bounds the memory of the numpy steps that take one list at a time.
    """
    held, size = [], 0
    for text in texts:
        held.append(text or "")
        size += len(held[-1])
        if size >= most or len(held) >= rows:
            yield held
            held, size = [], 0
    if held:
        yield held


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``values[s:s+n]`` for each start and length, one after the other."""
    ends = np.cumsum(lengths)
    if not len(ends) or not ends[-1]:
        return values[:0]
    return values[np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1])]


class _Numbers(dict):
    """Numbers pieces in order of appearance and remembers which are new."""

    def __init__(self) -> None:
        super().__init__()
        self.new: list[Piece] = []

    def __missing__(self, piece: Piece) -> int:
        self[piece] = number = len(self)
        self.new.append(piece)
        return number


# A mark right after a letter or digit never joins the word, so "word," and "word." take its ids.
MARKS = ",."


class PieceEncoder:
    """Encodes texts with ``encode``, calling it once per distinct piece.

    ``encode`` takes a list of strings and returns the ids of each. The table of known pieces
    starts over when it holds ``limit`` of them, which bounds its memory and changes no result.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[Sequence[int]]], limit: int = 600_000) -> None:
        self.encode, self.limit = encode, limit
        self._start()

    def _start(self) -> None:
        self.numbers = _Numbers()
        self.ids = np.empty(0, np.uint32)
        self.starts = np.zeros(1, np.int64)  # where the ids of each piece begin, and the end of the last

    def _learn(self) -> None:
        new, known = self.numbers.new, len(self.starts) - 1
        plain, marked = [], []
        for number, piece in enumerate(new):  # this may find new words, which then have their turn
            if isinstance(piece, str) and piece[-1:] in MARKS and piece[-2:-1].isalnum():
                marked.append((number, self.numbers[piece[:-1]], self.numbers[(piece[-1],)]))
            else:
                plain.append(number)
        self.numbers.new = []
        if not new:
            return
        found: list = [None] * len(new)
        for number, ids in zip(plain, self.encode([piece_text(new[i]) for i in plain]), strict=True):
            found[number] = ids

        def ids_of(number: int) -> Sequence[int]:
            return found[number - known] if number >= known else self.ids[self.starts[number] : self.starts[number + 1]].tolist()

        for number, word, mark in marked:
            found[number] = [*ids_of(word), *ids_of(mark)]
        ends = self.starts[-1] + np.cumsum(np.fromiter(map(len, found), np.int64, len(found)))
        flat = np.fromiter(chain.from_iterable(found), np.uint32, int(ends[-1] - self.starts[-1]))
        self.ids = np.concatenate([self.ids, flat])
        self.starts = np.concatenate([self.starts, ends])

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        if not texts:
            return []
        if len(self.numbers) >= self.limit:
            self._start()
        pieces = [split_pieces(text) for text in texts]
        counts = np.fromiter(map(len, pieces), np.int64, len(pieces))
        of_piece = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(pieces)), np.int64, int(counts.sum()))
        self._learn()
        starts = self.starts[of_piece]
        lengths = self.starts[of_piece + 1] - starts
        ids = gather(self.ids, starts, lengths)
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.cumsum(counts)]
        return np.split(ids, ends[:-1])
