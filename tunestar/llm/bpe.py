"""Byte-level BPE encoding and decoding over whole corpora.

A word's bytes start as parts of one byte each. Two short contiguous lists hold the parts
between the word's boundaries and the merge rank at each boundary; the lowest rank is merged by deleting its
boundary, after which only the two neighbouring ranks are looked up again.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunestar.llm.pieces import PieceEncoder, bounded
from tunestar.sources.tables import read_input

# The word pattern of the vocabulary's pre-tokeniser.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

NO_RANK = 1 << 60
# Scanning a word's ranks for the minimum is the fastest way for short words only; a longer
# one keeps its ranks in a heap.
SHORT_WORD = 400
# Pieces of text that a worker remembers before it starts over, which bounds its memory.
REMEMBERED = 300_000


def byte_letters() -> dict[str, int]:
    """The letter that vocabulary files write for each byte: itself if printable, else one from U+0100 up."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Merges, ids and special tokens of a byte-level BPE vocabulary file."""

    def __init__(self, path: str, remembered: int = REMEMBERED) -> None:
        self.remembered = remembered * 2 // 3  # words; pieces repeat most of them
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        letters = byte_letters()
        as_bytes = lambda token: bytes(letters[c] for c in token)
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.ids = {as_bytes(t): i for t, i in content["model"]["vocab"].items() if t not in self.special}
        merges = (m.split(" ") if isinstance(m, str) else m for m in content["model"]["merges"])
        self.ranks = {(as_bytes(a), as_bytes(b)): rank for rank, (a, b) in enumerate(merges)}
        # For each id, the rank of a merge with the id after it, and the id that each merge makes.
        self.following: list[dict[int, int]] = [{} for _ in range(max(self.ids.values(), default=0) + 1)]
        for (a, b), rank in self.ranks.items():
            self.following[self.ids[a]][self.ids[b]] = rank
        self.merged = [self.ids[a + b] for a, b in self.ranks]
        self.of_byte = [self.ids.get(bytes([b])) for b in range(256)]
        self.bytes = {i: t for t, i in self.ids.items()} | {i: t.encode() for t, i in self.special.items()}
        longest_first = sorted(self.special, key=len, reverse=True)
        self._special = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if self.special else None
        self._words: dict[str, list[int]] = {}

    def encode_piece(self, text: str) -> list[int]:
        """The ids of one piece of text; special tokens in it become their own ids."""
        if self._special is None or not self._special.search(text):
            return self._plain(text)
        ids = []
        for part in self._special.split(text):
            ids += [self.special[part]] if part in self.special else self._plain(part)
        return ids

    def _plain(self, text: str) -> list[int]:
        ids = []
        for word in WORDS.findall(text):
            if (known := self._words.get(word)) is None:
                if len(self._words) >= self.remembered:
                    self._words.clear()
                known = self._words[word] = self.encode_word(word.encode())
            ids += known
        return ids

    def encode_word(self, word: bytes) -> list[int]:
        if len(word) > SHORT_WORD:
            bounds = self._merge_long(word)
            return [self.ids[word[a:b]] for a, b in zip(bounds, bounds[1:], strict=False)]
        following = self.following
        parts = [self.of_byte[byte] for byte in word]
        ranks = [following[a].get(b, NO_RANK) for a, b in zip(parts, parts[1:], strict=False)]
        while ranks and (lowest := min(ranks)) < NO_RANK:
            i = ranks.index(lowest)
            del parts[i + 1], ranks[i]
            parts[i] = here = self.merged[lowest]
            if i:
                ranks[i - 1] = following[parts[i - 1]].get(here, NO_RANK)
            if i < len(ranks):
                ranks[i] = following[here].get(parts[i + 1], NO_RANK)
        return parts

    def _merge_long(self, word: bytes) -> list[int]:
        """Part boundaries of a long word after all merges, in time that grows little faster than the word."""
        n = len(word)
        before, after = list(range(-1, n)), list(range(1, n + 2))  # neighbouring boundaries
        alive = [True] * (n + 1)
        heap: list[tuple[int, int, int, int]] = []

        def offer(start: int) -> None:
            middle = after[start]
            if middle < n:
                end = after[middle]
                found = self.ranks.get((word[start:middle], word[middle:end]))
                if found is not None:
                    heapq.heappush(heap, (found, start, middle, end))

        for start in range(n):
            offer(start)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if not (alive[start] and alive[middle] and after[start] == middle and after[middle] == end):
                continue  # one of the two parts has been merged since
            alive[middle] = False
            after[start], before[end] = end, start
            offer(start)
            if start:
                offer(before[start])
        return [i for i in range(n + 1) if alive[i]]

    def decode(self, ids: Iterable[int]) -> str:
        return b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _loaded(path: str, remembered: int) -> tuple[Vocabulary, PieceEncoder]:
    """Kept by each Python worker across its batches and tasks."""
    vocabulary = Vocabulary(path, remembered)
    return vocabulary, PieceEncoder(lambda pieces: map(vocabulary.encode_piece, pieces), remembered)


def vocabulary_file(folder: str | None = None) -> str:
    """The byte-level vocabulary in ``folder``, which defaults to the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode(documents: DataFrame, vocabulary: str | None = None, decoded: bool = False, remembered: int = REMEMBERED) -> DataFrame:
    """``documents`` with ``ids``, the tokens of ``text`` as little-endian unsigned 32-bit integers in one value.

    Special tokens written in a text become their own ids and none are added. A null text gives no
    ids, as an empty one does. With ``decoded`` there is a column of that name too, the text read
    back from the ids, in which bytes that form no character are U+FFFD. Columns of these names
    are replaced. ``vocabulary`` is a file every executor can open. Rows go on a few megabytes of
    text at a time, which bounds a task's memory; so does ``remembered``, the pieces of text a worker
    keeps the ids of. Fewer take more time and change no result.
    """
    path = vocabulary or vocabulary_file()
    added = {"ids": T.BinaryType()} | ({"decoded": T.StringType()} if decoded else {})
    documents = documents.drop(*added)
    schema = T.StructType([*documents.schema.fields, *(T.StructField(name, kind) for name, kind in added.items())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, encoder = _loaded(path, remembered)
        for batch in batches:
            at = 0
            for texts in bounded(text.as_py() for text in batch["text"]):
                ids = encoder(texts)
                new = [pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary())]
                if decoded:
                    new.append(pa.array([words.decode(x.tolist()) for x in ids], pa.string()))
                part = batch.slice(at, len(texts))
                yield pa.RecordBatch.from_arrays([*part.columns, *new], names=schema.names)
                at += len(texts)

    return documents.mapInArrow(rows, schema)


def digests(encoded: DataFrame) -> DataFrame:
    """Token count and SHA-256 of the ids and of the decoded text of each document."""
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def encode_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Encode every document and decode it again, with digests that show the round trip is whole."""
    return digests(encode(read_input(spark, input_dir, "documents").select("doc_id", "text"), decoded=True))
