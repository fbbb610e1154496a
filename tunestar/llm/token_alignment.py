"""How the tokens of two tokenizers line up over the same texts.

Each tokenizer cuts a text's bytes at the ends of its tokens. Places where both cut divide the
text into groups, and the tokens of a group are linked with each other. Both tokenizers keep to the
spaces between words, so each distinct word is cut and aligned once and texts are put together from
their words. The ends that both have are found by galloping: each end of the shorter list is sought
in the longer one, first in steps that double, then by halving the last step.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import lru_cache
from hashlib import sha256
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tunestar.llm.bpe import byte_letters, vocabulary_file
from tunestar.llm.pieces import MARKS, bounded, gather, piece_text, split_pieces
from tunestar.session import materialize
from tunestar.sources.tables import read_input

# Words that a worker remembers before it starts over, which bounds its memory.
REMEMBERED = 300_000
# Distinct pairs of ids whose counts are sent to every executor, about 100 MB; more are joined by a shuffle.
BROADCAST_PAIRS = 4_000_000


def common_ends(a: Sequence[int], b: Sequence[int]) -> list[tuple[int, int]]:
    """Index pairs (i, j) with ``a[i] == b[j]`` for two ascending lists without repeats."""
    if len(a) > len(b):
        return [(i, j) for j, i in common_ends(b, a)]
    found, at, size = [], 0, len(b)
    for i, end in enumerate(a):
        step = 1
        while at + step < size and b[at + step] < end:
            step *= 2
        at = bisect_left(b, end, at + step // 2, min(at + step + 1, size))
        if at == size:
            break
        if b[at] == end:
            found.append((i, at))
    return found


def with_marks_apart(words: list[str]) -> Iterator[str]:
    """``words`` with a comma or full stop after a letter or digit as a word of its own: no token spans the two."""
    for word in words:
        if word[-1] in MARKS and word[-2:-1].isalnum():
            yield word[:-1]
            yield word[-1]
        else:
            yield word


class Aligner:
    """Tokens, groups and links of words and of the texts made of them."""

    def __init__(self, bytes_file: str, pieces_file: str) -> None:
        self.a = Tokenizer.from_file(bytes_file)
        self.a.encode_special_tokens = True  # their strings in a text are ordinary text
        self.a.no_truncation()
        self.a.no_padding()
        self.b = sentencepiece.SentencePieceProcessor(model_file=pieces_file)
        letters = byte_letters()
        self.a_bytes = {i: bytes(letters[c] for c in t) for t, i in self.a.get_vocab(with_added_tokens=False).items() if set(t) <= letters.keys()}
        self.b_bytes = [self._piece_bytes(self.b.id_to_piece(i)) for i in range(self.b.get_piece_size())]
        self.start()

    @staticmethod
    def _piece_bytes(piece: str) -> bytes:
        if re.fullmatch("<0x[0-9A-F]{2}>", piece):
            return bytes([int(piece[3:5], 16)])
        return piece.replace("▁", " ").encode()

    def start(self) -> None:
        """Forget all words."""
        self.numbers: dict[str, int] = {}
        self.texts: list[str] = []  # the groups of each word, written out
        self.sizes = np.empty((0, 4), np.int64)  # tokens of both kinds, groups and links of each word
        self.whole = np.empty(0, bool)  # whether both token lists spell the word
        self.pairs = np.empty(0, np.int64)  # linked ids of each word, one after the other
        self.times = np.empty(0, np.int64)
        self.starts = np.zeros(1, np.int64)

    def _tokens(self, words: list[str]) -> Iterator[tuple[list[int], list[int]]]:
        """Both token lists of each word. The second tokenizer puts a space before any text but an empty one."""
        encoded = self.b.encode([word[1:] for word in words], num_threads=1)
        for word, a, b in zip(words, self.a.encode_batch(words, add_special_tokens=False), encoded, strict=True):
            yield a.ids, b or [self.b.piece_to_id("▁" if word == " " else word)]

    def _learn(self, words: list[str]) -> None:
        sizes, whole, pairs, times, lengths = [], [], [], [], []
        a_bytes, b_bytes = self.a_bytes.__getitem__, self.b_bytes.__getitem__
        for word, (a, b) in zip(words, self._tokens(words), strict=True):
            left, right = list(map(a_bytes, a)), list(map(b_bytes, b))
            fits = b"".join(left) == b"".join(right) == word.encode()
            links: dict[int, int] = {}
            written, i, j = [], 0, 0
            for last_a, last_b in common_ends(list(accumulate(map(len, left))), list(accumulate(map(len, right)))):
                if i == last_a and j == last_b:
                    x, y = a[i], b[j]
                    written.append(f"{x}|{y}")
                    links[x << 32 | y] = links.get(x << 32 | y, 0) + 1
                else:
                    own, other = a[i : last_a + 1], b[j : last_b + 1]
                    written.append(",".join(map(str, own)) + "|" + ",".join(map(str, other)))
                    other_times = Counter(other).items()
                    for x, n in Counter(own).items():
                        for y, m in other_times:
                            links[x << 32 | y] = links.get(x << 32 | y, 0) + n * m
                i, j = last_a + 1, last_b + 1
            self.texts.append(";".join(written))
            sizes.append((len(a), len(b), len(written), sum(links.values())))
            whole.append(fits)
            lengths.append(len(links))
            pairs += links
            times += links.values()
        self.sizes = np.concatenate([self.sizes, np.array(sizes, np.int64)])
        self.whole = np.append(self.whole, whole)
        self.pairs = np.concatenate([self.pairs, np.array(pairs, np.int64)])
        self.times = np.concatenate([self.times, np.array(times, np.int64)])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(lengths)])

    def __call__(self, texts: list[str]) -> Iterator[tuple]:
        """For each text its numbers of tokens, groups and links, a digest of its groups, and its linked ids with counts."""
        if len(self.numbers) > REMEMBERED:
            self.start()
        cut = [list(with_marks_apart([w for w in map(piece_text, split_pieces(" " + text)) if w])) if text else [] for text in texts]
        if new := [w for w in dict.fromkeys(chain.from_iterable(cut)) if w not in self.numbers]:
            self.numbers.update(zip(new, range(len(self.numbers), len(self.numbers) + len(new)), strict=True))
            self._learn(new)
        nothing = np.empty(0, np.int64)
        for words in cut:
            at = np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))
            if not len(at) or not self.whole[at].all():
                yield 0, 0, 0, 0, "", nothing, nothing
                continue
            distinct, repeats = np.unique(at, return_counts=True)
            starts, lengths = self.starts[distinct], self.starts[distinct + 1] - self.starts[distinct]
            pairs, index = np.unique(gather(self.pairs, starts, lengths), return_inverse=True)
            times = np.zeros(len(pairs), np.int64)
            np.add.at(times, index, gather(self.times, starts, lengths) * np.repeat(repeats, lengths))
            digest = sha256(";".join([self.texts[i] for i in at]).encode()).hexdigest()
            yield *self.sizes[at].sum(axis=0).tolist(), digest, pairs, times


@lru_cache(maxsize=1)
def _loaded(bytes_file: str, pieces_file: str) -> Aligner:
    """Kept by each Python worker across its batches and tasks."""
    return Aligner(bytes_file, pieces_file)


def pieces_file(folder: str | None = None) -> str:
    """The sentencepiece model in ``folder``, which defaults to the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


ALIGNED = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<int>"


def align(documents: DataFrame, folder: str | None = None) -> DataFrame:
    """doc_id of each row of ``documents`` with the alignment of its text.

    ``pairs`` holds each linked pair of ids once, as a * 2^32 + b, and ``times`` how often the text has it. A text
    that is null or empty, or that one of the tokenizers can't spell, has no tokens.
    ``folder`` holds the tokenizers' files on every machine.
    """
    files = vocabulary_file(folder), pieces_file(folder)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _loaded(*files)
        for batch in batches:
            at = 0
            for texts in bounded(text.as_py() for text in batch["text"]):
                *numbers, digests, pairs, times = zip(*aligner(texts), strict=True)
                ends = np.cumsum([0, *map(len, pairs)]).astype(np.int32)
                lists = [pa.ListArray.from_arrays(ends, np.concatenate(x).astype(kind)) for x, kind in ((pairs, np.int64), (times, np.int32))]
                columns = [batch["doc_id"].slice(at, len(texts)), *(pa.array(n, pa.int64()) for n in numbers), pa.array(digests), *lists]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"])
                at += len(texts)

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(rows, f"doc_id {kind}, {ALIGNED}")


def align_corpus(documents: DataFrame, folder: str | None = None, broadcast_pairs: int = BROADCAST_PAIRS) -> DataFrame:
    """Alignment of each row of ``documents`` (doc_id, text), with what the corpus says of its links.

    A pair of ids counts once for each row that has it linked. ``count_sum`` adds up these counts over the links
    of a text, and ``n_best`` tells how many of its links are the most frequent ones, ties included, of their
    first id. Repeated rows and null or repeated ids each keep their row; other columns are left out.
    """
    found = align(documents, folder).withColumn("row", F.monotonically_increasing_id())
    found = materialize(found, "aligned")
    counts = found.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("count"))
    counts = materialize(counts, "pair-counts")
    first = F.shiftright("pair", 32)
    most = counts.groupBy(first.alias("a")).agg(F.max("count").alias("most"))  # one row an id
    counts = counts.withColumn("a", first).join(most, "a").select("pair", "count", (F.col("count") == F.col("most")).alias("best"))
    if counts.count() <= broadcast_pairs:
        counts = F.broadcast(counts)
    links = found.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", F.col("link.pairs").alias("pair"), "link.times")
    sums = links.join(counts, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("count")).alias("count_sum")
    )
    numbers = ["n_a", "n_b", "n_groups", "n_links"]
    joined = found.select("row", "doc_id", *numbers, "groups_sha256").join(sums, "row", "left")
    return joined.select("doc_id", *numbers, *(F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("n_best", "count_sum")), "groups_sha256")


def align_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """How two tokenizers' tokens line up over every document."""
    return align_corpus(read_input(spark, input_dir, "documents"))
