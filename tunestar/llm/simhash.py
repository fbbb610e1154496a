"""Near-duplicate documents by SimHash fingerprints, searched through a Gray-order hierarchical index.

Two fingerprints that differ in at most k bits agree in two whole blocks of k + 2, so each
fingerprint is dealt out once per pair of blocks and meets every neighbour in some group. Within
a group the fingerprints are sorted by Gray rank, which puts those that share long bit patterns
side by side. Runs of neighbours form a node that keeps the bits all its members share, and nodes
form upper nodes in the same way. A pair of nodes whose shared bits already differ too often is
dropped with everything below it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tunestar.llm.components import connected
from tunestar.session import materialize
from tunestar.sources.tables import read_input

SHINGLE_WORDS = 3
MOST_BITS = 3
SEED = 42

HASHES_AT_ONCE = 100_000

# Members of a node, and nodes of an upper node.
NODE = 32
# Distinct fingerprints of a group that one task takes; larger groups are split into pairs of parts.
GROUP_PART = 500_000


def fingerprint_of(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text: each bit is the majority of that bit over its shingles' hashes.

    Words are separated by ASCII white space and A-Z count as a-z. A text with fewer words than
    a shingle is one shingle; a text without words gives 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words)), strict=False) if len(words) >= shingle_words else [words]
    hashes = np.fromiter(map(partial(xxh64_intdigest, seed=SEED), map(b" ".join, shingles)), "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), HASHES_AT_ONCE):  # their bits take eight times the room
        bits = np.unpackbits(hashes[at : at + HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    majority = 2 * ones > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<i8")[0])


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """SimHash of each text as a long; null counts as an empty text."""

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t or "", shingle_words) for t in texts], dtype="int64")

    return hashed(text)


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The place of each 64-bit code in the reflected Gray sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


def _lowest_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after joining the classes of each a and b; a class is named by its smallest member."""
    while len(a := a[differ := labels[a] != labels[b]]):
        b = b[differ]
        low, high = np.minimum(labels[a], labels[b]), np.maximum(labels[a], labels[b])
        np.minimum.at(labels, high, low)
        while (labels != (further := labels[labels])).any():
            labels = further
    return labels


class GrayIndex:
    """Index over fingerprints in Gray order, with two levels of nodes above them."""

    def __init__(self, codes: np.ndarray) -> None:
        self.levels = [(codes, np.full(len(codes), ~np.uint64(0)))]  # shared bits, and which bits are shared
        for _ in range(2):
            bits, shared = self.levels[-1]
            starts = np.arange(0, len(bits), NODE)
            ones = np.bitwise_and.reduceat(bits & shared, starts)
            zeros = np.bitwise_and.reduceat(~bits & shared, starts)
            self.levels.append((ones, ones | zeros))

    def classes(self, most_bits: int) -> np.ndarray:
        """For each fingerprint the smallest index it is linked to, directly or through others.

        A pair of nodes is skipped where all members are known to be in one class, so a dense
        group costs about its size and not its square.
        """
        codes = self.levels[0][0]
        labels = np.arange(len(codes))
        for step in (1, 2, 3):  # most neighbours in Gray order are linked
            a = np.flatnonzero(np.bitwise_count(codes[step:] ^ codes[:-step]) <= most_bits)
            labels = _lowest_labels(labels, a, a + step)
        tops = len(self.levels[2][0])
        for top in range(tops):
            others = np.arange(top, tops)
            a, b = self._close(2, np.full(len(others), top), others, labels, most_bits)
            for a1, b1 in self._below(1, a, b, labels, most_bits):
                for a0, b0 in self._below(0, a1, b1, labels, most_bits):
                    labels = _lowest_labels(labels, a0, b0)
        return labels

    def _below(self, level: int, a: np.ndarray, b: np.ndarray, labels: np.ndarray, most_bits: int) -> Iterator:
        """Pairs of children that may still be close, for some parents at a time."""
        size = len(self.levels[level][0])
        for at in range(0, len(a), 1024):
            some = slice(at, at + 1024)
            left = (a[some, None, None] * NODE + np.arange(NODE)[:, None]).repeat(NODE, axis=2).ravel()
            right = (b[some, None, None] * NODE + np.arange(NODE)).repeat(NODE, axis=1).ravel()
            inside = (left < size) & (right < size) & (left <= right)
            yield self._close(level, left[inside], right[inside], labels, most_bits)

    def _close(self, level: int, a: np.ndarray, b: np.ndarray, labels: np.ndarray, most_bits: int) -> tuple:
        bits, shared = self.levels[level]
        keep = np.bitwise_count((bits[a] ^ bits[b]) & shared[a] & shared[b]) <= most_bits
        a, b = a[keep], b[keep]
        starts = np.arange(0, len(labels), NODE**level)
        low, high = np.minimum.reduceat(labels, starts), np.maximum.reduceat(labels, starts)
        keep = (low[a] != high[a]) | (low[b] != high[b]) | (low[a] != low[b])
        return a[keep], b[keep]


def _links_of_groups(group: np.ndarray, codes: np.ndarray, ids: np.ndarray, most_bits: int) -> pd.DataFrame:
    """Links (a, b) that connect the ids of each class within each group; rows of a group are adjacent."""
    starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    sizes = np.diff(np.r_[starts, len(group)])
    a, b = [], []
    # Groups no larger than a node are compared member by member, all groups at once.
    rows = np.flatnonzero(np.repeat((sizes > 1) & (sizes <= NODE), sizes))
    small, bits = group[rows], codes[rows]
    for step in range(1, int(min(NODE, sizes.max(initial=1)))):
        close = (small[step:] == small[:-step]) & (np.bitwise_count(bits[step:] ^ bits[:-step]) <= most_bits)
        a.append(rows[:-step][close])
        b.append(rows[step:][close])
    for start, size in zip(starts[sizes > NODE], sizes[sizes > NODE], strict=True):
        order = start + np.argsort(gray_rank(codes[start : start + size]), kind="stable")
        labels = GrayIndex(codes[order]).classes(most_bits)
        linked = np.flatnonzero(labels != np.arange(size))
        a.append(order[labels[linked]])
        b.append(order[linked])
    a, b = (np.concatenate([np.empty(0, np.int64), *x]) for x in (a, b))
    return pd.DataFrame({"a": ids[a], "b": ids[b]})


def block_masks(most_bits: int) -> list[int]:
    """Masks over two of ``most_bits`` + 2 blocks of the 64 bits, one for each pair of blocks."""
    cuts = [64 * i // (most_bits + 2) for i in range(most_bits + 3)]
    blocks = [(1 << high) - (1 << low) for low, high in zip(cuts, cuts[1:], strict=False)]
    return [a | b for a, b in combinations(blocks, 2)]


def links(prints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Links (a, b) that connect the ids whose fingerprints differ in at most ``most_bits`` bits.

    ``prints`` holds each fingerprint once, as (id, code). Classes come out connected; not every
    close pair gets a link of its own.
    """
    signed = [m - (1 << 64) if m >> 63 else m for m in block_masks(most_bits)]
    keys = F.array(*(F.struct(F.lit(i).alias("mask"), F.col("code").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(signed)))
    dealt = prints.select("id", "code", F.explode(keys).alias("key")).select("id", "code", "key.mask", "key.bits")
    # At most (masks x fingerprints / GROUP_PART) groups are this large.
    large = dealt.groupBy("mask", "bits").count().where(F.col("count") > GROUP_PART)
    large = materialize(large.select("mask", "bits", F.ceil(F.col("count") / GROUP_PART).cast("int").alias("parts")), "large-groups")
    if large.isEmpty():
        dealt = dealt.withColumns({"p": F.lit(0), "q": F.lit(0)})
    else:
        # Each pair of parts is a group of its own, so any two members still meet.
        dealt = dealt.join(large, ["mask", "bits"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
        dealt = dealt.withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
        dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        dealt = dealt.withColumns({"p": F.least("part", "other"), "q": F.greatest("part", "other")})
    keyed = ["mask", "bits", "p", "q"]

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch], ignore_index=True)
            new = (held[keyed].to_numpy()[1:] != held[keyed].to_numpy()[:-1]).any(axis=1)
            if new.any():  # all groups but the last are whole
                last = int(np.flatnonzero(new)[-1]) + 1
                yield found(held.iloc[:last])
                held = held.iloc[last:]
        if held is not None and len(held):
            yield found(held)

    def found(rows: pd.DataFrame) -> pd.DataFrame:
        keys = rows[keyed].to_numpy()
        group = np.cumsum(np.r_[0, (keys[1:] != keys[:-1]).any(axis=1)])
        return _links_of_groups(group, rows["code"].to_numpy().view(np.uint64), rows["id"].to_numpy(), most_bits)

    dealt = dealt.select("id", "code", *keyed).repartition(*keyed).sortWithinPartitions(*keyed)
    return dealt.mapInPandas(search, "a long, b long")


def near_duplicates(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS
) -> DataFrame:
    """(doc_id, code, component_id) of each row of ``documents`` (doc_id, text).

    ``component_id`` is the smallest doc_id among all documents reached over links of at most
    ``most_bits`` differing bits, the document itself included. Null and empty texts share
    fingerprint 0. Rows with equal ids each get a row; a row with null doc_id joins the component
    of its fingerprint but links nothing, and gets null if that has no other row.
    """
    prints = materialize(documents.select("doc_id", fingerprint("text", shingle_words).alias("code")), "fingerprints")
    firsts = materialize(prints.groupBy("code").agg(F.min("doc_id").alias("id")), "distinct-fingerprints")
    found = connected(links(firsts.where("id IS NOT NULL"), most_bits))
    classes = firsts.join(found, "id", "left").select("code", F.coalesce("component", "id").alias("component_id"))
    return prints.join(classes, "code").select("doc_id", "code", "component_id")


def find_near_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every document's fingerprint and the near-duplicate component it belongs to."""
    found = near_duplicates(read_input(spark, input_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")
