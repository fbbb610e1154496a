"""Near-duplicate documents by the Jaccard similarity of their word shingles, found through MinHash and odd sketches.

Sets of shingles that agree in all MinHash values of a band meet in a bucket. Before two of them are
compared in full, their odd sketches are: a sketch holds one bit for each of many places, which says
whether an odd number of MinHash samples fell there, so the bits in which two sketches differ
tell how many samples differ. For high similarities this estimate is close, and the pairs that
remain are confirmed on the full sets.

Only the connected groups are wanted, not all pairs. So each set is first compared with its neighbours
in its buckets, which joins most of a group, and then only sets that are still apart are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest, xxh64_intdigest

from tunestar.llm.components import connected
from tunestar.session import materialize
from tunestar.sources.tables import read_input

SHINGLE_WORDS = 3
SIMILARITY = 85  # per cent

# Two sets at the limit share no band with a probability of (1 - 0.85^4)^24, or 2 in 100 million.
BANDS, BAND_ROWS = 24, 4
# MinHash samples of a sketch, at most one for each of as many parts of the hash space, and its bits.
SAMPLES = SKETCH_BITS = 1024
# An estimate this many standard deviations below the limit rules a pair out.
DEVIATIONS = 6

# Distinct sets of a bucket that one task takes; larger buckets are split into pairs of parts.
BUCKET_PART = 5_000
# Words whose hashes a worker remembers before it starts over.
REMEMBERED = 500_000

_random = np.random.default_rng(85)
_FACTORS = _random.integers(0, 1 << 32, BANDS * BAND_ROWS, np.uint32) | np.uint32(1)
_OFFSETS = _random.integers(0, 1 << 32, BANDS * BAND_ROWS, np.uint32)
_MIX = _random.integers(0, 1 << 64, 64, np.uint64) | np.uint64(1)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = code = xxh64_intdigest(word)
        return code


def shingle_hashes(text: str, words: dict[bytes, int], shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Ascending 64-bit hashes of the distinct shingles of a text.

    Words are separated by ASCII white space and A-Z count as a-z. Fewer words than a shingle form one
    shingle; a text without words has none.
    """
    tokens = text.encode().lower().split()
    if not tokens:
        return np.empty(0, np.uint64)
    codes = np.fromiter(map(words.__getitem__, tokens), np.uint64, len(tokens))
    width = min(shingle_words, len(codes))
    count = len(codes) - width + 1
    hashes = np.full(count, width, np.uint64)
    for i in range(width):
        hashes = (hashes ^ codes[i : i + count]) * _MIX[i % len(_MIX)]
        hashes ^= hashes >> np.uint64(32)
    return np.unique(hashes)


def band_keys(hashes: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of MinHash values of a set."""
    low = (hashes >> np.uint64(32)).astype(np.uint32)[:, None]
    least = np.full(len(_FACTORS), np.iinfo(np.uint32).max, np.uint32)
    for at in range(0, len(low), 512):
        np.minimum(least, (low[at : at + 512] * _FACTORS + _OFFSETS).min(axis=0), out=least)
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in least.reshape(BANDS, BAND_ROWS).T:
        keys = (keys ^ column) * _MIX[0]
        keys ^= keys >> np.uint64(29)
    return keys


def odd_sketch(hashes: np.ndarray) -> tuple[int, np.ndarray]:
    """The number of MinHash samples of a set of ascending hashes, and its sketch as bytes.

    The hash space has ``SAMPLES`` equal parts, and the least hash in each is a sample.
    """
    part = hashes >> np.uint64(64 - SAMPLES.bit_length() + 1)
    samples = hashes[np.flatnonzero(np.r_[True, part[1:] != part[:-1]])]
    odd = np.bincount((samples & np.uint64(SKETCH_BITS - 1)).astype(np.int64), minlength=SKETCH_BITS) & 1
    return len(samples), np.packbits(odd.astype(np.uint8))


def most_differing_bits(shingles: np.ndarray, samples: np.ndarray, similarity: int = SIMILARITY) -> np.ndarray:
    """How many bits the sketches of two sets may differ in if the sets are at least that similar.

    ``shingles`` and ``samples`` hold the sum of both sets' numbers.
    """
    limit = similarity / 100
    union = shingles / (1 + limit)
    parts = SAMPLES * -np.expm1(-union / SAMPLES)  # parts of the hash space with a shingle of either set
    expected = 2 * SAMPLES * -np.expm1(-shingles / 2 / SAMPLES)  # samples of both
    differ = samples * (1 - 2 * limit * parts / expected)
    # The samples are a draw without replacement from the union, and each that one set lacks changes two.
    spread = 2 * np.sqrt(parts * limit * (1 - limit) * np.clip(1 - parts / union, 0, 1))
    # Bits left odd after that many changes at random places, and their variance.
    once, twice = (1 - 2 / SKETCH_BITS) ** differ, (1 - 4 / SKETCH_BITS) ** differ
    mean = SKETCH_BITS * (1 - once) / 2
    square = mean + SKETCH_BITS * (SKETCH_BITS - 1) * (1 - 2 * once + twice) / 4
    variance = np.maximum(square - mean**2, 0) + (spread * once) ** 2
    return mean + DEVIATIONS * np.sqrt(variance) + 2


SKETCHES = "shingles int, samples int, digest binary, bands array<long>, sketch binary"


def sketches(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id of each row of ``documents`` (doc_id, text) with the size, digest, band keys and odd sketch of its set of shingles."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _WordHashes()
        for batch in batches:
            found = [shingle_hashes(text.as_py() or "", words, shingle_words) for text in batch["text"]]
            drawn = [odd_sketch(hashes) if len(hashes) else (0, np.zeros(SKETCH_BITS // 8, np.uint8)) for hashes in found]
            columns = [
                batch["doc_id"],
                pa.array(map(len, found), pa.int32()),
                pa.array([samples for samples, _ in drawn], pa.int32()),
                pa.array([xxh3_128_digest(hashes) for hashes in found], pa.binary()),
                pa.array([band_keys(hashes).view(np.int64) if len(hashes) else [] for hashes in found], pa.list_(pa.int64())),
                pa.array([bits.tobytes() for _, bits in drawn], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "shingles", "samples", "digest", "bands", "sketch"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(rows, f"doc_id {kind}, {SKETCHES}")


def full_sets(documents: DataFrame, wanted: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(id, hashes) of each set in ``wanted`` (id, doc_id, digest), read again from a document that has it."""
    texts = documents.select("doc_id", "text").join(wanted, "doc_id").select("id", "digest", "text")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _WordHashes()
        for batch in batches:
            found = [shingle_hashes(text.as_py() or "", words, shingle_words) for text in batch["text"]]
            # Several texts may share the document's id.
            right = [i for i, hashes in enumerate(found) if xxh3_128_digest(hashes) == batch["digest"][i].as_py()]
            hashes = pa.array([found[i].view(np.int64) for i in right], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch["id"].take(pa.array(right, pa.int64())), hashes], names=["id", "hashes"])

    return texts.mapInArrow(rows, "id long, hashes array<long>").dropDuplicates(["id"])


def _whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Rows of consecutive groups, some groups at a time, with the number of each row's group."""
    held = None
    for batch in batches:
        held = batch if held is None else pd.concat([held, batch], ignore_index=True)
        new = np.r_[True, (held[keys].to_numpy()[1:] != held[keys].to_numpy()[:-1]).any(axis=1)]
        last = int(np.flatnonzero(new)[-1]) if len(new) else 0
        if last:
            yield held.iloc[:last], np.cumsum(new[:last])
            held = held.iloc[last:].reset_index(drop=True)
    if held is not None and len(held):
        yield held, np.ones(len(held), np.int64)


def _close_pairs(rows: pd.DataFrame, group: np.ndarray, most_steps: int, similarity: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows of one group, at most ``most_steps`` apart, that sketches don't rule out."""
    sketch = np.frombuffer(b"".join(rows["sketch"]), np.uint64).reshape(len(rows), -1)
    label = rows["label"].to_numpy()
    size, samples = rows["shingles"].to_numpy().astype(float), rows["samples"].to_numpy()
    at, step = np.arange(len(rows)), 1
    while step <= most_steps and len(at := at[at < len(rows) - step]):
        at = at[group[at] == group[at + step]]
        a = at[label[at] != label[at + step]]  # equal labels are in one component already
        b = a + step
        low, high = np.minimum(size[a], size[b]), np.maximum(size[a], size[b])
        near = 100 * low >= similarity * high
        a, b = a[near], b[near]
        differ = np.bitwise_count(sketch[a] ^ sketch[b]).sum(axis=1, dtype=np.int64)
        near = differ <= most_differing_bits(size[a] + size[b], samples[a] + samples[b], similarity)
        if near.any():
            yield a[near], b[near]
        step += 1


def neighbours(members: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """Pairs (a, b) of sets side by side in a bucket that aren't ruled out by their sketches.

    ``members`` (bucket, part, id, label, shingles, samples, sketch) holds the sets of each bucket.
    """
    keys = ["bucket", "part"]

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, group in _whole_groups(batches, keys):
            ids = rows["id"].to_numpy()
            for a, b in _close_pairs(rows, group, 1, similarity):
                yield pd.DataFrame({"a": ids[a], "b": ids[b]})

    return members.repartition(*keys).sortWithinPartitions(*keys, "id").mapInPandas(search, "a long, b long").distinct()


def links_between(members: DataFrame, sets: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """Links (a, b) that join all sets of a bucket that are similar but have different labels.

    ``members`` is that of ``neighbours`` with ``parts`` and ``bands``. The full ``sets`` are at hand in each task, so only
    confirmed links leave it, and no more of them than the bucket has sets.
    """
    dealt = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))  # each two parts meet
    dealt = dealt.withColumns({"p": F.least("part", "other"), "q": F.greatest("part", "other")}).drop("other", "part", "parts")
    keys = ["bucket", "p", "q"]

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, group in _whole_groups(batches, keys):
            ids, hashes, bucket = rows["id"].to_numpy(), rows["hashes"].to_numpy(), rows["bucket"].to_numpy()
            bands = np.stack(rows["bands"])
            root = dict(zip(labels := rows["label"].tolist(), labels, strict=True))

            def top(label: int, root: dict = root) -> int:
                while root[label] != label:
                    root[label] = label = root[root[label]]
                return label

            found = []
            for a, b in _close_pairs(rows, group, len(rows), similarity):
                # Sets that share several buckets are compared in the first.
                shared = bands[a] == bands[b]
                first = bands[a, shared.argmax(axis=1)] == bucket[a]
                for i, j in zip(a[first].tolist(), b[first].tolist(), strict=True):
                    if (x := top(labels[i])) == (y := top(labels[j])):
                        continue
                    small, large = sorted((hashes[i].view(np.uint64), hashes[j].view(np.uint64)), key=len)
                    places = np.minimum(np.searchsorted(large, small), len(large) - 1)
                    common = int((large[places] == small).sum())
                    if 100 * common >= similarity * (len(small) + len(large) - common):
                        root[x] = y
                        found.append((ids[i], ids[j]))
            yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    dealt = dealt.join(sets, "id").repartition(*keys).sortWithinPartitions(*keys, "id")
    return dealt.mapInPandas(search, "a long, b long")


def confirmed(pairs: DataFrame, sets: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """The ``pairs`` (a, b) whose full ``sets`` (id, hashes) are at least ``similarity`` per cent alike."""
    one = sets.select(F.col("id").alias("a"), F.col("hashes").alias("x"))
    other = sets.select(F.col("id").alias("b"), F.col("hashes").alias("y"))
    both = pairs.join(one, "a").join(other, "b")
    both = both.select("a", "b", (F.size("x") + F.size("y")).alias("sum"), F.size(F.array_intersect("x", "y")).alias("common"))
    return both.where(F.col("common") * 100 >= (F.col("sum") - F.col("common")) * similarity).select("a", "b")


def near_duplicates(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, similarity: int = SIMILARITY, bucket_part: int = BUCKET_PART
) -> DataFrame:
    """(doc_id, n_shingles, component_id) of each row of ``documents`` (doc_id, text).

    Two documents are linked if the sets of their shingles have at least ``similarity`` per cent of all their shingles
    in common. ``component_id`` is the smallest doc_id among all documents reached over links, the document itself
    included. A text that is null or has no word is linked with nothing. Rows with equal ids each get a row; a row
    with null doc_id joins the component of rows with equal shingles, if any, and links nothing. ``similarity`` should be high,
    85 or more, for the bands to find every link.
    """
    prints = materialize(sketches(documents, shingle_words), "sketches")
    firsts = prints.where("shingles > 0 AND doc_id IS NOT NULL").groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), *(F.first(c).alias(c) for c in ("shingles", "samples", "bands", "sketch"))
    )
    firsts = materialize(firsts.withColumn("id", F.monotonically_increasing_id()), "distinct-sets")
    dealt = firsts.select("id", F.explode("bands").alias("bucket"))
    shared = dealt.groupBy("bucket").agg(F.ceil(F.count("*") / bucket_part).cast("int").alias("parts"), F.count("*").alias("sets")).where("sets > 1")
    members = dealt.join(shared.drop("sets"), "bucket").join(firsts.select("id", "shingles", "samples", "bands", "sketch"), "id")
    members = members.withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    members = materialize(members, "bucket-members")
    wanted = firsts.join(members.select("id").distinct(), "id", "left_semi").select("id", "doc_id", "digest")
    sets = materialize(full_sets(documents, wanted, shingle_words), "full-sets")

    # Neighbours join most of each group; the full search is for what is still apart.
    near = confirmed(neighbours(members.withColumn("label", F.col("id")), similarity), sets, similarity)
    found = materialize(connected(near), "components")
    labelled = members.join(found, "id", "left").withColumn("label", F.coalesce("component", "id")).drop("component")
    apart = labelled.groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    more = materialize(links_between(labelled.join(apart.select("bucket"), "bucket", "left_semi"), sets, similarity), "further-links")
    if not more.isEmpty():
        found = connected(more.unionAll(found.select(F.col("id").alias("a"), F.col("component").alias("b"))))

    classes = firsts.join(found, "id", "left").select("digest", "doc_id", "copies", F.coalesce("component", "id").alias("component"))
    lowest = classes.groupBy("component").agg(F.min("doc_id").alias("component_id"), F.sum("copies").alias("rows")).where("rows > 1")
    groups = materialize(classes.join(lowest, "component").select("digest", "component_id"), "near-duplicate-groups")
    return prints.join(groups, "digest", "left").select("doc_id", F.col("shingles").cast("long").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def find_similar_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every document with its number of shingles and its component, of which the document with the smallest id is kept."""
    found = near_duplicates(read_input(spark, input_dir, "documents"))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
