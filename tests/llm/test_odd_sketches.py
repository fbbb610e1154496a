"""Near duplicates by shingle sets against a comparison of all pairs."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np

from tunestar.llm import odd_sketches


def shingles(text):
    words = (text or "").encode().lower().split()
    width = min(3, len(words))
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)} if words else set()


def brute(rows):
    sets = [shingles(text) for _, text in rows]
    where = defaultdict(list)
    for i, s in enumerate(sets):
        for x in s:
            where[x].append(i)
    label = list(range(len(rows)))

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for i, s in enumerate(sets):
        for j in {j for x in s for j in where[x] if j < i}:
            common = len(s & sets[j])
            if 100 * common >= 85 * (len(s) + len(sets[j]) - common):
                label[max(root(i), root(j))] = min(root(i), root(j))
    lowest = defaultdict(lambda: 1 << 60)
    for i, (doc_id, _) in enumerate(rows):
        lowest[root(i)] = min(lowest[root(i)], doc_id)
    return sorted((doc_id, len(sets[i]), lowest[root(i)]) for i, (doc_id, _) in enumerate(rows))


def near_copies(rng, words, copies, changes):
    """Texts that differ from one text, itself left out, in up to ``changes`` words."""
    base = rng.choices(words, k=rng.randint(40, 400))
    for _ in range(copies):
        text = list(base)
        for _ in range(rng.randint(0, changes)):
            text[rng.randrange(len(text))] = rng.choice(words)
        yield " ".join(text)


def found(spark, rows, **settings):
    documents = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("doc_id", "text", "1 AS id", "'x' AS label")
    return sorted(tuple(r) for r in odd_sketches.near_duplicates(documents, **settings).collect())


def test_equals_a_comparison_of_all_pairs(spark):
    rng = random.Random(11)
    words = [f"w{i}" for i in range(3000)]
    texts = [t for _ in range(40) for t in near_copies(rng, words, rng.randint(1, 12), 8)]
    texts += near_copies(rng, words, 250, 30)  # many copies, of which only some are close to each other
    texts += ["", " \n", "one", "ONE", "one two", "one two", "one  two\tthree", "a b c d", "b c d a"]
    texts += rng.choices(texts, k=60)
    rng.shuffle(texts)
    rows = list(enumerate(texts, 100))
    want = brute(rows)
    assert found(spark, rows) == want
    assert found(spark, rows, bucket_part=20) == want  # large buckets are split


def test_null_and_repeated_ids(spark):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(1, None), (2, ""), (None, text), (3, text), (3, text), (3, "another text here"), (None, "alone in the table")]
    assert sorted(found(spark, rows[:2])) == [(1, 0, 1), (2, 0, 2)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in odd_sketches.near_duplicates(documents).collect())
    assert got == [(0, 2, 0), (0, 48, 3), (1, 0, 1), (2, 0, 2), (3, 1, 3), (3, 48, 3), (3, 48, 3)]
    assert odd_sketches.near_duplicates(documents.limit(0)).collect() == []


def test_sketches_keep_pairs_at_the_limit():
    rng = np.random.default_rng(2)
    for size in (8, 30, 100, 400, 2000, 30_000):
        common = -(-85 * 2 * size // 185)
        for _ in range(100):
            hashes = rng.integers(0, 1 << 64, 2 * size - common, np.uint64)
            (a, x), (b, y) = (odd_sketches.odd_sketch(np.sort(h)) for h in (hashes[:size], hashes[-size:]))
            assert np.bitwise_count(x ^ y).sum() <= odd_sketches.most_differing_bits(np.array([2.0 * size]), np.array([a + b]))[0]
