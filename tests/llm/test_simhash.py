"""SimHash near-duplicates against brute force over all pairs."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from tunestar.llm import simhash
from tunestar.llm.components import connected


def plain_fingerprint(text: str | None) -> int:
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(codes: dict[int, int], most: int) -> dict[int, int]:
    label = {i: i for i in codes}
    changed = True
    pairs = [(a, b) for a in codes for b in codes if a < b and (codes[a] ^ codes[b]).bit_count() <= most]
    while changed:
        changed = False
        for a, b in pairs:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                changed = True
    return label


def test_documents_match_brute_force(spark, sf0001):
    docs = spark.read.parquet(sf0001 + "/documents.parquet").select("doc_id", "text").collect()
    codes = {r.doc_id: plain_fingerprint(r.text) for r in docs}
    want = plain_components(codes, 3)
    got = simhash.find_near_duplicates(spark, sf0001).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {i: (f"{codes[i]:016x}", want[i]) for i in codes}


def planted_codes(n: int, seed: int) -> dict[int, int]:
    """Random codes, some of them a few bits off others, and a dense ball around one code."""
    rng = random.Random(seed)
    codes = [rng.getrandbits(64) for _ in range(n)]
    for _ in range(n):
        code = rng.choice(codes)
        for bit in rng.sample(range(64), rng.randrange(1, 6)):
            code ^= 1 << bit
        codes.append(code)
    for _ in range(n):
        codes.append(codes[0] ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(1, 7))))
    codes = list(dict.fromkeys(codes))
    rng.shuffle(codes)
    return dict(enumerate(codes))


def test_links_find_every_component(spark, monkeypatch):
    codes = planted_codes(250, 3)
    signed = [(i, c - (1 << 64) if c >> 63 else c) for i, c in codes.items()]
    prints = spark.createDataFrame(signed, "id long, code long")
    want = {i: c for i, c in plain_components(codes, 3).items() if i != c}
    assert {r.id: r.component for r in connected(simhash.links(prints)).collect()} == want
    monkeypatch.setattr(simhash, "GROUP_PART", 60)  # the ball is now split into parts
    assert {r.id: r.component for r in connected(simhash.links(prints)).collect()} == want


def test_index_finds_every_class():
    for seed in range(3):
        codes = planted_codes(700, seed)
        values = np.array(list(codes.values()), np.uint64)
        values = values[np.argsort(simhash.gray_rank(values))]
        want = plain_components(dict(enumerate(map(int, values))), 3)
        assert simhash.GrayIndex(values).classes(3).tolist() == [want[i] for i in range(len(values))]


def test_odd_rows(spark):
    rows = [(5, None, 1), (4, "", 1), (7, "\t \n", 1), (9, "one two", 1), (8, "ONE\ttwo", 1), (8, "one two", 1), (None, "one two", 1), (None, "lone", 1)]
    rows.append((10, "a b c d " * 100_000, 1))
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    got = sorted((r.doc_id or -1, r.component_id) for r in simhash.near_duplicates(docs).collect() if r.component_id)
    assert got == [(-1, 8), (4, 4), (5, 4), (7, 4), (8, 8), (8, 8), (9, 8), (10, 10)]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(300)], "a long, b long")
    assert {(r.id, r.component) for r in connected(links).collect()} == {(i, 0) for i in range(1, 301)}
