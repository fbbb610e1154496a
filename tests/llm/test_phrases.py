"""Phrase mining against a plain count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter

from tunestar.llm import phrases


def plain(rows, longest, least, covered, top):
    """The same phrases, by counting all phrases of every length."""
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                counts.update((lang, tuple(words[i : i + size])) for i in range(len(words) - size + 1))
    found = []
    candidates = {k: a for k, a in counts.items() if len(k[1]) > 1 and a >= least}
    for (lang, phrase), a in candidates.items():
        size = len(phrase)
        if any(
            100 * b >= covered * a and len(p) > size and any(p[i : i + size] == phrase for i in range(len(p) - size + 1))
            for (other, p), b in candidates.items() if other == lang
        ):
            continue
        cuts = []
        for k in range(1, size):
            left, right = counts[lang, phrase[:k]], counts[lang, phrase[k:]]
            cuts.append((1_000_000 * a * a // (left * right), k, left, right))
        score, _, left, right = min(cuts)
        found.append((lang, -score, -a, " ".join(phrase).encode(), left, right))
    out, rank = [], Counter()
    for lang, score, a, phrase, left, right in sorted(found):
        rank[lang] += 1
        if rank[lang] <= top:
            out.append((lang, rank[lang], phrase.decode(), -a, left, right, totals[lang], -score))
    return out


def documents(spark, rows):
    return spark.createDataFrame([(i, lang, text, "x") for i, (lang, text) in enumerate(rows)], "doc_id long, lang string, text string, phrase string")


def mined(spark, rows, **settings):
    found = phrases.collocations(documents(spark, rows), **settings)
    return sorted(tuple(r) for r in found.collect())


def test_equals_a_plain_count(spark):
    rng = random.Random(3)
    words = ["New", "york", "the", "of", "Ärger", "a-b", "10", "x"]
    rows = [
        (rng.choice(["en", "de", None]), "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n"]) for _ in range(rng.randint(0, 40))))
        for _ in range(300)
    ]
    rows += [("en", None), (None, ""), ("en", " \t. ,"), ("fr", "alone")]
    rows += rows[:40]  # repeated rows count again
    for longest in (2, 3, 4):
        want = plain(rows, longest, 10, 50, 30)
        assert mined(spark, rows, longest=longest, top=30) == want
        # A filter so small that most phrases share a bit with a proposed one changes nothing.
        assert mined(spark, rows, longest=longest, top=30, filter_bits=1 << 15) == want


def test_phrases_that_the_sample_misses_are_found(spark):
    # With one document in a million sampled nothing is proposed: each length needs its own pass.
    rows = [("en", "one two three four")] * 12 + [("en", "one two other")] * 30
    want = plain(rows, 3, 10, 50, 100)
    assert {r[2] for r in want} >= {"two three four"}
    assert mined(spark, rows, sample_every=1_000_000_007) == want


def test_no_text_gives_no_rows(spark):
    assert mined(spark, []) == []
    assert mined(spark, [(None, None), ("en", "")]) == []
