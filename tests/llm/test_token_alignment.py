"""Token alignment against whole texts encoded at once and links counted one by one."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
import sentencepiece
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tunestar.llm import token_alignment
from tunestar.llm.bpe import byte_letters, vocabulary_file

TEXTS = [
    None, "", " ", "word", " led by a space", "two  spaces and   three ", "tab\tand\n\nlines \n", "naïve café ÄÖ 東京 🎵🎵 é",
    "<|endoftext|> is text here, </s> too", "a mark ▁ that stands for a space", "\x00 \x7f", "don't I'll 12345 ...!!! ---", "word",
    "x" * 500 + " " + "ab " * 300, " nbsp   　wide",
]


def brute(texts):
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(vocabulary_file())
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    letters = byte_letters()
    rows, counts = [], Counter()
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False)
        a = [(i, bytes(letters[c] for c in t)) for i, t in zip(a.ids, a.tokens, strict=True)]
        b = []
        for i in second.encode(text or ""):
            piece = second.id_to_piece(i)
            b.append((i, bytes([int(piece[3:5], 16)]) if piece.startswith("<0x") else piece.replace("▁", " ").encode()))
        spelled = [b"".join(t for _, t in x) for x in (a, b)]
        if not text or spelled != [(" " + text).encode()] * 2:
            rows.append(None)
            continue
        groups, left, right, at_a, at_b = [], [], [], 0, 0
        a, b = a[::-1], b[::-1]
        while a or b:
            if at_a <= at_b and a:
                i, t = a.pop()
                left.append(i)
                at_a += len(t)
            else:
                i, t = b.pop()
                right.append(i)
                at_b += len(t)
            if at_a == at_b:
                groups.append((left, right))
                left, right = [], []
        links = [(i, j) for x, y in groups for i in x for j in y]
        counts.update(set(links))
        rows.append((groups, links))
    most = defaultdict(int)
    for (i, _), n in counts.items():
        most[i] = max(most[i], n)
    out = []
    for row in rows:
        if row is None:
            out.append((0, 0, 0, 0, 0, 0, ""))
            continue
        groups, links = row
        written = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        out.append((
            sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), len(links),
            sum(counts[k] == most[k[0]] for k in links), sum(counts[k] for k in links), sha256(written.encode()).hexdigest(),
        ))
    return out


@pytest.mark.parametrize("broadcast_pairs", [0, token_alignment.BROADCAST_PAIRS])
def test_equals_whole_texts_aligned_one_by_one(spark, broadcast_pairs):
    rng = random.Random(5)
    parts = ["the", " ", " ", "  ", "\n", "Ü", "tokenization", "▁", "1", "'s", "漢", "🎵", ".", "un", "\t", "<s>"]
    texts = TEXTS + ["".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(200)]
    rows = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, row int")
    got = token_alignment.align_corpus(rows, broadcast_pairs=broadcast_pairs).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in got] == brute(texts)


def test_null_and_repeated_ids_keep_their_rows(spark):
    rows = spark.createDataFrame([(None, "one"), (None, "two words"), (3, "one"), (3, "one")], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_a) for r in token_alignment.align_corpus(rows).collect())
    assert got == [(0, 1), (0, 2), (3, 1), (3, 1)]
    assert token_alignment.align_corpus(rows.limit(0)).collect() == []


@given(st.sets(st.integers(0, 300)), st.sets(st.integers(0, 300)))
def test_common_ends(a, b):
    a, b = sorted(a), sorted(b)
    assert [a[i] for i, _ in token_alignment.common_ends(a, b)] == sorted(set(a) & set(b))
    assert all(a[i] == b[j] for i, j in token_alignment.common_ends(a, b))
