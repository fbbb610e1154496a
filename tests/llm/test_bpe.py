"""BPE encoding against the reference tokenizer library, over invented and odd texts."""

from __future__ import annotations

import hashlib
import random

import numpy as np
from tokenizers import Tokenizer

from tunestar.llm import bpe
from tunestar.llm.pieces import piece_text, split_pieces

# Made up for the test: white space runs, contractions, special tokens, rare characters.
ODD = [
    "", " ", "  ", "\n", "a", " a", "a ", "a  b", "a \n b", "x\n \n y", "it's we'll  'tis", "\u00a0 x \u3000 y\u2003z",
    "<|endoftext|>", "a <|endoftext|> b<|endoftext|>", "<|endoftext", "日本語 テキスト", "e\u0301 é ½ ² ٣", "🙂 🙂🙂", "\x1c \x1d x",
    "a" * 3000, "ab" * 700, "na " * 2000, "\t\tif x:\r\n    y = 1_000\r\n", "ÀÉÎ!!", "\ufeff bom",
]


def random_texts(n: int) -> list[str]:
    rng = random.Random(5)
    letters = "aabcdeothn  \n\t.,'1é½語🙂\u00a0\u2028"
    return ["".join(rng.choices(letters, k=rng.randrange(60))) for _ in range(n)]


def test_pieces_join_to_the_text():
    for text in ODD + random_texts(300):
        assert "".join(map(piece_text, split_pieces(text))) == text


def test_ids_and_text_match_the_library(spark):
    path = bpe.vocabulary_file()
    library = Tokenizer.from_file(path)
    texts = ODD + random_texts(3000)
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(-1, None, None), (3, "twice", "x"), (3, "twice", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string").repartition(3)
    got = {r.doc_id: r for r in bpe.digests(bpe.encode(docs, decoded=True)).collect() if r.doc_id != 3}
    for i, text in [(-1, "")] + [x for x in enumerate(texts) if x[0] != 3]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert got[i].n_tokens == len(ids), repr(text)
        assert got[i].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), repr(text)
        back = library.decode(ids, skip_special_tokens=False)
        assert got[i].decoded_sha256 == hashlib.sha256(back.encode()).hexdigest(), repr(text)


def test_long_words_merge_as_short_ones():
    words = bpe.Vocabulary(bpe.vocabulary_file())
    rng = random.Random(1)
    for _ in range(200):
        word = "".join(rng.choices("aehnot", k=rng.randrange(2, 80))).encode()
        bounds = words._merge_long(word)
        assert words.encode_word(word) == [words.ids[word[a:b]] for a, b in zip(bounds, bounds[1:], strict=False)]


def test_empty_table(spark):
    assert bpe.digests(bpe.encode(spark.createDataFrame([], "doc_id long, text string"), decoded=True)).count() == 0


def test_whole_corpus_round_trip(spark, sf0001):
    rows = bpe.encode_documents(spark, sf0001).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(sf0001 + "/documents.parquet").collect()}
    assert len(rows) == len(texts)
    assert all(r.decoded_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest() for r in rows)
