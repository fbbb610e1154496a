"""Token files against the tokenizer library, and the coding of single blocks."""

from __future__ import annotations

import zlib

import numpy as np
from tokenizers import Tokenizer

from tests.llm.test_bpe import ODD, random_texts
from tunestar.llm import token_files
from tunestar.llm.bpe import vocabulary_file


def test_blocks_come_back_as_they_were():
    rng = np.random.default_rng(1)
    for ids in ([7], [0, 0, 0, 0, 0], range(70_000), rng.integers(0, 300, 1001), rng.integers(0, 50_000, 200_000)):
        ids = np.array(ids, np.uint32)
        packed = token_files.pack(ids)
        assert (token_files.unpack(*packed, len(ids)) == ids).all()
    few = np.repeat(np.array([40_000, 9], np.uint32), 1000)
    assert len(token_files.pack(few)[2]) == 2000  # frequent ids take one byte however large they are


def test_files_hold_what_the_library_encodes(spark, sf0001, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 3000)
    library = Tokenizer.from_file(vocabulary_file())
    rows = spark.read.parquet(sf0001 + "/documents.parquet").orderBy("doc_id").collect()
    start = 0
    got = {r.doc_id: r for r in token_files.store_tokens(spark, sf0001).collect()}
    assert len(got) == len(rows)
    for row in rows:
        ids = np.array([*library.encode(row.text or "", add_special_tokens=False).ids, 0], "<u4")
        assert got[row.doc_id][1:] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_every_text_is_encoded_as_by_the_library():
    library = Tokenizer.from_file(vocabulary_file())
    texts = ODD + random_texts(3000)
    for text, ids in zip(texts, token_files._encoder(vocabulary_file())(texts), strict=True):
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_odd_rows(spark, tmp_path):
    rows = [(3, None, 1), (2, "", 1), (5, "twice", 2), (5, "twice", 2), (None, "no id", 3), (9, "ab " * 100_000, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int")
    token_files.write_token_files(docs, str(tmp_path / "some"), vocabulary_file())
    found = sorted(token_files.read_token_files(spark, str(tmp_path / "some")).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == [None, 2, 3, 5, 5, 9]
    assert [r.n_tokens for r in found[1:3]] == [1, 1]
    token_files.write_token_files(docs.limit(0), str(tmp_path / "none"), vocabulary_file())
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0
