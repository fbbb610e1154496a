"""The corpus pipeline: each stage's decisions on planted documents, and the whole run."""

from __future__ import annotations

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tunestar.llm.bpe import vocabulary_file
from tunestar.llm.simhash import near_duplicates

STAGES = dict(corpus_pipeline.STAGES)


def test_stages_take_effect(spark, sf001):
    docs = spark.read.parquet(sf001 + "/documents.parquet")
    item = spark.read.parquet(sf001 + "/benchmark.parquet").first().text
    base = {r.doc_id: r for r in docs.collect()}
    prose = base[min(base)].text
    # Made-up documents, one for each stage to act on; the credential is invented.
    planted = [
        (-1, "12345 67890 --- 555", None, "planted", 5),
        (-2, prose, "en", "planted", 5),
        (-3, f"{base[max(base)].text}\n{item}", "en", "planted", 5),
        (-4, f"{base[max(base) - 1].text} token = 0123456789abcdef0123456789abcdef", "en", "planted", 5),
        (None, "The text of a document without an id and without a copy", "en", None, None),
    ]
    docs = docs.union(spark.createDataFrame(planted, docs.schema))
    names = docs.columns
    kept = docs
    for name in ("language", "near duplicates", "benchmark items", "secrets"):
        before = {r.doc_id for r in kept.collect()}
        kept = corpus_pipeline.materialize(STAGES[name](spark, kept, sf001), "test-stage")
        after = {r.doc_id: r for r in kept.collect()}
        assert kept.columns == names
        assert kept.count() == len(after)
        if name == "language":
            assert -1 not in after
            assert len(before - set(after)) <= 0.02 * len(before)
        if name == "near duplicates":
            assert near_duplicates(kept).where("component_id <> doc_id").isEmpty()
            assert -2 in after
        if name == "benchmark items":
            assert -3 not in after
            assert len(before - set(after)) <= 0.1 * len(before)
        if name == "secrets":
            assert before == set(after)
            assert after[-4].text.endswith(" [secret]")
            assert after[-4].n_chars == len(after[-4].text)


def test_different_texts_under_one_id_stay(spark, sf001):
    texts = [r.text for r in spark.read.parquet(sf001 + "/documents.parquet").where("length(text) > 400").orderBy("doc_id").limit(3).collect()]
    item = spark.read.parquet(sf001 + "/benchmark.parquet").first().text
    a, b, c = texts
    docs = spark.createDataFrame([(1, a), (5, a), (5, b), (7, b), (5, c), (5, c), (9, item), (9, "A text without a benchmark item")], "doc_id long, text string")
    kept = corpus_pipeline.one_of_each(spark, docs, sf001)
    rows = [(9, item), (9, "A text without a benchmark item")]
    assert sorted(map(tuple, kept.collect())) == sorted([(1, a), (5, b), (5, c), *rows])
    clean = corpus_pipeline.without_benchmarks(spark, docs.where("doc_id = 9"), sf001)
    assert list(map(tuple, clean.collect())) == rows[1:]


def test_unsure_choice_between_close_languages_stays(spark, sf001, monkeypatch):
    unsure = lambda docs, model: docs.selectExpr("*", "IF(text = '', 'und', 'no') AS lang_pred", "IF(text = '', 0.0, 0.49) AS score")
    monkeypatch.setattr(corpus_pipeline.language_id, "identify", unsure)
    monkeypatch.setattr(corpus_pipeline.language_id, "train", lambda docs: corpus_pipeline.language_id.LanguageModel([], []))
    docs = spark.createDataFrame([(1, "Det er en fin dag"), (2, "")], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.known_language(spark, docs, sf001).collect()] == [1]


def test_whole_run(spark, sf0001):
    rows = corpus_pipeline.run(spark, sf0001).collect()
    library = Tokenizer.from_file(vocabulary_file())
    texts = {r.doc_id: r.text for r in spark.read.parquet(sf0001 + "/documents.parquet").collect()}
    assert 0.5 * len(texts) < len(rows) <= len(texts)
    for row in rows:
        ids = np.frombuffer(row.ids, "<u4")
        assert len(ids) == row.n_tokens
        text = library.decode(ids.tolist(), skip_special_tokens=False)
        assert text == texts[row.doc_id] or "[secret]" in text


def test_empty_table(spark, sf0001):
    docs = spark.read.parquet(sf0001 + "/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.materialize(stage(spark, docs, sf0001), "test-stage") if "text" in docs.columns else docs
    assert docs.count() == 0
