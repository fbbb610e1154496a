"""Language identification: held-out accuracy on the corpus, and odd rows."""

from __future__ import annotations

from tunestar.llm import language_id


def test_held_out_accuracy(spark, sf001):
    found = language_id.identify_languages(spark, sf001)
    truth = spark.read.parquet(sf001 + "/documents.parquet").select("doc_id", "lang").where("lang IS NOT NULL")
    rows = found.join(truth, "doc_id").where("held_out").collect()
    assert len(rows) > 100
    assert sum(r.lang_pred == r.lang for r in rows) / len(rows) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_rows(spark):
    # Made-up training texts in two families.
    known = [(i, f"the house and the {w} of water", "en") for i, w in enumerate("abcdefgh")]
    known += [(20 + i, f"das haus und der {w} von wasser", "de") for i, w in enumerate("abcdefgh")]
    known += [(40 + i, f"la maison et le {w} de leau", "fr") for i, w in enumerate("abcdefgh")]
    schema = "doc_id long, text string, lang string"
    model = language_id.train(spark.createDataFrame([*known, (90, None, "en"), (91, "x", None), (92, "12", "fr")], schema))
    odd = [(1, None, "p"), (2, "", "p"), (3, "12 + 3 \n", "p"), (4, "das haus " * 50_000, None), (5, "la maison", "p"), (5, "la maison", "p")]
    found = language_id.identify(spark.createDataFrame(odd, "doc_id long, text string, lang_pred string"), model).collect()
    assert [(r.doc_id, r.lang_pred) for r in sorted(found, key=lambda r: r.doc_id)] == [
        (1, "und"), (2, "und"), (3, "und"), (4, "de"), (5, "fr"), (5, "fr"),
    ]
    assert all(r.score == 0 for r in found if r.lang_pred == "und")


def test_few_or_no_labels(spark):
    schema = "doc_id long, text string, lang string"
    none = language_id.train(spark.createDataFrame([], schema))
    one = language_id.train(spark.createDataFrame([(1, "hello", "en")], schema))
    docs = spark.createDataFrame([(1, "anything", None)], schema)
    assert language_id.identify(docs, none).first().lang_pred == "und"
    assert language_id.identify(docs, one).first().lang_pred == "en"
    assert language_id.identify(docs.limit(0), one).count() == 0


def test_repeated_rows_and_null_ids(spark):
    texts = {"en": ["the cat and the dog", "this is the house"], "de": ["der Hund und die Katze", "das ist das Haus"]}
    rows = [(i, text, lang) for lang, own in texts.items() for i, text in enumerate(own)] * 400
    model = language_id.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert model.predict(["the dog is in the house", "das ist der Hund"])[0] == ["en", "de"]
    # Without an id no row is drawn, so nothing can be recognised.
    model = language_id.train(spark.createDataFrame([(None, t, lang) for _, t, lang in rows[:4]], "doc_id long, text string, lang string"))
    assert model.predict(["the dog"])[0] == [language_id.UNDETERMINED]
