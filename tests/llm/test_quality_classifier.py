"""Quality scores: held-out accuracy, calibration, and odd rows."""

from __future__ import annotations

from tunestar.llm import quality_classifier as quality


def test_held_out_accuracy(spark, sf001):
    labels = spark.read.parquet(sf001 + "/labels.parquet").where("quality IS NOT NULL")
    rows = quality.score_documents(spark, sf001).join(labels, "doc_id").where("held_out").collect()
    assert len(rows) > 80
    assert all(0 <= r.score <= 1 for r in rows)
    good, bad = [r for r in rows if r.quality == 1], [r for r in rows if r.quality == 0]
    assert sum(r.predicted for r in good) / len(good) > 0.95
    assert sum(r.predicted for r in bad) / len(bad) < 0.2


def test_odd_rows(spark):
    docs = spark.createDataFrame(
        [(1, None, 0), (2, "", 0), (3, " \n", 0), (4, "word " * 100_000, 1), (5, "a b", None), (5, "a b", 1)], "doc_id long, text string, label int"
    )
    described = docs.withColumn("statistics", quality.statistics("text"))
    scored = quality.score(described, quality.train(described)).collect()
    assert len(scored) == 6
    assert all(0 <= r.score <= 1 for r in scored)
    untrained = quality.train(described.limit(0))
    assert {r.score for r in quality.score(described, untrained).collect()} == {0.5}
    one_class = quality.train(described.where("label = 1"))
    assert {round(r.score, 3) for r in quality.score(described, one_class).collect()} == {1.0}
    assert quality.score(described.limit(0), one_class).count() == 0
