"""Line-first cleaning against a plain Python count, and its verdicts on labelled documents."""

from __future__ import annotations

import random
import re

from tunestar.llm import quality_rules


def plain_counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall("[^\\x20\\x09-\\x0D]+", text)
    places: dict[tuple, list[int]] = {}
    for i in range(len(words) - 4):
        places.setdefault(tuple(words[i : i + 5]), []).append(i)
    repeated = {p + k for at in places.values() if len(at) > 1 for p in at for k in range(5)}
    lines = [line for line in text.split("\n") if re.search("[^\\x20\\x09-\\x0D]", line)]
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return (
        len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated), failed,
    )


def test_counts_match_a_plain_count(spark, sf001):
    rng = random.Random(2)
    made = ["".join(rng.choices("ab \n\t#é\x0b 🙂", k=rng.randrange(80))) for _ in range(400)]
    rows = [(i, t) for i, t in enumerate(made)] + [(-1, None), (-2, "a b c d e " * 3), (-3, "x " * 30_000), (-4, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").union(
        spark.read.parquet(sf001 + "/documents.parquet").selectExpr("doc_id + 100000", "text")
    )
    texts = {r.doc_id: r.text for r in docs.collect()}
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    got = quality_rules.clean(docs.withColumn("kept", docs.text)).select("doc_id", "kept", *columns).collect()
    assert len(got) == len(texts)
    for r in got:
        assert tuple(r[2:]) == plain_counts(texts[r.doc_id]), repr(texts[r.doc_id])
        assert not (r.base_failed and r.kept)


def test_good_documents_stay_and_junk_goes(spark, sf001):
    labels = spark.read.parquet(sf001 + "/labels.parquet")
    rows = quality_rules.judge_documents(spark, sf001).join(labels, "doc_id").where("quality IS NOT NULL").collect()
    good = [r.kept for r in rows if r.quality == 1 and not r.base_failed]
    junk = [r.kept for r in rows if r.quality == 0]
    assert sum(good) / len(good) > 0.99
    assert sum(junk) / len(junk) < 0.2


def test_lines_that_fail_are_removed(spark):
    prose = "The river was high that spring and the bridge had to be closed for a week."
    text = "\n".join([prose, "Home | News | Sport | Contact", "Subscribe to our letter!", prose.upper(), "", prose + " Twice."])
    row = quality_rules.clean(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row.cleaned == "\n".join([prose, "", prose + " Twice."])


def test_menus_with_one_entry_a_line_are_removed(spark):
    prose = "The river was high that spring and the bridge had to be closed for a week."
    more = "Nobody in town could remember when so much snow had melted within only two days of warm rain, and farmers moved their cattle uphill."
    wrapped = "The river was high that spring and the bridge\nhad to be closed for a week while men from the\nvillage carried sand to the lower bank of it"
    menu = ["Home", "About us", "", "Contact", "Our history", "Opening hours", "How to find the museum", "Jobs"]
    texts = ["\n".join(menu), "\n".join([*menu, prose, "A heading", "", more]), wrapped]
    rows = quality_rules.clean(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.cleaned for r in rows] == ["", "\n".join(["", prose, "A heading", "", more]), wrapped]
    assert [r.kept for r in rows] == [False, True, True]


def test_empty_table(spark):
    assert quality_rules.clean(spark.createDataFrame([], "doc_id long, text string")).count() == 0
