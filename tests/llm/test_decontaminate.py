"""Benchmark items planted in documents, as they are and with other numbers and names."""

from __future__ import annotations

from pyspark.sql import functions as F

from tunestar.llm import decontaminate

# Made up for the test.
ITEM = (
    "On the farm near the lake Anna counts 12 hens and 30 ducks. In the evening Anna sells 5 hens to her uncle Peter, "
    "who walked 3 km to get there. How many hens does Anna have left when uncle Peter goes home?"
)
COPY = ITEM.replace("Anna", "Maria").replace("12", "47").replace("Peter", "Oscar").replace("3 km", "9 miles")
MIXED = ITEM.replace("Anna counts", "Maria counts").replace("Anna sells", "Julia sells").replace("Anna have", "Clara have")
PROSE = "The evening was quiet and nobody spoke about the farm or the lake until the lamps were lit again. "


def pairs(spark, docs, items):
    docs = spark.createDataFrame(docs, "doc_id long, text string, hash string")
    items = spark.createDataFrame(items, "item_id long, text string")
    return {(r.doc_id, r.item_id): r for r in decontaminate.contaminated(docs, items).collect()}


def test_copies_are_found_and_chance_matches_are_not(spark):
    docs = [
        (1, PROSE * 3 + ITEM + PROSE, "x"), (2, PROSE + COPY + PROSE * 400, "x"), (3, PROSE * 5, "x"),
        (4, PROSE + ITEM[: len(ITEM) // 2], "x"), (5, None, None), (6, "", "x"), (None, ITEM, "x"), (7, ITEM, "x"), (7, ITEM, "x"),
        (8, ITEM + PROSE + COPY, "x"), (9, "12 34 56 78 90 12 34 56 78", "x"), (10, "Yes!", "x"),
    ]
    found = pairs(spark, docs, [(1, ITEM), (2, None), (3, ""), (4, "yes"), (None, PROSE)])
    assert set(found) == {(1, 1), (2, 1), (7, 1), (8, 1), (10, 4)}
    assert found[1, 1].slot_consistency == 1.0
    strict = spark.createDataFrame([(1, MIXED)], "doc_id long, text string")
    items = spark.createDataFrame([(1, ITEM)], "item_id long, text string")
    assert decontaminate.contaminated(strict, items, least_consistent=0.0).first().slot_consistency < 1.0


def test_repeated_numbers_beside_a_table_of_numbers(spark):
    # Made up for the test.
    die = "A die shows 3 5 3 1 6 3 5 2 2 6 1 3 4 5 as it is thrown again and again. Which side came up most often on that day?"
    gauge = "The gauge at the old bridge read 4 7 4 9 7 4 during the flood. What was the most common reading of that week?"
    table = " ".join(str(i * i % 17) for i in range(300))
    docs = [(1, die, "x"), (2, f"{PROSE}{gauge} {table}", "x"), (3, f"{table} {die}", "x"), (4, table, "x"), (5, ITEM, "x"), (5, COPY, "x")]
    found = pairs(spark, docs, [(1, die), (2, gauge), (3, ITEM)])
    assert set(found) == {(1, 1), (2, 2), (3, 1), (5, 3)}
    assert {r.slot_consistency for r in found.values()} == {1.0}


def test_short_questions_with_other_names_and_numbers(spark):
    # Made up for the test.
    apples = "Tom has 5 apples. Tom eats 2 apples. How many apples does Tom have left?"
    price = "A shop sells a bicycle for 900 dollars and a helmet for 45 dollars. What do both cost together?"
    docs = [
        (1, PROSE + apples.replace("Tom", "Anna"), "x"), (2, price.replace("900", "1,200").replace("45", "12.50") + PROSE, "x"),
        (3, "Sums: " + apples.replace("5", "1'250.5"), "x"), (4, PROSE, "x"), (5, "Tom has many apples and 5 dollars left.", "x"),
    ]
    assert set(pairs(spark, docs, [(1, apples), (2, price)])) == {(1, 1), (2, 2), (3, 1)}


def test_templates_have_a_word_for_each_of_the_text(spark, sf001):
    texts = ["1,2,3 4.5. 6,,7 8.x a1,2b ½.5 1.", "Éa 1,200 km O'Brien 5'3 McDonald e\u0301A 12.05.2020", "1," * 50_000, " , "]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").union(spark.read.parquet(sf001 + "/documents.parquet").select("text"))
    for openers in decontaminate.READINGS:
        words = decontaminate.template_words(decontaminate.template(decontaminate.marked(rows.text), openers))
        assert rows.where(F.size(words) != F.size(decontaminate.raw_words(rows.text))).isEmpty()


def test_empty_tables(spark):
    assert pairs(spark, [], [(1, ITEM)]) == {}
    assert pairs(spark, [(1, ITEM, None)], []) == {}


def test_planted_passages(spark, sf001):
    """Every document that holds a benchmark text word for word is found, and hardly any other."""
    docs = spark.read.parquet(sf001 + "/documents.parquet").select("doc_id", "text").collect()
    items = spark.read.parquet(sf001 + "/benchmark.parquet").collect()
    want = {(d.doc_id, i.item_id) for d in docs for i in items if d.text and i.text and i.text in d.text}
    found = {(r.doc_id, r.item_id) for r in decontaminate.find_contamination(spark, sf001).collect()}
    assert want
    assert want <= found
    assert len(found - want) <= 0.1 * len(want)


def test_a_document_with_the_whole_benchmark_and_a_common_phrase(spark):
    # Made-up questions that all open and end alike.
    words = ["".join(chr(97 + (i * 7 + k * k) % 26) for k in range(3 + i % 5)) + chr(97 + i % 26) for i in range(400)]
    body = lambda i: " ".join(words[(i * 31 + k * (i % 11 + 1)) % 400] for k in range(8))
    opening, end = "which of the following statements is true about", "choose the one best answer from the list below"
    items = [(i, f"{opening} {body(i)} {end}") for i in range(2_000)]
    docs = [(1, " ".join(t for _, t in items), "x"), (2, f"{opening} something else. {end}", "x"), (3, f"{PROSE} {items[5][1]}", "x")]
    found = set(pairs(spark, docs, items))
    assert {(1, i) for i, _ in items} | {(3, 5)} <= found
    assert not any(doc == 2 for doc, _ in found)
