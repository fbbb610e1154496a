"""Finding benchmark items in a corpus, also when their numbers, names or units were changed.

Texts are reduced to templates: numbers, names and units become typed placeholders. Windows of
template words are hashed and joined with the rarest windows of each benchmark item, of which a
copy must hold at least one; the item's other windows are then looked up in the documents found.
Where there are enough of them, the values behind the placeholders are compared: a re-parameterised
copy replaces each value in the same way throughout, a chance match does not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunestar.llm.expressions import indexes, let, windows
from tunestar.session import materialize
from tunestar.sources.tables import read_input

WINDOW_WORDS = 5
LEAST_SHARE = 0.8
LEAST_CONSISTENT = 0.8
# Benchmark windows that are sent to every executor at most (16 bytes each); more are joined by shuffling.
MOST_SENT_WINDOWS = 2_000_000

# Placeholders for a number, a name and a unit. Lower-cased text holds no such letters.
NUMBER, NAME, UNIT = "0", "N", "U"
# Texts are read twice: words that open a sentence as they are, and as names if capitalised.
READINGS = (False, True)
# What may stand between the digits of one number, as in 1,200 or 12.50.
SEPARATOR = r"[.,'’\u00A0\u202F]"
UNITS = (
    "mm cm m km in inch inches ft foot feet yd yards mi mile miles mg g kg grams lb lbs pounds oz ounces ml l litres "
    "liters gallons s sec seconds min minutes h hours days weeks months years usd eur gbp dollars euros cents percent "
    "kmh mph w kw kwh v volts"
).split()


def marked(text: Column) -> Column:
    """The text in lower case with placeholders, and a mark before each capitalised word that opens a sentence.

    A name is a capitalised word within a sentence, a number includes the separators between its
    digits, and a unit is a known word after a number.
    """
    # The look back comes after the first letter, so that only capitals pay for it.
    named = F.regexp_replace(text, r"\p{Lu}(?<=[\p{L}\p{N},;] .)\p{Ll}+", "\u0001")
    named = F.regexp_replace(named, r"\p{Lu}(?<![\p{L}\p{M}\p{N}\u0001].)\p{Ll}+", "\u0002$0")
    plain = F.regexp_replace(F.lower(named), rf"\p{{N}}++(?:{SEPARATOR}\p{{N}}++)*+", NUMBER)
    units = F.regexp_replace(plain, rf"(?<=0 )(?:{'|'.join(UNITS)})(?![\p{{L}}\p{{N}}])", UNIT)
    return F.replace(units, F.lit("\u0001"), F.lit(NAME))


def template(marked_text: Column, openers: bool) -> Column:
    """One reading of a ``marked`` text: with ``openers``, capitalised words that open a sentence are names too.

    It splits into as many words as ``raw_words`` finds.
    """
    return F.regexp_replace(marked_text, "\u0002\\p{Ll}+", NAME) if openers else F.replace(marked_text, F.lit("\u0002"), F.lit(""))


def template_words(text: Column) -> Column:
    """Runs of letters, their accents and digits."""
    return F.array_remove(F.split(text, r"[^\p{L}\p{M}\p{N}]+", -1), "")


def raw_words(text: Column) -> Column:
    """The words behind those of the template: as ``template_words``, but numbers keep their separators."""
    return F.array_remove(F.split(text, rf"(?:(?!(?<=\p{{N}}){SEPARATOR}\p{{N}})[^\p{{L}}\p{{M}}\p{{N}}])++", -1), "")


def template_windows(text: Column, width: int) -> Column:
    """Hashes of the text's template windows in both readings.

    A text of fewer words than ``width`` is one window, one without words none.
    """
    whole = lambda w: F.when(F.size(w).between(1, width - 1), F.array(F.xxhash64(w))).otherwise(windows(w, width))
    return let(marked(text), lambda m: F.concat(*(let(template_words(template(m, openers)), whole) for openers in READINGS)))


def benchmark_windows(benchmark: DataFrame, width: int, least_share: float) -> DataFrame:
    """Distinct (item_id, openers, hash, n_windows, rare) that identify each item in each reading.

    Windows of mostly placeholders would match anywhere, so they only count for items that
    have no others. Whoever holds a ``least_share`` of an item's windows holds one of its ``rare``
    ones: those that the fewest items have, one more than may be missing.
    """
    reading = lambda openers: F.struct(F.lit(openers).alias("openers"), template_words(template(marked(F.col("text")), openers)).alias("w"))
    key = ["item_id", "openers"]
    rows = benchmark.where("item_id IS NOT NULL").select("item_id", F.explode(F.array(*map(reading, READINGS))).alias("b"))
    rows, size = rows.select("item_id", "b.openers", "b.w"), F.size("w")
    rows = rows.select(*key, "w", F.explode(indexes(1, F.greatest(size - (width - 1), F.least(size, F.lit(1))))).alias("i"))
    rows = rows.select(*key, F.slice("w", F.col("i"), width).alias("w"))
    literal = F.size(F.filter("w", lambda x: ~x.isin(NUMBER, NAME, UNIT)))
    rows = rows.select(*key, F.xxhash64("w").alias("hash"), (2 * literal > F.size("w")).alias("telling")).distinct()
    of_item = Window.partitionBy(*key)
    rows = rows.withColumn("any", F.max("telling").over(of_item)).where(F.col("telling") | ~F.col("any"))
    rows = rows.select(*key, "hash", F.count("*").over(of_item).alias("n_windows"))
    rows = rows.join(rows.groupBy("hash").agg(F.count("*").alias("n_items")), "hash")
    place = F.row_number().over(of_item.orderBy("n_items", "hash"))
    may_miss = F.col("n_windows") - F.ceil(least_share * F.col("n_windows"))
    return rows.select(*key, "hash", "n_windows", (place <= may_miss + 1).alias("rare"))


def slot_rows(texts: DataFrame, key: str, width: int) -> DataFrame:
    """(key, text_hash, openers, hash, at, slots): where each window with placeholders starts and the values behind them."""
    text = F.col("text")
    reading = lambda openers: F.struct(
        F.lit(openers).alias("openers"), template_words(template(marked(text), openers)).alias("t"), raw_words(text).alias("raw")
    )
    key_columns = [key, "text_hash", "openers"]
    rows = texts.select(key, F.xxhash64(text).alias("text_hash"), F.explode(F.array(*map(reading, READINGS))).alias("b"))
    rows = rows.select(key, "text_hash", "b.openers", "b.t", "b.raw")
    size = F.size("t")
    rows = rows.select(*key_columns, "t", "raw", F.explode(indexes(1, F.greatest(size - (width - 1), F.least(size, F.lit(1))))).alias("at"))
    rows = rows.select(*key_columns, "at", F.slice("t", F.col("at"), width).alias("t"), F.slice("raw", F.col("at"), width).alias("raw"))
    rows = rows.where(F.arrays_overlap("t", F.array(*map(F.lit, (NUMBER, NAME, UNIT)))))
    value = lambda word, i: F.when(word.isin(NUMBER, NAME, UNIT), F.lower(F.get("raw", i)))
    return rows.select(*key_columns, "at", F.xxhash64("t").alias("hash"), F.transform("t", value).alias("slots"))


def slot_consistency(pairs: DataFrame, documents: DataFrame, benchmark: DataFrame, width: int) -> DataFrame:
    """(doc_id, item_id, openers, consistency): how uniformly each value of an item was replaced, 0 to 1.

    Windows at the same distance in both texts belong to one copy, so a document may hold an
    item several times with other values. The copy in which most values agree decides: windows of
    numbers alone also match at other distances, in a table for instance, and say nothing there.
    """
    inside = slot_rows(documents.join(pairs.select("doc_id").distinct(), "doc_id", "left_semi"), "doc_id", width)
    items = slot_rows(benchmark, "item_id", width).select("item_id", "openers", "hash", F.col("at").alias("item_at"), F.col("slots").alias("item_slots"))
    copy = ["doc_id", "item_id", "openers", "text_hash", "shift"]
    slots = (
        pairs.select("doc_id", "item_id", "openers")
        .join(items, ["item_id", "openers"])
        .join(inside, ["doc_id", "openers", "hash"])
        .select(*copy[:-1], (F.col("at") - F.col("item_at")).alias("shift"), F.explode(F.arrays_zip("item_slots", "slots")).alias("s"))
        .where("s.item_slots IS NOT NULL")
    )
    values = slots.groupBy(*copy, "s.item_slots", "s.slots").count()
    best = values.groupBy(*copy, "item_slots").agg(F.max("count").alias("most"), F.sum("count").alias("all"))
    copies = best.groupBy(*copy).agg(F.sum("most").alias("agreeing"), (F.sum("most") / F.sum("all")).alias("consistency"))
    return copies.groupBy(*copy[:3]).agg(F.max(F.struct("agreeing", "consistency"))["consistency"].alias("consistency"))


def contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    width: int = WINDOW_WORDS,
    least_share: float = LEAST_SHARE,
    least_consistent: float = LEAST_CONSISTENT,
) -> DataFrame:
    """Pairs of a document and a benchmark item it contains.

    Returns doc_id, item_id, found_windows, item_windows and slot_consistency (1 for an item
    without placeholders). An item counts as contained from a ``least_share`` of its distinct
    windows. An item of fewer than ``width`` words is only found in documents that consist of the
    same words, not within longer ones, where a word or two would match by chance. Null texts and
    ids contain nothing, rows that share an id count as one document, and without documents or
    items there are no pairs.
    """
    documents = documents.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", "text")
    benchmark = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text")
    wanted = materialize(benchmark_windows(benchmark, width, least_share), "benchmark-windows")
    rare = wanted.where("rare").select("hash", "item_id", "openers")
    lookup = F.broadcast(rare) if rare.count() <= MOST_SENT_WINDOWS else rare
    hashes = lambda texts: texts.select("doc_id", F.explode(template_windows(F.col("text"), width)).alias("hash"))
    likely = materialize(hashes(documents).join(lookup, "hash").select("doc_id", "item_id", "openers").distinct(), "likely-items")
    inside = hashes(documents.join(likely.select("doc_id").distinct(), "doc_id", "left_semi")).distinct()
    pairs = (
        inside.join(likely.join(wanted, ["item_id", "openers"]), ["doc_id", "hash"])
        .groupBy("doc_id", "item_id", "openers")
        .agg(F.count("*").alias("found_windows"), F.first("n_windows").alias("item_windows"))
        .where(F.col("found_windows") >= least_share * F.col("item_windows"))
    )
    pairs = materialize(pairs, "contained-items")
    judged = pairs.join(slot_consistency(pairs, documents, benchmark, width), ["doc_id", "item_id", "openers"], "left")
    judged = judged.withColumn("slot_consistency", F.coalesce("consistency", F.lit(1.0))).where(F.col("slot_consistency") >= least_consistent)
    # Of the readings in which the item is found, the one that agrees best.
    columns = ["slot_consistency", "found_windows", "item_windows"]
    best = judged.groupBy("doc_id", "item_id").agg(F.max(F.struct(*columns)).alias("best"))
    return best.select("doc_id", "item_id", "best.found_windows", "best.item_windows", "best.slot_consistency")


def find_contamination(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    return contaminated(read_input(spark, input_dir, "documents"), read_input(spark, input_dir, "benchmark"))
