"""Line-first cleaning of documents.

Each line is held against rules on punctuation, navigation and boilerplate. Lines that fail are
removed, and a document that loses too much of its text this way is rejected, as is one that is
too short or repeats itself too much. Everything is computed within the row, so a document of
any source and length costs no shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.llm.expressions import WORD_BREAK_CHARS, count_chars, let, windows, words_of
from tunestar.sources.tables import read_input

LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5
# A document must keep at least this share of its characters.
LEAST_TEXT_KEPT = 0.5

# A menu with one entry a line: at least three lines in a row, each this short and without closing punctuation.
# Prose that is broken into lines has longer ones.
MENU_LINE_CHARS = 40
CLOSED = r"[.!?…:;,。！？\"'”’)\]]\s*$"
SYMBOLS = "#*$%&|<>"
# A line of navigation strings its entries together with these.
SEPARATORS = "|»›•·"
BOILERPLATE = (
    "accept cookies",
    "all rights reserved",
    "back to top",
    "click here",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "share this",
    "sign up",
    "skip to content",
    "subscribe to",
    "terms of service",
    "terms of use",
)


def line_passes(line: Column) -> Column:
    """Whether a line reads as prose; blank lines pass."""
    size = F.char_length(line)
    lowered = F.lower(line)
    unpunctuated = (size > 200) & ~line.rlike(rf"[\p{{L}}\p{{N}}]\W*{CLOSED}")
    navigation = count_any(line, SEPARATORS) >= 3
    symbols = 10 * count_chars(line, SYMBOLS) > size
    shouting = (line == F.upper(line)) & (line != lowered) & (size >= 20)
    boilerplate = reduce(Column.__or__, (lowered.contains(phrase) for phrase in BOILERPLATE)) & (size < 300)
    return ~(unpunctuated | navigation | symbols | shouting | boilerplate)


def lines_kept(lines: Column) -> Column:
    """The lines that read as prose and are no part of a menu; ``lines`` must be bound by ``let``.

    Blank lines between the entries of a menu do not end it.
    """
    kind = lambda line: (
        F.when(~line_passes(line), "f")
        .when(F.char_length(line) > MENU_LINE_CHARS, "p")
        .when(~line.rlike(r"\S"), "b")
        .when(line.rlike(CLOSED), "p")
        .otherwise("m")
    )
    # One letter a line; an entry with two others before, around or after it fails.
    menu = "m(?=b{0,9}mb{0,9}m)|(?<=mb{0,9})m(?=b{0,9}m)|(?<=mb{0,9}mb{0,9})m"
    kinds = F.split(F.regexp_replace(F.array_join(F.transform(lines, kind), ""), menu, "f"), "")
    return let(kinds, lambda k: F.filter(lines, lambda line, i: F.get(k, i) != "f"))


def count_any(text: Column, chars: str) -> Column:
    """How often any of ``chars``, of any byte width, occurs in a text."""
    each = [(F.octet_length(text) - F.octet_length(F.replace(text, F.lit(c), F.lit("")))) / len(c.encode()) for c in chars]
    return sum(each[1:], each[0])


def repeated_words(words: Column, width: int = REPEAT_WINDOW) -> Column:
    """Words that lie in a window of ``width`` words found at least twice in the same text."""

    def covered(hashes: Column) -> Column:
        def positions(ordered: Column) -> Column:
            same = lambda x, j: F.coalesce(F.get(ordered, j)["h"] == x["h"], F.lit(False))
            twice = F.filter(ordered, lambda x, j: same(x, j - 1) | same(x, j + 1))
            return F.sort_array(F.transform(twice, lambda x: x["i"]))

        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        # Overlapping windows count their common words once.
        step = lambda at: F.transform(at, lambda p, j: F.coalesce(F.least(F.get(at, j + 1) - p, F.lit(width)), F.lit(width)))
        total = lambda at: F.aggregate(step(at), F.lit(0), lambda a, b: a + b)
        return let(let(ordered, positions), total)

    found = lambda hashes: F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(covered(hashes))
    return let(let(words, lambda w: windows(w, width)), found)


def clean(documents: DataFrame) -> DataFrame:
    """``documents`` with text statistics, ``cleaned`` text and the verdict ``kept``.

    Added columns: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    cleaned and kept; columns of these names are replaced. A null text counts as empty: it has no
    words, so it fails. Repeated rows and ids are judged row by row.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.split(text, "\n", -1)
    spoken = lambda ls: F.filter(ls, lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    measured = documents.withColumn(
        "_counts",
        let(
            words_of(text),
            lambda w: F.struct(F.size(w).cast("long").alias("words"), repeated_words(w).cast("long").alias("repeated")),
        ),
    ).withColumns(
        {
            "_dup_lines": let(spoken(lines), lambda ls: F.size(ls) - F.size(F.array_distinct(ls))),
            "cleaned": F.array_join(let(lines, lines_kept), "\n"),
        }
    )
    failed = (F.col("_counts.words") < LEAST_WORDS) | (
        100 * F.col("_counts.repeated") > MOST_REPEATED_PERCENT * F.col("_counts.words")
    )
    return measured.withColumns(
        {
            "n_words": F.col("_counts.words"),
            "word_chars": (F.char_length(text) - count_chars(text, WORD_BREAK_CHARS)).cast("long"),
            "n_symbols": count_chars(text, SYMBOLS).cast("long"),
            "n_dup_lines": F.col("_dup_lines").cast("long"),
            "n_repeat_words": F.col("_counts.repeated"),
            "base_failed": failed,
            "kept": ~failed & (F.char_length("cleaned") >= LEAST_TEXT_KEPT * F.char_length(text)),
        }
    ).drop("_counts", "_dup_lines")


def judge_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Statistics and verdict of the cleaning rules for every document."""
    return clean(read_input(spark, input_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
