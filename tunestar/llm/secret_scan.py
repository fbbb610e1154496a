"""Secrets in texts: assignments, access keys and hex strings, and any other string that looks random.

Long strings of letters and digits go through a battery of randomness tests over the alphabet of
their inferred encoding: are all its characters equally frequent (chi-squared), do high and low
ones alternate as often as by chance (runs), and is a character independent of the one before
(serial correlation)? Strings for which randomness is rejected are ordinary names, paths and
numbers. The level of rejection is set for each length class by Benjamini and Hochberg's rule, so
at most a stated share of the strings cleared are in fact random. What remains is reported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.llm.expressions import indexes, let
from tunestar.sources.tables import read_input

# Kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "random")

ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
LEAST_ASSIGNED = 6
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"

# Strings that are tested: long, with a letter and a digit or with letters of both cases.
TESTED = r"[A-Za-z0-9+/_=-]{20,}"
LENGTH_CLASSES = (24, 32, 48, 64, 128)
FALSE_CLEARANCE = 0.05
# p-values are compared in steps of a tenth of a power of ten, down to 1e-30.
STEPS = 300

ENCODINGS = {
    "hex": ("^([0-9a-f]+|[0-9A-F]+)$", "0123456789abcdef"),
    "base32": ("^[A-Z2-7]+=*$", "abcdefghijklmnopqrstuvwxyz234567"),
    "base36": ("^([0-9a-z]+|[0-9A-Z]+)$", "0123456789abcdefghijklmnopqrstuvwxyz"),
}
BASE64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"

# Texts are scanned in pieces, so that time grows with their length. A piece ends after a character that is in no
# secret, or at a space between two words: no match of any pattern above reaches across.
PIECE_CHARS = 16_384
PIECE = rf"""(?s).{{1,{PIECE_CHARS}}}+.*?(?:[^A-Za-z0-9+/_.=:"'\x20-]|(?<=[A-Za-z0-9])\x20(?=[A-Za-z0-9])|\z)"""

SPANS = "array<struct<start:int,kind:int,end:int>>"
REPLACEMENT = "[secret]"


def pieces(text: Column) -> Column:
    """(at, text) of each piece of a text, ``at`` being the number of code points before it."""

    def placed(parts: Column) -> Column:
        ends = F.aggregate(parts, F.array(F.lit(0)), lambda a, part: F.concat(a, F.array(F.element_at(a, -1) + F.char_length(part))))
        return let(ends, lambda e: F.transform(parts, lambda part, i: F.struct(F.get(e, i).alias("at"), part.alias("text"))))

    return let(F.regexp_extract_all(text, F.lit(PIECE), F.lit(0)), placed)


def moved(spans: Column, by: Column) -> Column:
    """The spans with their places counted from ``by`` code points earlier."""
    return F.transform(spans, lambda x: F.struct((x["start"] + by).alias("start"), x["kind"].alias("kind"), (x["end"] + by).alias("end")))


def located(text: Column, pattern: str, kind: str) -> Column:
    """(start, kind, end, found) of each match in code points, leftmost first and not overlapping.

    What lies between the matches gives their places.
    """
    between, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    none = F.array().cast("array<struct<start:int,kind:int,end:int,found:string>>")

    def place(parts: Column) -> Column:
        def append(state: Column, i: Column) -> Column:
            start = state["at"] + F.char_length(F.get(parts["between"], i))
            match = F.get(parts["found"], i)
            end = start + F.char_length(match)
            span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"), match.alias("found"))
            return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

        first = F.struct(F.lit(0).alias("at"), none.alias("spans"))
        return F.aggregate(indexes(0, F.size(parts["found"])), first, append, lambda state: state["spans"])

    matched = let(F.struct(between.alias("between"), found.alias("found")), place)
    return F.when(text.rlike(pattern), matched).otherwise(none)


def known_spans(text: Column) -> Column:
    """Spans of the three fixed patterns, by start and then kind."""
    assigned = F.filter(
        located(text, ASSIGNMENT, "assign"),
        lambda x: F.char_length(F.regexp_extract(x["found"], ASSIGNMENT, 2)) >= LEAST_ASSIGNED,
    )
    spans = F.concat(assigned, located(text, ACCESS_KEY, "access"), located(text, HEX, "hex"))
    return F.sort_array(F.transform(spans, lambda x: F.struct(x["start"], x["kind"], x["end"])).cast(SPANS))


def upper_tail(z: Column) -> Column:
    """P(Z > z) of a standard normal variable, to about two digits."""
    size = F.abs(z)
    tail = F.exp(-0.717 * size - 0.416 * size * size) / 2
    return F.when(z >= 0, tail).otherwise(1 - tail)


def case_changes(found: Column) -> Column:
    """The p-value of the changes of case between neighbouring letters: small for words, which have few."""
    pairs = F.regexp_count(found, F.lit("[A-Za-z](?=[A-Za-z])")).cast("double")
    changes = F.regexp_count(found, F.lit("[a-z](?=[A-Z])|[A-Z](?=[a-z])"))
    return F.when(pairs > 0, 2 * upper_tail(F.abs(2 * changes - pairs) / F.sqrt(pairs))).otherwise(1.0)


def randomness(found: Column) -> Column:
    """The p-value of ``found`` as a random string of its encoding: small for ordinary text."""
    digits = F.replace(F.translate(found, "-_", "+/"), F.lit("="), F.lit(""))
    alphabet = F.when(found.rlike("^[A-Za-z]+=*$"), F.lit(BASE64[:52])).otherwise(F.lit(BASE64))
    lowered = F.lower(digits)
    for pattern, letters in reversed(ENCODINGS.values()):
        digits = F.when(found.rlike(pattern), lowered).otherwise(digits)
        alphabet = F.when(found.rlike(pattern), F.lit(letters)).otherwise(alphabet)

    def battery(s: Column) -> Column:
        n, k = F.char_length(s["digits"]).cast("double"), F.char_length(s["alphabet"]).cast("double")

        count = lambda c: n - F.char_length(F.replace(s["digits"], c, F.lit("")))
        squares = F.aggregate(F.split(s["alphabet"], ""), F.lit(0.0), lambda a, c: a + count(c) * count(c))
        spread = 2 / (9 * (k - 1))
        uniform = upper_tail((F.cbrt((k * squares / n - n) / (k - 1)) - (1 - spread)) / F.sqrt(spread))

        values = F.transform(F.split(s["digits"], ""), lambda c: F.instr(s["alphabet"], c) - (k + 1) / 2)

        def in_order(v: Column) -> Column:
            total = lambda f: F.aggregate(F.transform(v, f), F.lit(0.0), lambda a, x: a + x)
            after = lambda i: F.get(v, i + 1)
            sums = F.struct(
                total(lambda x, i: F.when(x > 0, 1.0).otherwise(0.0)).alias("high"),
                total(lambda x, i: F.when((x > 0) != (after(i) > 0), 1.0).otherwise(0.0)).alias("turns"),
                total(lambda x, i: F.coalesce(x * after(i), F.lit(0.0))).alias("products"),
                total(lambda x, i: x * x).alias("power"),
            )
            return let(sums, least_likely)

        def least_likely(sums: Column) -> Column:
            mean = 2 * sums["high"] * (n - sums["high"]) / n
            deviation = F.sqrt(F.greatest(mean * (mean - 1) / (n - 1), F.lit(1e-9)))
            # All on one side of the alphabet: as unlikely as n equal coin tosses.
            runs = F.when(mean == 0, F.pow(F.lit(2.0), 1 - n)).otherwise(2 * upper_tail(F.abs(sums["turns"] - mean) / deviation))
            serial = 2 * upper_tail(F.abs(sums["products"] / F.greatest(sums["power"], F.lit(1e-9))) * F.sqrt(n))
            return F.least(F.lit(1.0), 3 * F.least(uniform, runs, serial))

        return let(values, in_order)

    return F.when(F.char_length(digits) > 2, let(F.struct(digits.alias("digits"), alphabet.alias("alphabet")), battery)).otherwise(0.0)


def tested_strings(text: Column, known: Column | None = None) -> Column:
    """(start, end, length_class, level) of each tested string; the level is its p-value in tenths of powers of ten.

    Strings that touch one of the ``known`` spans are left out.
    """
    several_kinds = lambda x: x["found"].rlike("[A-Za-z]") & (x["found"].rlike("[0-9]") | (x["found"].rlike("[a-z]") & x["found"].rlike("[A-Z]")))
    mixed = F.filter(located(text, TESTED, "random"), several_kinds)
    if known is not None:
        mixed = F.filter(mixed, lambda t: ~F.exists(known, lambda b: (b["start"] < t["end"]) & (t["start"] < b["end"])))

    def test(x: Column) -> Column:
        size = x["end"] - x["start"]
        of_length = sum((F.when(size >= edge, 1).otherwise(0) for edge in LENGTH_CLASSES), F.lit(0))
        # Without a digit, long words and names must be told apart as well.
        wordlike = F.when(x["found"].rlike("[0-9]"), 1.0).otherwise(F.least(F.lit(1.0), 2 * case_changes(x["found"])))
        level = F.floor(-10 * F.log10(F.greatest(F.least(randomness(x["found"]), wordlike), F.lit(1e-30)))).cast("int")
        return F.struct(x["start"].alias("start"), x["end"].alias("end"), of_length.alias("length_class"), F.least(level, F.lit(STEPS)).alias("level"))

    return F.transform(mixed, test)


def clearance_levels(texts: DataFrame, false_clearance: float = FALSE_CLEARANCE) -> list[int]:
    """For each length class, the level from which a string is cleared as ordinary.

    The counts behind it cover every tested string of ``texts``; there are at most as many as
    classes times steps, so they are small enough for the driver at any input size.
    """
    parts = texts.select(F.explode(pieces(F.coalesce("text", F.lit("")))["text"]).alias("text"))
    tested = parts.select(F.explode(tested_strings(F.col("text"))).alias("t"))
    counts = tested.groupBy("t.length_class", "t.level").count().collect()
    levels = []
    for of_length in range(len(LENGTH_CLASSES) + 1):
        own = {r["level"]: r["count"] for r in counts if r["length_class"] == of_length}
        total, below, cleared = sum(own.values()), 0, STEPS + 1
        for level in sorted(own, reverse=True):
            below += own[level]
            if 10 ** (-level / 10) <= false_clearance * below / total:
                cleared = level
        levels.append(cleared)
    return levels


def scan(documents: DataFrame, false_clearance: float = FALSE_CLEARANCE) -> DataFrame:
    """``documents`` with ``base_spans`` (fixed patterns) and ``spans`` (with the random strings added).

    A span is (start, kind, end) in code points, end exclusive, ``kind`` an index into KINDS;
    both lists are ordered by start and kind. A random string that touches a span of a fixed
    pattern is not listed again. Null and empty texts have no spans; repeated rows and ids are
    scanned row by row. The texts are read twice: once to set the clearance levels.
    """
    levels = F.array(*map(F.lit, clearance_levels(documents, false_clearance)))

    def spans_of(piece: Column) -> Column:
        def with_random(known: Column) -> Column:
            random = F.transform(
                F.filter(tested_strings(piece["text"], known), lambda t: t["level"] < F.get(levels, t["length_class"])),
                lambda t: F.struct(t["start"], F.lit(KINDS.index("random")), t["end"]),
            )
            every = F.sort_array(F.concat(known, random.cast(SPANS)))
            return F.struct(moved(known, piece["at"]).alias("base"), moved(every, piece["at"]).alias("all"))

        return let(known_spans(piece["text"]), with_random)

    found = documents.withColumn("_found", F.transform(pieces(F.coalesce("text", F.lit(""))), spans_of))
    return found.withColumns({"base_spans": F.flatten("_found.base"), "spans": F.flatten("_found.all")}).drop("_found")


def redact(text: Column, spans: Column) -> Column:
    """The text with each span that ``scan`` found, or run of overlapping spans, replaced by a fixed note."""

    def without(piece: Column) -> Column:
        end = piece["at"] + F.char_length(piece["text"])
        inside = F.filter(spans, lambda x: (x["start"] >= piece["at"]) & (x["start"] < end))
        return let(moved(inside, -piece["at"]), lambda own: redact_piece(piece["text"], own))

    return F.when(F.size(spans) > 0, F.array_join(F.transform(pieces(text), without), "")).otherwise(text)


def redact_piece(text: Column, spans: Column) -> Column:
    """``redact`` for a short text."""

    def merge(merged: Column, x: Column) -> Column:
        last = F.get(merged, F.size(merged) - 1)
        grown = F.struct(last["start"].alias("start"), F.greatest(last["end"], x["end"]).alias("end"))
        own = F.array(F.struct(x["start"].alias("start"), x["end"].alias("end")))
        apart = F.coalesce(last["end"] < x["start"], F.lit(True))
        kept = F.when(apart, merged).otherwise(F.slice(merged, 1, F.greatest(F.size(merged) - 1, F.lit(0))))
        return F.concat(kept, F.when(apart, own).otherwise(F.array(grown)))

    merged = F.aggregate(spans, F.array().cast("array<struct<start:int,end:int>>"), merge)

    def cut(m: Column) -> Column:
        before = F.transform(
            m,
            lambda x, i: F.substring(
                text, F.coalesce(F.get(m, i - 1)["end"], F.lit(0)) + 1, x["start"] - F.coalesce(F.get(m, i - 1)["end"], F.lit(0))
            ),
        )
        rest = F.substring(text, F.get(m, F.size(m) - 1)["end"] + 1, F.char_length(text))
        return F.array_join(F.concat(before, F.array(rest)), REPLACEMENT)

    return F.when(F.size(spans) > 0, let(merged, cut)).otherwise(text)


def written(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(spans, lambda x: F.concat_ws(":", F.get(kinds, x["kind"]), x["start"].cast("string"), x["end"].cast("string"))), ","
    )


def find_secrets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every document's secrets: counts by pattern, a digest of the pattern spans, and all spans."""
    found = scan(read_input(spark, input_dir, "documents").select("doc_id", "text"))

    def count_of(kind: int) -> Column:
        return F.size(F.filter("base_spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    counts = [count_of(kind) for kind in range(3)]
    return found.select("doc_id", *counts, F.sha2(written(F.col("base_spans")), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
