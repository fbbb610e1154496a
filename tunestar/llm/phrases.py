"""Word pairs and triples that belong together, by Toivonen's sampling method.

A sample of the documents proposes frequent phrases. One pass over all documents then counts the
proposed phrases and their border: the phrases that were not proposed although all their parts
were. A border phrase that turns out frequent may be part of longer frequent phrases that nobody
has counted, so further passes count those, until no such phrase is left. Every count that is used
comes from a pass over all documents; the sample only saves counting phrases that cannot be frequent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tunestar.session import materialize
from tunestar.sources.tables import read_input

LONGEST = 3
LEAST_TIMES = 10
TOP = 2000
# A longer phrase with this share of a phrase's occurrences, in per cent, replaces it.
COVERED = 50

# One document in so many is in the sample, and a phrase found twice there is proposed.
SAMPLE_EVERY = 5
PROPOSED_TIMES = 2
# Bits of the table that tells tasks which phrases were proposed: 16 MB, whatever the input's size.
# Phrases that share a bit with a proposed one are counted too, which costs time and changes no result.
FILTER_BITS = 1 << 27
# Words whose numbers a worker remembers before it starts over, and characters it takes at a time.
REMEMBERED = 400_000
BATCH_CHARS = 6_000_000

UNDETERMINED = "und"

# Lower case for A-Z; a byte that UTF-8 never uses for the marks that end a piece of text.
BREAK = b"\xff"
PREPARE = bytes.maketrans(
    bytes(range(ord("A"), ord("Z") + 1)) + b".,;:!?\n\x0b\x0c\r",
    bytes(range(ord("a"), ord("z") + 1)) + BREAK * 10,
)

COUNTED = "lang string, words int, phrase string, code long, times long"


class _Words(dict):
    """Numbers words in order of appearance, from 1; 0 is the end of a piece of text."""

    def __init__(self) -> None:
        super().__init__({BREAK: 0})
        self.names = [b""]

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self.names)
        self.names.append(word)
        return number


def _mixed(codes: np.ndarray) -> np.ndarray:
    codes = (codes ^ (codes >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return codes ^ (codes >> np.uint64(29))


def _has(bits: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Whether the bit of each code is set."""
    places = codes & np.uint64(len(bits) * 8 - 1)
    return (bits[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8)) & 1 > 0


class PhraseCounter:
    """Counts the phrases of texts whose parts all pass ``wanted``, a table of bits by phrase code.

    Without ``wanted`` every phrase counts. Phrases whose parts all pass ``known`` have been counted
    before and are left out, single words included if there is a ``known``.
    """

    def __init__(self, longest: int, wanted: np.ndarray | None = None, known: np.ndarray | None = None) -> None:
        self.longest, self.wanted, self.known = longest, wanted, known
        self.words = _Words()

    def __call__(self, lang: str, texts: list[str]) -> Iterator[pa.RecordBatch]:
        if len(self.words) > REMEMBERED:
            self.words = _Words()
        joined = BREAK.join(text.encode().translate(PREPARE) for text in texts)
        tokens = joined.replace(BREAK, b" " + BREAK + b" ").split()
        numbers = np.fromiter(map(self.words.__getitem__, tokens), np.int64, len(tokens))
        distinct, at, times = np.unique(np.append(numbers, 0), return_inverse=True, return_counts=True)
        at = at[:-1]  # a break was appended so that number 0 is always there
        names = pa.array([self.words.names[i] for i in distinct], pa.binary()).cast(pa.string())
        seed = np.uint64(xxh64_intdigest(lang))
        single = np.fromiter((xxh64_intdigest(self.words.names[i]) for i in distinct), np.uint64, len(distinct)) ^ seed
        here = np.flatnonzero(at)  # where phrases of the present length start
        if self.known is None:
            yield self._rows(lang, 0, pa.array([""]), np.zeros(1, np.uint64), np.array([len(here)]))
            yield self._rows(lang, 1, names[1:], _mixed(single[1:]), times[1:])
        codes, phrases, of_start = single, names, at
        before = np.full(len(single), self.known is not None)  # phrases that an earlier pass has seen
        for words in range(2, self.longest + 1):
            # Both the phrase without its last word and the one without its first must pass.
            hashed = _mixed(codes)
            passes = np.ones(len(codes), bool) if self.wanted is None else _has(self.wanted, hashed)
            extended = before if self.known is None else before & _has(self.known, hashed)
            follows = np.zeros(len(at) + 1, bool)
            follows[here] = True
            here = here[follows[here + 1]]
            first, second = of_start[here], of_start[here + 1]
            keep = passes[first] & passes[second]
            here, first, second = here[keep], first[keep], second[keep]
            last = at[here + words - 1]
            pairs, index, times = np.unique(first << 32 | last, return_inverse=True, return_counts=True)
            first, last = pairs >> 32, pairs & 0xFFFFFFFF
            # The second part of each distinct phrase, from any place that has it.
            part = np.zeros(len(pairs), np.int64)
            part[index] = second
            codes = _mixed(codes[first]) * np.uint64(0xD6E8FEB86659FD93) + single[last]
            phrases = pc.binary_join_element_wise(phrases.take(pa.array(first)), names.take(pa.array(last)), " ")
            before = extended[first] & extended[part]
            yield self._rows(lang, words, phrases.filter(pa.array(~before)), _mixed(codes[~before]), times[~before])
            of_start = np.zeros(len(at) + 1, np.int64)
            of_start[here] = index

    def _rows(self, lang: str, words: int, phrases: pa.Array, codes: np.ndarray, times: np.ndarray) -> pa.RecordBatch:
        n = len(phrases)
        columns = [pa.array([lang] * n, pa.string()), pa.array(np.full(n, words, np.int32)), phrases.cast(pa.string())]
        columns += [pa.array(codes.view(np.int64)), pa.array(times.astype(np.int64))]
        return pa.RecordBatch.from_arrays(columns, names=["lang", "words", "phrase", "code", "times"])


def count_phrases(
    documents: DataFrame, longest: int = LONGEST, wanted: np.ndarray | None = None, known: np.ndarray | None = None
) -> DataFrame:
    """Occurrences of each phrase per language of ``documents`` (lang, text), as ``PhraseCounter`` selects them.

    A row with no words and an empty phrase holds the number of all words of the language.
    """
    tables = documents.sparkSession.sparkContext.broadcast((wanted, known))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = PhraseCounter(longest, *tables.value)
        held: dict[str, list[str]] = {}
        sizes: dict[str, int] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"], strict=True):
                text = text.as_py() or ""
                held.setdefault(lang, []).append(text)
                sizes[lang] = sizes.get(lang, 0) + len(text)
                if sum(sizes.values()) >= BATCH_CHARS:
                    most = max(sizes, key=sizes.__getitem__)
                    sizes.pop(most)
                    yield from count(most, held.pop(most))
        for lang, texts in held.items():
            yield from count(lang, texts)

    texts = documents.select(F.coalesce("lang", F.lit(UNDETERMINED)).alias("lang"), "text")
    counted = texts.mapInArrow(rows, COUNTED)
    return counted.groupBy("lang", "words", "phrase", "code").agg(F.sum("times").alias("times"))


def code_bits(phrases: DataFrame, size: int = FILTER_BITS) -> np.ndarray:
    """A table of ``size`` bits in which the bit of each phrase's code is set."""
    place = F.col("code").bitwiseAND(F.lit(size - 1)) + 1  # Spark's bitmap functions count from 1
    parts = phrases.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    table = np.zeros(size // 8, np.uint8)
    for part, bits in parts.toLocalIterator():
        table[(part - 1) * len(bits) :][: len(bits)] = np.frombuffer(bits, np.uint8)
    return table


def frequent_phrases(
    documents: DataFrame, longest: int = LONGEST, least_times: int = LEAST_TIMES,
    sample_every: int = SAMPLE_EVERY, filter_bits: int = FILTER_BITS,
) -> DataFrame:
    """All phrases of up to ``longest`` words found ``least_times`` times or more, per language, with exact counts.

    Columns: lang, words, phrase, code, times. The row with 0 words holds the number of all words.
    """
    sample = documents.where(F.pmod(F.xxhash64("text"), F.lit(sample_every)) == 0)
    proposed = count_phrases(sample, longest).where((F.col("times") >= PROPOSED_TIMES) & F.col("words").between(1, longest - 1))
    wanted, known = code_bits(proposed, filter_bits), None
    found = None
    while True:
        counted = count_phrases(documents, longest, wanted, known).where((F.col("times") >= least_times) | (F.col("words") == 0))
        new = materialize(counted, "frequent-phrases")
        found = new if found is None else found.unionAll(new)
        known = wanted
        wanted = known | code_bits(new.where(F.col("words").between(1, longest - 1)), filter_bits)
        if (wanted == known).all():  # every part of a longer phrase had been proposed
            return found


def collocations(
    documents: DataFrame, longest: int = LONGEST, least_times: int = LEAST_TIMES, covered: int = COVERED, top: int = TOP,
    sample_every: int = SAMPLE_EVERY, filter_bits: int = FILTER_BITS,
) -> DataFrame:
    """The ``top`` phrases of each language whose words occur together more often than apart.

    ``documents`` has the columns lang (null counts as ``und``) and text (null as empty); other columns
    and repeated rows change nothing but the counts. A-Z count as a-z and no phrase crosses a mark that
    ends a clause or line. A phrase of two words or more, found ``least_times`` times, is cut in two at the place
    that scores lowest; the score compares how often it occurs (``a``) with its first part (``l``) and the rest
    (``r``), in millionths: a * a / (l * r). Phrases inside a longer one that has at least
    ``covered`` per cent of their occurrences are left out. ``n`` is the number of words of the language.
    Ties in score go to the more frequent phrase, then to the first by bytes. No text gives no rows.
    """
    found = frequent_phrases(documents, longest, least_times, sample_every, filter_bits)
    totals = found.where("words = 0").groupBy("lang").agg(F.sum("times").alias("n"))
    counts = found.where("words > 0").select("lang", "words", "phrase", F.col("times").alias("a"))
    candidates = counts.where("words > 1")

    word = F.split("phrase", " ")
    cut = lambda k: F.struct(
        k.alias("k"), F.array_join(F.slice(word, 1, k), " ").alias("first"), F.array_join(F.slice(word, k + 1, longest), " ").alias("rest")
    )
    cuts = candidates.select("lang", "phrase", "a", F.explode(F.transform(F.sequence(F.lit(1), F.col("words") - 1), cut)).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "cut.*")
    part = lambda name, times: counts.select("lang", F.col("phrase").alias(name), F.col("a").alias(times))
    scored = cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"])
    exact = lambda name: F.col(name).cast("decimal(15,0)")  # products pass 64 bits
    scored = scored.withColumns({"over": exact("a") * exact("a") * 1_000_000, "under": exact("l") * exact("r")})
    scored = scored.withColumn("score", F.expr("over div under"))
    lowest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    def inside(words: int) -> DataFrame:
        """Phrases that lie within longer ones of ``words`` words, with those ones' occurrences."""
        runs = [F.array_join(F.slice(word, start, size), " ") for size in range(2, words) for start in range(1, words - size + 2)]
        longer = candidates.where(F.col("words") == words)
        return longer.select("lang", F.explode(F.array(*runs)).alias("phrase"), F.col("a").alias("longer"))

    kept = lowest
    for words in range(3, longest + 1):
        within = inside(words).groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
        within = within.join(candidates.select("lang", "phrase", "a"), ["lang", "phrase"]).where(F.col("longer") * 100 >= F.col("a") * covered)
        kept = kept.join(within.select("lang", "phrase"), ["lang", "phrase"], "left_anti")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score").withColumn("rank", F.row_number().over(best))
    ranked = ranked.where(F.col("rank") <= top).join(F.broadcast(totals), "lang")  # one row a language
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def mine_phrases(spark: SparkSession, input_dir: str) -> DataFrame:
    """The phrases whose words belong together most, for each language of the documents."""
    return collocations(read_input(spark, input_dir, "documents"))
