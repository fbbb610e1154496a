"""Language identification in two steps: the family first, then the language within the family.

Each decision is a round of one-versus-one linear support vector machines over character
trigram profiles, so close relatives are told apart by a machine trained on just those two.
The machines are trained here, side by side in Spark tasks, on a bounded sample of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunestar.llm.pieces import bounded
from tunestar.sources.tables import read_input

# Language families by ISO 639-1 code. A language not listed is a family of its own.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "fy", "is", "lb", "nb", "nl", "nn", "no", "sv", "yi"],
    "romance": ["ca", "es", "fr", "gl", "it", "la", "oc", "pt", "ro"],
    "slavic": ["be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
    "baltic": ["lt", "lv"],
    "celtic": ["br", "cy", "ga", "gd"],
    "uralic": ["et", "fi", "hu"],
    "turkic": ["az", "kk", "ky", "tr", "tt", "uz"],
    "indic": ["bn", "gu", "hi", "mr", "ne", "pa", "ur"],
    "semitic": ["ar", "he", "mt"],
    "malayic": ["id", "ms"],
}
FAMILY_OF = {language: family for family, languages in FAMILIES.items() for language in languages}

UNDETERMINED = "und"
PROFILE_SIZE = 4096
# Labelled texts per language that the machines are trained on, at most.
TRAINING_TEXTS = 500


@cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def profiles(texts: list[str]) -> np.ndarray:
    """One row of unit length per text: square roots of its hashed character trigram shares.

    Letters count in lower case, everything else as a word boundary. A text without letters
    gives a row of zeros.
    """
    lowered = [f" {t.lower()} " for t in texts]
    lengths = np.fromiter(map(len, lowered), np.int64, len(lowered))
    codes = np.frombuffer("".join(lowered).encode("utf-32-le"), np.uint32)
    letter = _letters()[codes]
    codes = np.where(letter, codes, np.uint32(32))
    # Trigrams around a letter; none of them reaches into the next text.
    middle = np.flatnonzero(letter)
    mixed = codes[middle - 1] * np.uint32(2654435761) + codes[middle] * np.uint32(2246822519)
    mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(3266489917) + codes[middle + 1] * np.uint32(668265263)
    cell = ((mixed ^ (mixed >> np.uint32(13))) * np.uint32(374761393)) >> np.uint32(20)
    row = np.repeat(np.arange(len(texts)), lengths)[middle]
    counts = np.bincount(row * PROFILE_SIZE + cell, minlength=len(texts) * PROFILE_SIZE)
    table = np.sqrt(counts.reshape(len(texts), PROFILE_SIZE).astype(np.float32))
    return table / np.maximum(np.sqrt(np.square(table).sum(axis=1, keepdims=True)), 1e-12)


def fit_machine(x: np.ndarray, y: np.ndarray, penalty: float = 0.1) -> tuple[np.ndarray, float]:
    """Weights and offset of the linear support vector machine (squared hinge loss) for labels -1 and 1.

    Newton's method on the rows inside the margin; it ends when that set no longer changes.
    """
    x = x.astype(np.float64)
    kernel = x @ x.T + 1.0
    inside = np.ones(len(y), bool)
    for _ in range(50):
        beta = np.zeros(len(y))
        among = kernel[np.ix_(inside, inside)]
        beta[inside] = np.linalg.solve(among + penalty * np.eye(len(among)), y[inside])
        now = y * (kernel @ beta) < 1
        if (now == inside).all():
            break
        inside = now
    return x.T @ beta, float(beta.sum())


@dataclass
class Choice:
    """One-versus-one decision between ``options``; machine i favours the first of ``pairs[i]`` when positive."""

    options: list[str]
    pairs: list[tuple[int, int]]
    weights: np.ndarray
    offsets: np.ndarray

    def decide(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The winner's index for each row, and how surely it beat its closest rival (0 to 1).

        Most duels won wins; the sum of its margins breaks ties.
        """
        if len(self.options) == 1:
            return np.zeros(len(rows), np.int64), np.ones(len(rows))
        margins = rows @ self.weights + self.offsets
        wins = np.zeros((len(rows), len(self.options)))
        closest = np.full(wins.shape, np.inf)
        for i, (a, b) in enumerate(self.pairs):
            for option, margin in ((a, margins[:, i]), (b, -margins[:, i])):
                wins[:, option] += (margin > 0) + 1e-3 * np.tanh(margin)
                closest[:, option] = np.minimum(closest[:, option], margin)
        best = wins.argmax(axis=1)
        return best, 1 / (1 + np.exp(-4 * closest[np.arange(len(rows)), best]))


@dataclass
class LanguageModel:
    families: Choice | None
    languages: list[Choice]

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Language and score of each text; ``und`` and 0 for texts without a letter."""
        found, scores = np.full(len(texts), UNDETERMINED, dtype=object), np.zeros(len(texts))
        rows = profiles(texts)
        known = np.flatnonzero(rows.any(axis=1))
        if self.families is None or not len(known):
            return found.tolist(), scores
        family, sure = self.families.decide(rows[known])
        for i, choice in enumerate(self.languages):
            own = known[family == i]
            if len(own):
                best, within = choice.decide(rows[own])
                found[own] = np.array(choice.options, dtype=object)[best]
                scores[own] = sure[family == i] * within
        return found.tolist(), scores


def train(labelled: DataFrame, texts_per_language: int = TRAINING_TEXTS) -> LanguageModel:
    """Train on ``labelled`` (doc_id, text, lang); rows with a null or letterless text, null lang or null doc_id do not count.

    Of rows that share doc_id and lang, the least text counts.

    The sample holds ``texts_per_language`` texts of each language at most, drawn by a hash of
    doc_id, so it is the same at every run. Each pair of families, and of languages within a
    family, is one task that fits its own machine.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & F.col("text").rlike(r"\p{L}"))
    # A share of each language that holds several times as many texts as needed goes on to the
    # exact choice, so a language with most of the rows does not fill one task.
    sizes = labelled.where("lang IS NOT NULL").groupBy("lang").agg((F.lit(4.0 * texts_per_language) / F.count("*")).alias("share"))
    drawn = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / float(1 << 53)
    in_order = Window.partitionBy("lang").orderBy("drawn", "doc_id")
    chosen = (
        usable.select("doc_id", "lang", drawn.alias("drawn"))
        .join(sizes, "lang")
        .where("drawn <= share")
        .dropDuplicates(["doc_id", "lang"])
        .withColumn("place", F.row_number().over(in_order))
        .where(F.col("place") <= texts_per_language)
        .select("doc_id", "lang", "place")
    )
    chosen = [tuple(r) for r in chosen.collect()]  # ids of the bounded sample
    languages = sorted({lang for _, lang, _ in chosen})
    if not languages:
        return LanguageModel(None, [])
    by_family: dict[str, list[str]] = {}
    for language in languages:
        by_family.setdefault(FAMILY_OF.get(language, language), []).append(language)
    families = sorted(by_family)

    duels = []  # (duel, language, side, texts of that language)
    for a, b in combinations(families, 2):
        for family, side in ((a, 1.0), (b, -1.0)):
            members = by_family[family]
            duels += [(f"{a} {b}", m, side, -(-texts_per_language // len(members))) for m in members]
    for members in by_family.values():
        for a, b in combinations(members, 2):
            duels += [(f"{a}/{b}", a, 1.0, texts_per_language), (f"{a}/{b}", b, -1.0, texts_per_language)]
    machines = {}
    if duels:
        spark = labelled.sparkSession
        sides = spark.createDataFrame(duels, "duel string, lang string, side double, most int")
        sample = spark.createDataFrame(chosen, "doc_id long, lang string, place int")
        rows = (
            usable.select("doc_id", "lang", "text")
            .join(F.broadcast(sample), ["doc_id", "lang"])
            .groupBy("doc_id", "lang", "place")
            .agg(F.min("text").alias("text"))
            .join(F.broadcast(sides), "lang")
            .where("place <= most")
        )

        def fit(group: pd.DataFrame) -> pd.DataFrame:
            group = group.sort_values(["doc_id", "side"])
            x = np.concatenate([profiles(some) for some in bounded(group["text"], rows=500)])
            weights, offset = fit_machine(x, group["side"].to_numpy())
            return pd.DataFrame({"duel": [group["duel"].iloc[0]], "weights": [weights.tolist()], "offset": [offset]})

        fitted = rows.groupBy("duel").applyInPandas(fit, "duel string, weights array<double>, offset double")
        machines = {r["duel"]: (r["weights"], r["offset"]) for r in fitted.collect()}

    def choice(options: list[str], between: str) -> Choice:
        pairs = list(combinations(range(len(options)), 2))
        own = [machines[options[a] + between + options[b]] for a, b in pairs]
        return Choice(options, pairs, np.array([w for w, _ in own], np.float32).T, np.array([o for _, o in own]))

    return LanguageModel(choice(families, " "), [choice(by_family[f], "/") for f in families])


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score`` (0 to 1), read from the whole ``text`` alone.

    A null, empty or letterless text is ``und`` with score 0, as is every text if the model was
    trained on no labelled row.
    """

    @F.pandas_udf("lang_pred string, score double")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = [model.predict(some) for some in bounded(texts, rows=500)]
            yield pd.DataFrame(
                {
                    "lang_pred": pd.Series([x for languages, _ in found for x in languages], dtype=object),
                    "score": pd.Series([x for _, scores in found for x in scores], dtype=float),
                }
            )

    return documents.withColumn("_found", predicted("text")).withColumns(
        {"lang_pred": F.col("_found.lang_pred"), "score": F.col("_found.score")}
    ).drop("_found")


def fold(parts: int) -> F.Column:
    """Which of ``parts`` folds a document belongs to, by a checksum of its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts))


def identify_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict every document's language; one fold in five is held out of the training for scoring."""
    documents = read_input(spark, input_dir, "documents").select("doc_id", "text", "lang")
    model = train(documents.where(fold(5) != 0))
    found = identify(documents.select("doc_id", "text"), model)
    return found.select("doc_id", (fold(5) == 0).alias("held_out"), "lang_pred", "score")
