"""Quality scores from document statistics, learnt from labelled documents.

Random Fourier features approximate a Gaussian kernel over the statistics, so a ridge regression on
them is a kernel machine whose normal equations are plain sums. Each partition sums its own
labelled rows, Spark adds the sums up, and the driver solves one small system. Isotonic regression
then turns the raw scores into shares of good documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.llm.language_id import fold
from tunestar.session import ensure_checkpoint_dir, materialize
from tunestar.sources.tables import read_input

FEATURES = 256
RIDGE = 1e-2
SEED = 7
# Raw scores are calibrated in steps of this size.
STEP = 0.002

BYTE_CLASSES = [
    bytes(range(ord("a"), ord("z") + 1)),
    bytes(range(ord("A"), ord("Z") + 1)),
    b"0123456789",
    b".,;:?'\"()-",
    b"!",
    b"#*$%&<>@^~_=+\\/{}[]",
    b"|",
    b" \t\r",
    b"\n",
]
N_STATISTICS = len(BYTE_CLASSES) + 7


def statistics_of(text: str) -> list[float]:
    """Shares of character classes, and how long, varied and repetitive words and lines are."""
    data = text.encode()
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    words, lines = data.split(), [line for line in data.split(b"\n") if line]
    n_words, n_lines = max(len(words), 1), max(len(lines), 1)
    distinct = len(set(words))
    shares = [np.sqrt(counts[list(c)].sum() / max(len(data), 1)) for c in BYTE_CLASSES]
    return [
        *map(float, shares),
        float(np.log1p(len(words))),
        float(np.log1p(len(data) / n_words)),
        distinct / n_words,
        float(np.log1p(distinct) / np.log1p(n_words)),
        len(set(lines)) / n_lines,
        float(np.log1p(n_words / n_lines)),
        sum(line.rstrip().endswith((b".", b"!", b"?")) for line in lines) / n_lines,
    ]


def statistics(text: Column | str) -> Column:
    """``statistics_of`` each text, null as empty."""

    @F.pandas_udf("array<double>")
    def computed(texts: pd.Series) -> pd.Series:
        return pd.Series([statistics_of(t or "") for t in texts], dtype=object)

    return computed(text)


@dataclass
class QualityModel:
    """Scores rows of statistics; ``steps`` and ``shares`` are the calibration curve."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray | None = None
    steps: np.ndarray | None = None
    shares: np.ndarray | None = None

    def features(self, rows: np.ndarray) -> np.ndarray:
        """Random Fourier features of a Gaussian kernel, and a constant."""
        rng = np.random.default_rng(SEED)
        directions = rng.normal(size=(rows.shape[1], FEATURES)) / np.sqrt(rows.shape[1])
        phases = rng.uniform(0, 2 * np.pi, FEATURES)
        waves = np.cos((rows - self.mean) / self.scale @ directions + phases) * np.sqrt(2 / FEATURES)
        return np.hstack([waves, np.ones((len(rows), 1))])

    def raw(self, rows: np.ndarray) -> np.ndarray:
        return self.features(rows) @ self.weights

    def score(self, rows: np.ndarray) -> np.ndarray:
        if self.weights is None:
            return np.full(len(rows), 0.5)
        return np.clip(np.interp(self.raw(rows), self.steps, self.shares), 0, 1)


def _rows(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_list()) if len(column) else np.empty((0, N_STATISTICS))


def train(labelled: DataFrame) -> QualityModel:
    """Fit on ``labelled`` (statistics, label 0 or 1); rows with a null label do not count.

    All labelled rows count. What reaches the driver is one sum per pair of features and one row
    per step of the raw score, the same at any number of rows. Without rows every score is 0.5.
    """
    labelled = labelled.where("label IS NOT NULL").select("statistics", F.col("label").cast("double").alias("label"))
    moments = labelled.select(F.posexplode("statistics").alias("i", "x")).groupBy("i").agg(F.avg("x"), F.stddev_pop("x")).orderBy("i").collect()
    if not moments:
        return QualityModel(np.zeros(N_STATISTICS), np.ones(N_STATISTICS))
    _, mean, deviation = map(np.array, zip(*moments, strict=True))
    model = QualityModel(mean, np.maximum(deviation, 1e-3))

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            if len(batch):
                x = model.features(_rows(batch["statistics"]))
                total += x.T @ np.column_stack([x, batch["label"]])
        if total.any():
            yield pd.DataFrame({"i": np.arange(len(total)), "sums": list(total)})

    def add(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"i": group["i"].iloc[:1], "sums": [np.sum(group["sums"].to_list(), axis=0)]})

    parts = labelled.mapInPandas(sums, "i int, sums array<double>")
    equations = parts.groupBy("i").applyInPandas(add, "i int, sums array<double>").toPandas().sort_values("i")
    equations = np.stack(equations["sums"].to_list())
    rows = equations[-1, -2]  # the constant's square, summed
    ridge = RIDGE * rows / FEATURES * np.diag([1.0] * FEATURES + [0.0])
    model.weights = np.linalg.solve(equations[:, :-1] + ridge + 1e-9 * np.eye(FEATURES + 1), equations[:, -1])

    @F.pandas_udf("double")
    def raw(statistics: pd.Series) -> pd.Series:
        return pd.Series(np.round(np.clip(model.raw(_rows(statistics)), -1, 2) / STEP) * STEP)

    steps = labelled.select("label", raw("statistics").alias("step")).groupBy("step").agg(F.avg("label").alias("label"), F.count("*").cast("double").alias("weight"))
    curve = IsotonicRegression(featuresCol="step", weightCol="weight").fit(steps.coalesce(1))
    model.steps, model.shares = curve.boundaries.toArray(), curve.predictions.toArray()
    return model


def score(described: DataFrame, model: QualityModel) -> DataFrame:
    """``described`` with ``score``: how likely each row of ``statistics`` is a good document, 0 to 1."""

    @F.pandas_udf("double")
    def scored(statistics: pd.Series) -> pd.Series:
        return pd.Series(model.score(_rows(statistics)))

    return described.withColumn("score", scored("statistics"))


def score_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score every document; one fold in three is held out of the training for checking."""
    ensure_checkpoint_dir(spark)
    documents = read_input(spark, input_dir, "documents").select("doc_id", statistics("text").alias("statistics"))
    described = materialize(documents, "text-statistics")
    labels = read_input(spark, input_dir, "labels").where(fold(3) != 1).select("doc_id", F.col("quality").alias("label"))
    scored = score(described, train(described.join(labels, "doc_id")))
    return scored.select(
        "doc_id", (fold(3) == 1).alias("held_out"), "score", F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted")
    )
