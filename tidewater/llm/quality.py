"""Quality scores by kernel ridge regression on document statistics.

Each text is described by a few statistics of its letters, words and lines. Random Fourier
features turn these into a space where inner products approximate a Gaussian kernel, so a
linear ridge fit there is a kernel fit. The fit needs only the sums of the normal equations,
which each partition adds up by itself. Isotonic regression then turns scores into shares of
good documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tidewater.llm.staging import fold, stage
from tidewater.sources.tables import load

FEATURES = 160
WIDTH = 3.0
PENALTY = 1e-3
GOOD = 0.3
BINS = 1000
GROUPS = [
    range(0x61, 0x7B),  # small letters
    range(0x41, 0x5B),  # capitals
    range(0x30, 0x3A),  # digits
    b" \t\r",
    b"\n",
    b".,;:?'\"()-",
    b"!",
    b"#$%&*@^~+=<>/\\_",
    b"|{}[]`",
    range(0x80, 0x100),  # parts of other characters
]
STATISTICS = len(GROUPS) + 6


def statistics(text: str | None) -> list[float]:
    """Shares of character groups; logarithms of the numbers of bytes and words; mean word
    length; shares of distinct words, of distinct lines and of words that end in a symbol. An
    empty or null text has zeros."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    if not words:
        return [0.0] * STATISTICS
    count = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    lines = data.split(b"\n")
    symbols = sum(not (w[-1:].isalnum() or w[-1] >= 0x80 or w[-1] in b".,") for w in words)
    return [
        *(float(count[list(g)].sum()) / len(data) for g in GROUPS),
        float(np.log1p(len(data))),
        float(np.log1p(len(words))),
        min(50.0, len(data) / len(words)),
        len(set(words)) / len(words),
        len(set(lines)) / len(lines),
        symbols / len(words),
    ]


def text_statistics(text: Column) -> Column:
    @arrow_udf("array<double>")
    def describe(texts: pa.Array) -> pa.Array:
        return pa.array([statistics(t.as_py()) for t in texts], pa.list_(pa.float64()))

    return describe(text)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, STATISTICS)


@dataclass
class QualityModel:
    centre: np.ndarray
    scale: np.ndarray
    waves: np.ndarray
    shifts: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    shares: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        scaled = np.clip((statistics - self.centre) / self.scale, -6, 6)
        waves = np.cos(scaled @ self.waves + self.shifts) * np.sqrt(2 / len(self.shifts))
        return np.hstack((waves, np.ones((len(scaled), 1))))

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        """Ridge scores, in steps of 1 / BINS."""
        return np.round(np.clip(self.features(statistics) @ self.weights, -1, 2) * BINS) / BINS

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(statistics), self.steps, self.shares)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence with the least weighted squared distance to ``values``."""
    blocks: list[list[float]] = []
    for value, weight in zip(values.tolist(), weights.tolist(), strict=True):
        blocks.append([value, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            value, weight, n = blocks.pop()
            last = blocks[-1]
            last[0] = (last[0] * last[1] + value * weight) / (last[1] + weight)
            last[1] += weight
            last[2] += n
    return np.repeat([b[0] for b in blocks], [int(b[2]) for b in blocks])


def fit(rows: DataFrame, seed: int = 7) -> QualityModel:
    """Model from all ``rows`` of ``stats`` and a 0/1 ``label``. What reaches the driver is
    bounded by the number of features and of score steps. Without rows, every score is 0.5."""
    each = [F.col("stats")[i] for i in range(STATISTICS)]
    moments = rows.agg(F.count(F.lit(1)), *[F.avg(c) for c in each], *[F.stddev_pop(c) for c in each]).first()
    draw = np.random.default_rng(seed)
    waves, shifts = draw.normal(0, 1 / WIDTH, (STATISTICS, FEATURES)), draw.uniform(0, 2 * np.pi, FEATURES)
    if not moments[0]:
        zeros = np.zeros(STATISTICS)
        return QualityModel(zeros, zeros + 1, waves, shifts, np.zeros(FEATURES + 1), np.array([0.0]), np.array([0.5]))
    scale = np.array(moments[1 + STATISTICS :])
    model = QualityModel(np.array(moments[1 : 1 + STATISTICS]), np.where(scale > 1e-9, scale, 1), waves, shifts, np.zeros(FEATURES + 1), np.array([0.0]), np.array([0.5]))
    size = FEATURES + 2

    def normal_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            x = np.hstack((model.features(_matrix(batch["stats"])), batch["label"].to_numpy()[:, None]))
            total += x.T @ x
        yield pa.RecordBatch.from_pydict({"i": np.arange(size * size), "v": total.ravel()})

    sums = rows.select("stats", F.col("label").cast("double").alias("label")).mapInArrow(normal_sums, "i long, v double")
    total = np.zeros(size * size)
    for row in sums.groupBy("i").agg(F.sum("v").alias("v")).collect():
        total[row["i"]] = row["v"]
    total = total.reshape(size, size)
    ridge = PENALTY * moments[0] * np.eye(size - 1) / FEATURES
    ridge[-1, -1] = 0  # the constant is free
    model.weights = np.linalg.lstsq(total[:-1, :-1] + ridge, total[:-1, -1], rcond=None)[0]

    @arrow_udf("double")
    def raw(stats: pa.Array) -> pa.Array:
        return pa.array(model.raw(_matrix(stats)))

    bins = rows.select(raw("stats").alias("s"), "label").groupBy("s").agg(F.avg("label").alias("y"), F.count("label").alias("n")).toPandas().sort_values("s")
    model.steps, model.shares = bins["s"].to_numpy(), isotonic(bins["y"].to_numpy(float), bins["n"].to_numpy(float))
    return model


def quality_of(stats: Column, model: QualityModel) -> Column:
    @arrow_udf("double")
    def score(found: pa.Array) -> pa.Array:
        return pa.array(model.score(_matrix(found)))

    return score(stats)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of every document, learnt from four fifths of the labelled ones."""
    stats = stage(load(spark, tables, "documents").select("doc_id", text_statistics(F.col("text")).alias("stats")), "statistics")
    labels = load(spark, tables, "labels").where("quality is not null").select("doc_id", F.col("quality").alias("label"))
    held_out = fold("doc_id", 5, 0)
    model = fit(stats.join(labels.where(~held_out), "doc_id").select("stats", "label"))
    scored = stats.select("doc_id", held_out.alias("held_out"), quality_of(F.col("stats"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))
