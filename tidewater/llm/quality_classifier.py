"""Learned document quality: a Gaussian kernel over document statistics.

Random Fourier features approximate the kernel.  Each task sums its part of the
normal equations of a ridge regression, Spark adds the parts, and the small
system is solved once.  An isotonic fit over score bins turns the regression's
scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.batches import byte_texts, keyed_texts, map_batches, slices

FEATURES = 256
#: Width of the kernel in standard deviations of the statistics.
KERNEL_WIDTH = 3.0
RIDGE = 1e-3
SCORE_BINS = 1000

_UPPER, _DIGIT, _MARK, _SYMBOL = (
    np.array([chr(b) in chars for b in range(256)])
    for chars in ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".,;:!?'\"()-", "#*$%&|<>{}[]=+_~^\\/@")
)


def statistics(text: bytes) -> list[float]:
    """What the classifier knows about a text: length and ratios of characters, words and lines."""
    words = text.split()
    if not words:
        return [0.0] * 10
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    n, size = len(words), len(text)
    lines = [line for line in text.split(b"\n") if line]
    return [
        float(np.log1p(n)),
        sum(map(len, words)) / n,
        float(counts[_UPPER].sum()) / size,
        float(counts[_DIGIT].sum()) / size,
        float(counts[_MARK].sum()) / n,
        float(np.log1p(100 * counts[_SYMBOL].sum() / n)),
        len(set(words)) / n,
        sum(map(bytes.__eq__, words, words[1:])) / n,
        len(set(lines)) / len(lines),
        float(np.log1p(100 * counts[33] / n)),
    ]


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text"):
        rows = [statistics(text) for text in byte_texts(part.column("text"))]
        yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(rows, pa.list_(pa.float64()))], ["id", "stats"])


def document_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``stats`` of every whole text; zeros for a null text or one without words."""
    texts = keyed_texts(docs, id_col, text_col)
    schema = f"id {texts.schema['id'].dataType.simpleString()}, stats array<double>"
    return map_batches(texts, _statistics, schema).withColumnRenamed("id", id_col)


@dataclass(frozen=True)
class QualityModel:
    """Scaling, random features, ridge weights, and the steps of the calibration."""

    mean: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    edges: np.ndarray
    levels: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        waves = np.cos((stats - self.mean) / self.scale @ self.frequencies + self.phases)
        return np.hstack([waves * np.sqrt(2 / len(self.phases)), np.ones((len(stats), 1))])

    def raw_scores(self, stats: np.ndarray) -> np.ndarray:
        return np.clip(self.features(stats) @ self.weights, 0, 1)

    def scores(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.raw_scores(stats), self.edges, self.levels)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _normal_equations(model: QualityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            if batch.num_rows:
                z = model.features(_matrix(batch.column("stats")))
                total = total + z.T @ np.hstack([z, batch.column("label").to_numpy(zero_copy_only=False)[:, None]])
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))], ["line", "sums"])

    return run


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence nearest to ``values``: neighbours out of order are pooled."""
    pools: list[list[float]] = []
    for value, weight in zip(values.tolist(), weights.tolist(), strict=True):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            (a, m, i), (b, n, j) = pools[-2:]
            pools[-2:] = [[(a * m + b * n) / (m + n), m + n, i + j]]
    return np.repeat([p[0] for p in pools], [int(p[2]) for p in pools])


def fit_quality(labelled: DataFrame, seed: int = 7) -> QualityModel:
    """Fit on ``stats`` and ``label`` (0 or 1); without labels every score is one half.

    Rows without a label or statistics are left out, repeated rows count again,
    and other columns are ignored.
    """
    rows = labelled.where(F.col("label").isNotNull() & F.col("stats").isNotNull()).select("stats", F.col("label").cast("double").alias("label"))
    # Grouped, so that a table without rows gives no summary; the summarizer fails on one.
    shape = rows.groupBy(F.lit("all")).agg(Summarizer.metrics("mean", "std", "count").summary(array_to_vector("stats")).alias("s")).select("s.*").first()
    size = len(shape["mean"]) if shape and shape["count"] else 10
    draw = np.random.default_rng(seed)
    frequencies, phases = draw.normal(size=(size, FEATURES)) / KERNEL_WIDTH, draw.uniform(0, 2 * np.pi, FEATURES)
    flat = np.array([0.0, 1.0]), np.array([0.5, 0.5])
    empty = QualityModel(np.zeros(size), np.ones(size), frequencies, phases, np.zeros(FEATURES + 1), *flat)
    if not shape or not shape["count"]:
        return empty
    scale = shape["std"].toArray()
    scaled = QualityModel(shape["mean"].toArray(), np.where(scale > 1e-9, scale, 1.0), frequencies, phases, empty.weights, *flat)

    # One row for each line of the matrix and task; the sums are made before and after the shuffle.
    parts = map_batches(rows, _normal_equations(scaled), "line int, sums array<double>")
    sums = parts.groupBy("line").agg(vector_to_array(Summarizer.sum(array_to_vector("sums"))).alias("sums")).orderBy("line").collect()
    system = np.array([row["sums"] for row in sums])
    weights = np.linalg.solve(system[:, :-1] + RIDGE * shape["count"] * np.eye(len(system)) / FEATURES, system[:, -1])
    fitted = QualityModel(scaled.mean, scaled.scale, frequencies, phases, weights, *flat)

    scored = map_batches(rows, _scores(fitted.raw_scores, ["label"]), "label double, score double")
    bins = scored.groupBy(F.round(F.col("score") * SCORE_BINS).alias("bin")).agg(F.avg("score").alias("score"), F.avg("label").alias("label"), F.count("*").alias("n"))
    steps = np.array([tuple(row) for row in bins.select("score", "label", "n").orderBy("bin").collect()])
    return QualityModel(scaled.mean, scaled.scale, frequencies, phases, weights, steps[:, 0], isotonic(steps[:, 1], steps[:, 2]))


def _scores(score, keep: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = pa.array(score(_matrix(batch.column("stats"))))
                yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in keep), found], [*keep, "score"])

    return run


def score_quality(stats: DataFrame, model: QualityModel, id_col: str = "doc_id") -> DataFrame:
    """``id_col`` and ``score``, the probability of label 1, for rows of ``document_statistics``."""
    rows = stats.select(F.col(id_col).alias("id"), "stats")
    schema = f"id {rows.schema['id'].dataType.simpleString()}, score double"
    return map_batches(rows, _scores(model.scores, ["id"]), schema).withColumnRenamed("id", id_col)
