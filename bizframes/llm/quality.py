"""Text quality scores: a Gaussian kernel on document statistics, approximated by random Fourier features.

Each text is described by a few statistics of its bytes, words and lines. A ridge regression on random
cosines of the standardised statistics approximates one with a Gaussian kernel. Its normal equations
are sums over rows, so every task adds up its own part and Spark sums the parts; only matrices of fixed
size reach the driver. An isotonic curve, fitted on rows that the regression hasn't seen, turns raw
scores into probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizframes.session import stage
from bizframes.sources.tables import load_table

COSINES = 256
BANDWIDTH = 8.0
RIDGE = 1e-4
CURVE_BINS = 2_000
_GROUPS = {
    "lower": range(97, 123), "upper": range(65, 91), "digits": range(48, 58), "white": [32, *range(9, 14)], "line_ends": [10],
    "stops": b".,;:?!", "quotes": b"'\"-()", "marks": [b for b in range(33, 127) if not chr(b).isalnum() and b not in b".,;:?!'\"-()"],
    "control": [*range(0, 9), *range(14, 32), 127], "beyond_ascii": range(128, 256),
}
_MEMBERS = np.array([[b in set(g) for g in _GROUPS.values()] for b in range(256)], float)
STATISTICS = [*_GROUPS, "size", "byte_entropy", "words", "word_length", "short_words", "long_words", "distinct_words", "words_ending_in_marks", "distinct_lines", "line_length"]
_MARKS = tuple(bytes([b]) for b in range(33, 127) if not chr(b).isalnum() and b not in b".,")


def text_statistics(text: bytes) -> list[float]:
    """The statistics named in ``STATISTICS``; all zero for an empty text."""
    if not text:
        return [0.0] * len(STATISTICS)
    share = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / len(text)
    some = share[share > 0]
    words, lines = text.split(), text.split(b"\n")
    n = max(1, len(words))
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    return [*(share @ _MEMBERS).tolist(), np.log1p(len(text)), float(-(some * np.log2(some)).sum()), np.log1p(len(words)), float(lengths.sum()) / n,
            float((lengths <= 3).sum()) / n, float((lengths > 12).sum()) / n, np.log1p(len(set(words))) / np.log1p(n),
            sum(w.endswith(_MARKS) for w in words) / n, len(set(lines)) / len(lines), np.log1p(len(text) / len(lines))]


def with_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``x`` (the statistics as an array of double) of every row; a null text is empty."""
    def run(batches):
        for batch in batches:
            rows = [text_statistics(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.float64()))], names=["doc_id", "x"])
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("body")).mapInArrow(run, f"doc_id {kind}, x array<double>")


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def isotonic(weights: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence closest to ``targets`` by weighted squares (pooled adjacent violators)."""
    blocks: list[list[float]] = []
    for w, t in zip(weights.tolist(), targets.tolist()):
        blocks.append([w, t, 1])
        while len(blocks) > 1 and blocks[-2][1] >= blocks[-1][1]:
            w2, t2, n2 = blocks.pop()
            w1, t1, n1 = blocks.pop()
            blocks.append([w1 + w2, (w1 * t1 + w2 * t2) / (w1 + w2), n1 + n2])
    return np.concatenate([np.full(n, t) for _, t, n in blocks]) if blocks else np.zeros(0)


@dataclass(frozen=True)
class QualityModel:
    """Fitted parameters; without any labelled row every score is 0.5."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    curve: np.ndarray

    @property
    def fitted(self) -> bool:
        """Whether there were labelled rows for both the regression and the curve."""
        return len(self.raw) > 0

    def cosines(self, x: np.ndarray) -> np.ndarray:
        rng = np.random.default_rng(7)
        directions = rng.normal(size=(x.shape[1], COSINES)) / BANDWIDTH
        z = np.cos(((x - self.mean) / self.scale).clip(-8, 8) @ directions + rng.uniform(0, 2 * np.pi, COSINES)) * np.sqrt(2 / COSINES)
        return np.hstack([z, np.ones((len(x), 1))])

    def raw_scores(self, x: np.ndarray) -> np.ndarray:
        return (self.cosines(x) @ self.weights).clip(-1, 2)

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probabilities that the label is 1; a hundredth of the raw score keeps the order on the curve's flat parts."""
        if not self.fitted:
            return np.full(len(x), 0.5)
        raw = self.raw_scores(x)
        return 0.99 * np.interp(raw, self.raw, self.curve) + 0.01 * (raw + 1) / 3


def fit_quality(labelled: DataFrame) -> QualityModel:
    """Fit on rows of ``doc_id``, ``x`` and ``y`` (0 to 1): four fifths for the regression, the rest for the curve."""
    d = len(STATISTICS)
    sums = labelled.select([F.avg(F.col("x")[i]).alias(f"m{i}") for i in range(d)] + [F.stddev_pop(F.col("x")[i]).alias(f"s{i}") for i in range(d)]).first()
    mean, scale = np.array([v or 0.0 for v in sums[:d]]), np.array([v if v and v > 1e-9 else 1.0 for v in sums[d:]])
    model = QualityModel(mean, scale, np.zeros(COSINES + 1), np.zeros(0), np.zeros(0))
    for_curve = F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0

    def own_part(batches, model=model):
        """This task's share of the normal equations, one row for each row of the matrix."""
        total = np.zeros((COSINES + 1, COSINES + 2))
        for batch in batches:
            if batch.num_rows:
                z = model.cosines(_matrix(batch.column("x")))
                total += z.T @ np.hstack([z, batch.column("y").to_numpy()[:, None]])
        yield pa.RecordBatch.from_arrays([pa.array(range(COSINES + 1), pa.int32()), pa.array(total.tolist(), pa.list_(pa.float64()))], names=["i", "v"])

    def summed(table: pa.Table) -> pa.Table:
        return pa.table({"i": table["i"][:1], "v": pa.array([_matrix(table["v"].combine_chunks()).sum(axis=0).tolist()], pa.list_(pa.float64()))})

    parts = labelled.where(~for_curve).select("x", "y").mapInArrow(own_part, "i int, v array<double>").groupBy("i").applyInArrow(summed, "i int, v array<double>")
    rows = sorted((r.i, r.v) for r in parts.collect())
    system = np.array([v for _, v in rows])
    if not rows or not system[-1, -2]:
        return model
    weights = np.linalg.solve(system[:, :-1] + RIDGE * system[-1, -2] * np.eye(COSINES + 1), system[:, -1])
    model = QualityModel(mean, scale, weights, model.raw, model.curve)

    def raw(batches, model=model):
        for batch in batches:
            s = model.raw_scores(_matrix(batch.column("x"))) if batch.num_rows else np.zeros(0)
            yield pa.RecordBatch.from_arrays([pa.array(s), batch.column("y")], names=["raw", "y"])
    # A histogram of fixed size holds all that the curve needs.
    bins = (labelled.where(for_curve).select("x", "y").mapInArrow(raw, "raw double, y double")
            .groupBy(F.floor(F.col("raw") * CURVE_BINS / 3).alias("bin")).agg(F.count("*").alias("n"), F.avg("raw").alias("raw"), F.avg("y").alias("y")).orderBy("bin").collect())
    at = np.array([b.raw for b in bins])
    return QualityModel(mean, scale, model.weights, at, isotonic(np.array([b.n for b in bins], float), np.array([b.y for b in bins])))


def score_quality(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` for each row of ``with_statistics``."""
    def run(batches):
        for batch in batches:
            s = model.scores(_matrix(batch.column("x"))) if batch.num_rows else np.zeros(0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(s, pa.float64())], names=["doc_id", "score"])
    return statistics.select("doc_id", "x").mapInArrow(run, f"doc_id {statistics.schema['doc_id'].dataType.simpleString()}, score double")


def id_remainder(id_col: str, divisor: int) -> Column:
    """The CRC-32 of the id written as text, modulo ``divisor``: a split that does not depend on row order."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % divisor


def quality_model(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None) -> tuple[DataFrame, QualityModel]:
    """The statistics of every row of ``docs``, and the model fitted on the labelled ones.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); null labels are ignored and repeated ones
    averaged. ``learn_from`` is a condition on ``doc_id`` that picks the labelled rows to fit on.
    """
    statistics = stage(with_statistics(docs), "text-statistics")
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.avg("quality").alias("y"))
    labelled = statistics.join(known, "doc_id")
    return statistics, fit_quality(stage(labelled if learn_from is None else labelled.where(learn_from), "labelled-statistics"))


def quality_scores(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None, threshold: float = 0.7) -> DataFrame:
    """``doc_id``, ``score`` and ``predicted`` (1 from ``threshold`` on, else 0) for every row of ``docs``.

    Null and empty texts are scored by the same model as any other. Without labelled rows for both the
    regression and the curve, every score is 0.5.
    """
    scores = score_quality(*quality_model(docs, labels, learn_from))
    return scores.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learnt from the labelled rows outside the held-out quarter."""
    held_out = id_remainder("doc_id", 4) == 2
    scores = quality_scores(load_table(spark, tables_dir, "documents"), load_table(spark, tables_dir, "labels"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")
