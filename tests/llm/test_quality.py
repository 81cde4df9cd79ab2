"""Quality scores: held-out accuracy, calibration and odd inputs."""

import numpy as np

from bizframes.llm.quality import document_quality, isotonic, quality_scores
from bizframes.sources.tables import load_table


def test_held_out_accuracy(spark, small_dir):
    labels = {r.doc_id: r.quality for r in load_table(spark, small_dir, "labels").collect()}
    rows = document_quality(spark, small_dir).collect()
    assert len(rows) == load_table(spark, small_dir, "documents").count() and all(0 <= r.score <= 1 for r in rows)
    held = [(r.score, r.predicted, labels[r.doc_id]) for r in rows if r.held_out and r.doc_id in labels]
    assert np.mean([p == y for _, p, y in held]) >= 0.95
    good, bad = [s for s, _, y in held if y == 1], [s for s, _, y in held if y == 0]
    assert np.mean([(g > b) + (g == b) / 2 for g in good for b in bad]) >= 0.97


def test_isotonic_pools_violators():
    assert isotonic(np.array([1.0, 1, 2, 1]), np.array([0.2, 0.8, 0.5, 0.9])).tolist() == [0.2, 0.6, 0.6, 0.9]


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 0.5), (1, "", 0.5), (None, "a few words", 0.5), (4, "x" * 100_000, 0.5)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(1, 1, 0), (1, 0, 0), (4, None, 0), (None, 1, 0)], "doc_id long, quality int, toxic int")
    assert all(0 <= r.score <= 1 for r in quality_scores(docs, labels).collect())
    assert [(r.score, r.predicted) for r in quality_scores(docs, labels.limit(0)).collect()] == [(0.5, 0)] * 4
    assert quality_scores(docs.limit(0), labels).count() == 0
