"""Language-model scores: exact frequencies, normalised probabilities and held-out gain."""

import zlib
from collections import Counter
from dataclasses import replace
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from bizframes.llm import language_model
from bizframes.llm.language_model import BEFORE, END, ENDINGS, SIZE, Vocabulary, WordModel, document_language_model, language_model_scores
from bizframes.sources.tables import load_table


def tokens(text):
    return [*(text or "").encode().lower().split(), None]


def test_documents_table(spark, small_dir, monkeypatch):
    # Few frequent words, so that most words meet their counts in the join.
    monkeypatch.setattr(language_model, "FREQUENT", 500)
    rows = {r.doc_id: tokens(r.text) for r in load_table(spark, small_dir, "documents").collect()}
    held = {d for d in rows if zlib.crc32(str(d).encode()) % 10 == 0}
    counts = Counter(t for d, ts in rows.items() if d not in held for t in ts)
    total = counts.total() + 0.1 * (len(counts) + 1)
    got = document_language_model(spark, small_dir).collect()
    assert len(got) == len(rows)
    for r in got:
        ts = rows[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (r.doc_id in held, len(ts), sum(t in counts for t in ts), counts.total())
        assert r.base_score == pytest.approx(sum(log10((counts[t] + 0.1) / total) for t in ts), rel=1e-9)
    new = [r for r in got if r.held_out]
    assert sum(r.score for r in new) > sum(r.base_score for r in new) + 0.05 * sum(r.n_tokens for r in new)


def test_probabilities_sum_to_one():
    rng = np.random.default_rng(8)
    vocabulary = Vocabulary({END: 900, **{b"w%d" % i: 800 - i for i in range(300)}}, 200_000, 5_000, 20, np.zeros(0))
    units = len(vocabulary.classes())
    model = WordModel.start(replace(vocabulary, mass=rng.random(units)))
    model = model.with_flat(rng.normal(size=len(model.flat())) * 0.5)
    assert units > 1 + 20 + ENDINGS + 200
    # Every unit once after the same predecessors.
    row = np.column_stack([np.tile(rng.integers(0, units, BEFORE), (units, 1)), np.arange(units)]).ravel()
    gain = model.log10_gain(row, np.arange(units) * (BEFORE + 1) + BEFORE).astype(float)
    assert (10 ** gain * model.mass).sum() / model.mass.sum() == pytest.approx(1, abs=1e-4)


def test_scores_equal_a_sum_over_single_tokens(spark, monkeypatch):
    rng = np.random.default_rng(5)
    # Words of few letters, drawn so that each tends to follow the one before it in the list.
    texts = [" ".join(f"w{(int(s) + i + int(rng.integers(3))) % 90}" for i in range(60)) for s in rng.integers(0, 90, 40)]
    docs = spark.createDataFrame(list(enumerate([*texts, "w1 new w2 new", ""])), "doc_id long, text string")
    monkeypatch.setattr(language_model, "FREQUENT", 40)
    monkeypatch.setattr(language_model, "SINGLE", 5)
    seen, train = [], language_model.train_words
    monkeypatch.setattr(language_model, "train_words", lambda encoded, vocabulary: seen.append((vocabulary, train(encoded, vocabulary))) or seen[0][1])
    got = {r.doc_id: r.score for r in language_model_scores(docs, F.col("doc_id") < 40).collect()}
    (vocabulary, model), = seen
    assert 0 < len(vocabulary.frequent) <= 41
    counts, own, classes = Counter(t for text in texts for t in tokens(text)), vocabulary.units(), vocabulary.classes()
    assert len(vocabulary.own_words()) > 20
    first = len(model.outer) - ENDINGS
    total = counts.total() + 0.1 * (len(counts) + 1)
    for doc, text in enumerate([*texts, "w1 new w2 new", ""]):
        past, score = [0] * BEFORE, 0.0
        for token in tokens(text):
            chosen = 0 if token is None else own[token] if token in own else vocabulary.rest(token)
            predicted = np.append(sum(model.inputs[past[-1 - j]] @ model.steps[(BEFORE - 1 - j) * SIZE:(BEFORE - j) * SIZE] for j in range(BEFORE)), 1)
            of_class = np.bincount(classes, model.mass) * np.exp(model.outer @ predicted)
            chance = of_class[classes[chosen]] / of_class.sum()
            if chosen >= first:
                within = np.flatnonzero(classes == classes[chosen])
                of_word = model.mass[within] * np.exp(model.inner[within - first] @ predicted)
                chance *= of_word[within == chosen][0] / of_word.sum()
            score += log10((counts[token] + 0.1) / total)
            if counts[token]:
                score += log10(chance / (model.mass[chosen] / model.mass.sum()))
            past.append(chosen)
        assert got[doc] == pytest.approx(score, rel=1e-4)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 3), (1, "", 3), (None, "a B b", 3), (2, "b " * 40_000, 3)], "doc_id long, text string, n int")
    got = sorted((r.doc_id or 0, r.n_tokens, r.n_known, r.train_tokens) for r in language_model_scores(docs, F.col("doc_id") == 1).collect())
    assert got == [(0, 4, 1, 2), (1, 1, 1, 2), (1, 1, 1, 2), (2, 40_001, 1, 2)]
    assert {r.n_known for r in language_model_scores(docs, F.lit(False)).collect()} == {0}
    assert language_model_scores(docs.limit(0), F.lit(True)).count() == 0
