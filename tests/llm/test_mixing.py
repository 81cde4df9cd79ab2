"""Mixes against targets shared round by round, and against the documents' own sizes."""

import random
from collections import defaultdict

import pytest

from bizframes.llm.mixing import document_mix, mix_documents
from bizframes.sources.tables import load_table


def shared_targets(sizes, weights, share, most):
    """Share the budget by weight, stop the sources that are above their limit, and share what they leave."""
    budget, open_sources, targets = share * sum(sizes.values()), set(sizes), {}
    while open_sources:
        level = (budget - sum(targets.values())) / sum(weights[s] for s in open_sources)
        above = {s for s in open_sources if weights[s] * level > most * sizes[s]}
        targets.update({s: most * sizes[s] for s in above} if above else {s: weights[s] * level for s in open_sources})
        open_sources -= above or open_sources
    return targets


def check(rows, weights, share, most):
    """``rows``: (source, size, source_size, target, copies)"""
    sizes, taken, largest = defaultdict(int), defaultdict(int), defaultdict(int)
    for source, size, _, _, copies in rows:
        assert 0 <= copies <= most
        sizes[source] += size
        taken[source] += copies * size
        largest[source] = max(largest[source], size)
    targets = shared_targets(sizes, weights, share, most)
    for source, size, source_size, target, copies in rows:
        assert source_size == sizes[source] and target == pytest.approx(targets[source])
    for source in sizes:
        assert abs(taken[source] - targets[source]) <= largest[source] / 2 + 1e-6


@pytest.mark.parametrize("share,most", [(1.5, 2), (0.3, 2), (1.0, 1), (2.9, 3)])
def test_sources_meet_their_targets(spark, share, most):
    rng = random.Random(3)
    # Invented texts: one source holds most rows, one is tiny, one has only empty texts, one has no name.
    rows = [(i, "a " * rng.choice([0, 1, 5, 40, 900]), rng.choice(["big"] * 8 + ["x", None])) for i in range(900)]
    rows += [(2000, "one word\tor\x0bfive in all", "tiny"), (2001, None, "void"), (2002, "", "void")]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, source string, copies int, size string")
    weights = {"big": 1.0, "x": 4.0, None: 2.0, "tiny": 0.5, "void": 1.0}
    table = spark.createDataFrame(list(weights.items()), "source string, weight double")
    got = {r.doc_id: r for r in mix_documents(docs, table, share, most).collect()}
    assert len(got) == len(rows) and got[2000].size == 5 and got[2001].size == 0
    check([(s, got[d].size, got[d].source_size, got[d].target, got[d].copies) for d, _, s in rows], weights, share, most)
    again = mix_documents(docs.repartition(7, "size", "text"), table, share, most).collect()
    assert {r.doc_id: r for r in again} == got
    if share < most:
        more = mix_documents(docs, table, share * 1.01, most).collect()
        assert all(r.copies >= got[r.doc_id].copies for r in more)


def test_odd_rows(spark):
    schema = "doc_id long, text string, source string"
    weights = spark.createDataFrame([("a", 1.0)], "source string, weight double")
    assert mix_documents(spark.createDataFrame([], schema), weights).count() == 0
    # Repeated rows, rows without an id, and a source that isn't mixed.
    docs = spark.createDataFrame([(None, "x y", "a"), (None, "x", "a"), (1, "x", "a"), (1, "x", "a"), (2, "x", "b")], schema)
    assert sorted((r.doc_id or 0, r.size, r.copies) for r in mix_documents(docs, weights).collect()) == [(0, 1, 1), (0, 2, 1), (1, 1, 1), (1, 1, 1)]


def test_documents_table(spark, small_dir):
    got = {r.doc_id: r for r in document_mix(spark, small_dir).collect()}
    docs = load_table(spark, small_dir, "documents").select("doc_id", "text", "source").collect()
    assert len(got) == len(docs) and all(got[d.doc_id].size == len((d.text or "").encode().split()) for d in docs)
    names = sorted({d.source for d in docs}, key=lambda s: (s is None, s or ""))
    weights = {s: (3.0, 1.0, 2.0)[i % 3] for i, s in enumerate(names)}
    check([(d.source, r.size, r.source_size, r.target, r.taken // r.size if r.size else 0) for d in docs for r in [got[d.doc_id]]], weights, 1.5, 2)
