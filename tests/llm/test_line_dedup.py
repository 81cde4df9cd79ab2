"""Line removal against a plain rule, and its reversal by deletions."""

import hashlib

import numpy as np

from bizframes.llm.line_dedup import CuckooFilter, LineIndex, document_line_dedup
from bizframes.sources.tables import load_table


def plain_rule(rows, min_docs=3, min_chars=20):
    key = lambda line: line.encode().strip().lower().decode()
    holders = {}
    for d, t in rows:
        for k in {key(x) for x in (t or "").split("\n")}:
            holders.setdefault(k, set()).add(d)
    out = {}
    for d, t in rows:
        lines = (t or "").split("\n")
        kept = [x for x in lines if not (len(key(x)) >= min_chars and len(holders[key(x)]) >= min_docs and d != max(holders[key(x)]))]
        out[d] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def as_dict(df):
    return {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in df.collect()}


# Lines made up for the test: one of 19 characters, one of 20, one with case and space changes.
SHORT, LONG, NOTE = "é" * 19, "é" * 20, "All rights reserved, 2020"
ROWS = [(1, f"{SHORT}\n{LONG}\n{NOTE}\nown line"), (2, f"{SHORT}\n{LONG}\n  {NOTE.upper()}\t"), (3, f"{LONG}\n{SHORT}\n{NOTE}\n{NOTE}"),
        (4, NOTE), (5, None), (6, ""), (7, "\n\n"), (8, f"{LONG}\r\n{NOTE} again")]


def test_clean_insert_and_delete(spark):
    frame = lambda rows: spark.createDataFrame([(d, t, 1, "k") for d, t in rows], "doc_id long, text string, lost int, key string")
    index = LineIndex(spark).insert(frame(ROWS[:3])).insert(frame(ROWS[3:]))
    cleaned = index.clean(frame(ROWS))
    assert cleaned.columns == ["doc_id", "text", "lost", "key", "n_lines", "n_dropped"]
    assert as_dict(cleaned) == plain_rule(ROWS)
    left = [r for r in ROWS if r[0] not in (8, 4)]
    assert as_dict(index.delete(frame([(8, None), (4, None), (77, None)])).clean(frame(left))) == plain_rule(left)
    assert as_dict(index.clean(frame([(None, NOTE)]))) == {None: (1, 0, NOTE)}


def test_repeated_rows_and_clashing_columns(spark):
    line = "a line of more than twenty characters"
    # Two documents hold the line; one of them is stored twice.
    docs = spark.createDataFrame([(1, line, 5, "x"), (1, line, 5, "x"), (2, line, 5, "x")], "doc_id long, text string, n_lines int, `my col` string")
    cleaned = LineIndex(spark).insert(docs).clean(docs)
    assert cleaned.columns == ["doc_id", "text", "my col", "n_lines", "n_dropped"]
    assert [tuple(r)[1:] for r in cleaned.collect()] == [(line, "x", 1, 0)] * 3


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert LineIndex(spark).insert(docs).clean(docs).count() == 0


def test_filter_finds_members_and_forgets():
    rng = np.random.default_rng(2)
    keys = rng.integers(0, 2**63, 30_000).astype(np.uint64)
    made = CuckooFilter.of(keys)
    assert made.contains(keys).all()
    assert made.contains(rng.integers(0, 2**63, 30_000).astype(np.uint64)).mean() < 0.01
    made.delete(keys[:20_000])
    assert made.contains(keys[20_000:]).all() and made.contains(keys[:20_000]).mean() < 0.01


def test_documents_table(spark, small_dir):
    rows = [(r.doc_id, r.text) for r in load_table(spark, small_dir, "documents").collect()]
    expected = {d: (n, k, hashlib.sha256(t.encode()).hexdigest()) for d, (n, k, t) in plain_rule(rows).items()}
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in document_line_dedup(spark, small_dir).collect()} == expected
