"""Ranked search against scores of every document for every item."""

import math
import random
import re
from collections import Counter

from bizframes.llm import lexical_search
from bizframes.llm.lexical_search import benchmark_search, build_index, search
from bizframes.sources.tables import load_table

SCHEMA = "doc_id long, text string, m int, part string"
TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
FOLD = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def terms(text):
    return Counter(t.translate(FOLD) for t in TERM.findall(text or ""))


def brute_force(docs, items, k=10):
    counted = [(d, c) for d, c in ((d, terms(t)) for d, t in docs if d is not None) if c]
    n, total = len(counted), sum(c.total() for _, c in counted)
    held = Counter(t for _, c in counted for t in c)
    out = {}
    for item in {i for i, _ in items}:
        asked = {t for i, text in items if i == item for t in terms(text)}
        scores = []
        for d, c in counted:
            m = 10 + 90 * c.total() * n // total
            scores.append((-sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in asked if t in c), d))
        out.update({(item, rank): (d, -s) for rank, (s, d) in enumerate(sorted(scores)[:k], 1) if s < 0})
    return out


def as_dict(df):
    rows = df.collect()
    assert len({(r.item_id, r.rank) for r in rows}) == len(rows)
    return {(r.item_id, r.rank): (r.doc_id, r.score) for r in rows}


def test_ranks_equal_all_scores(spark, monkeypatch):
    rng = random.Random(2)
    # Invented texts: exact copies (ties), very different lengths, odd characters, repeated ids.
    words = ["w%d" % int(rng.paretovariate(0.6)) for _ in range(900)] + ["Ünder", "日本", "a_b", "X9"]
    docs = [(i, " ".join(rng.choice(words) for _ in range(rng.choice([1, 5, 30, 30, 400])))) for i in range(400)]
    docs += [(1000 - i, "w1 w2, copied TEXT w3") for i in range(60)] + [(7, "w1 again"), (7, "w1 again"), (None, "w1 w2"), (2000, None), (2001, " -- "), (2002, "x" * 100_000 + " w5" * 3000)]
    items = [(i, " ".join(rng.choice(words) for _ in range(rng.choice([1, 4, 40])))) for i in range(40)]
    items += [(100, "copied text"), (101, "nobody has this"), (102, None), (103, ""), (104, "w1"), (104, "w2 w1"), (None, "w3 日本")]
    frame = spark.createDataFrame([(d, t, 1, "x") for d, t in docs], SCHEMA)
    asked = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, score int")
    expected = brute_force(docs, items)
    assert expected[100, 1][1] == expected[100, 10][1] and (104, 10) in expected
    assert as_dict(search(build_index(frame), asked)) == expected
    # Small parts, several turns of items and small visits give the same.
    monkeypatch.setattr(lexical_search, "PART_WORDS", 500)
    monkeypatch.setattr(lexical_search, "ITEMS_PER_TURN", 20)
    monkeypatch.setattr(lexical_search, "VISIT_CELLS", 900)
    assert as_dict(search(build_index(frame), asked)) == expected


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    one = spark.createDataFrame([(1, "a b", 1, "x")], SCHEMA)
    for docs, items in ((none, one), (one, none), (none, none)):
        assert search(build_index(docs), items, item_col="doc_id").count() == 0


def test_benchmark_table(spark, tiny_dir):
    tables = [[tuple(r) for r in load_table(spark, tiny_dir, name).select(key, "text").collect()] for name, key in (("documents", "doc_id"), ("benchmark", "item_id"))]
    assert as_dict(benchmark_search(spark, tiny_dir)) == brute_force(*tables)
