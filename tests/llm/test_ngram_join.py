"""Near-duplicate components against a comparison of all pairs."""

import random

import pyarrow as pa

from bizframes.llm import ngram_join
from bizframes.llm.ngram_join import document_near_duplicates, ngram_components
from bizframes.sources.tables import load_table

SCHEMA = "doc_id long, text string, shard int, n int"


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)} or ({tuple(words)} if words else set())


def brute_force(rows, width, percent):
    sets = {d: shingles(t, width) for d, t in rows}
    at = {d: d for d in sets}

    def root(x):
        while at[x] != x:
            x = at[x]
        return x
    holders = {}
    for d, s in sets.items():
        for x in s:
            holders.setdefault(x, []).append(d)
    for d, s in sets.items():
        for e in {e for x in s for e in holders[x] if e > d}:
            both = len(s & sets[e])
            if 100 * both >= percent * (len(s) + len(sets[e]) - both):
                a, b = sorted((root(d), root(e)))
                at[b] = a
    return {d: (len(s), root(d)) for d, s in sets.items()}


def made_up_rows():
    """Families of near copies, exact copies, short and empty texts, invented for the test."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(3))
    rows = [(900, None), (901, ""), (902, "  \n "), (903, "One two"), (904, "one  TWO"), (905, "one two three"), (906, "é É"), (907, "É é")]
    for family in range(12):
        base = [word() for _ in range(rng.choice([8, 30, 90, 400]))]
        for copy in range(14):
            text = list(base)
            for _ in range(rng.randrange(4)):
                text[rng.randrange(len(text))] = word()
            rows.append((family * 50 + copy, " ".join(text[rng.randrange(2):])))
    return rows


def as_dict(df):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in df.collect()}


def test_components_equal_all_pairs(spark, monkeypatch):
    rows = made_up_rows()
    docs = spark.createDataFrame([(d, t, 1, 2) for d, t in rows], SCHEMA)
    for width, percent in ((5, 80), (4, 85), (2, 60)):
        assert as_dict(ngram_components(docs, width, percent)) == brute_force(rows, width, percent)
    # Clusters cut into chunks give the same components.
    monkeypatch.setattr(ngram_join, "TASK_SHINGLES", 900)
    assert as_dict(ngram_components(docs, 4, 85)) == brute_force(rows, 4, 85)


def test_more_shards_make_each_smaller():
    """A shard gets nothing of documents without shingles there, and a block's copies only once."""
    rng = random.Random(8)
    texts = [" ".join(str(rng.random()) for _ in range(9)).encode() for _ in range(300)]
    batch = pa.RecordBatch.from_pydict({"doc": list(range(600)), "body": texts + texts[:1] * 300})

    def largest(shards):
        blocks = pa.Table.from_batches(ngram_join._packed_blocks(5, shards)(iter([batch])))
        assert sum(len(x) for x in blocks["tokens"].to_pylist()) == 300 * 5 * 8
        return max(sum(len(row[c]) for c in row if c not in ("shard", "members")) for row in blocks.to_pylist())
    assert largest(400) < largest(20) / 5


def test_empty_table_and_missing_ids(spark):
    assert ngram_components(spark.createDataFrame([], SCHEMA)).count() == 0
    got = ngram_components(spark.createDataFrame([(None, "a b", 1, 1), (3, "a b", 1, 1)], SCHEMA)).collect()
    assert [tuple(r) for r in got] == [(3, 1, 3)]


def test_documents_table(spark, tiny_dir):
    rows = [(r.doc_id, r.text) for r in load_table(spark, tiny_dir, "documents").collect()]
    assert as_dict(document_near_duplicates(spark, tiny_dir)) == brute_force(rows, 4, 85)
