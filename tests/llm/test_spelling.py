"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter

from bizframes.llm import spelling
from bizframes.llm.spelling import spelling_variants

SCHEMA = "text string, word int, n string"


def one_edit(a, b):
    """Whether one inserted, deleted or replaced character turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_force(texts, min_chars=5, min_count=3):
    fold = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    counts = Counter(w.translate(fold) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in counts.items() if n >= min_count and len(w) >= min_chars}
    forms, out = {}, {}
    for w, n in words.items():
        near = sorted((v for v in words if one_edit(v, w)), key=lambda v: (-words[v], v))
        forms[w] = near[0] if near and words[near[0]] >= 2 * n else None
        out[w] = (n, len(near), words[near[0]] if forms[w] else None)
    for w in words:
        root = w
        while forms[root]:
            root = forms[root]
        out[w] = (forms[w], root, *out[w])
    return out


def as_dict(df):
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in df.collect()}


def test_variants_equal_all_pairs(spark, monkeypatch):
    rng = random.Random(4)
    # Invented words over few letters, so that many are neighbours; accents, long runs of one letter, and chains.
    words = ["".join(rng.choice("abÀé") for _ in range(rng.randrange(4, 9))) for _ in range(700)] + ["a" * k for k in range(4, 12)] + ["x" * 300, "x" * 301]
    texts = [" ".join(rng.choice(words[:rng.choice([60, 710])]) for _ in range(150)) for _ in range(90)]
    texts += [None, "", "words " * 9 + "word5 " * 9 + "wordß " * 20, "x" * 300 + " ", *["x" * 300 + "-" + "x" * 301] * 3, "Wórds WÓRDS wórds " * 3]
    texts += ["chain " * 3 + "chains " * 6 + "chainss " * 12 + "chainsst " * 24 + "chainssts " * 48]
    docs = spark.createDataFrame([(t, 1, "x") for t in texts], SCHEMA)
    expected = brute_force(texts)
    assert expected["chain"][1] == "chainssts" and sum(e[0] is not None for e in expected.values()) > 50
    assert as_dict(spelling_variants(docs)) == expected
    # Halves dealt over several tiles, tiles over several tasks, and small blocks give the same.
    monkeypatch.setattr(spelling, "PART_WORDS", 7)
    monkeypatch.setattr(spelling, "TASK_ROWS", 900)
    monkeypatch.setattr(spelling, "BLOCK_PAIRS", 64)
    assert as_dict(spelling_variants(docs)) == expected


def test_empty_tables(spark):
    assert spelling_variants(spark.createDataFrame([], SCHEMA)).count() == 0
    assert spelling_variants(spark.createDataFrame([(None, 1, "x"), ("one two three", 1, "x")], SCHEMA)).count() == 0
