"""Words grouped with their likely misspellings: each word's most frequent neighbour at one edit.

One inserted, deleted or replaced character leaves the rest of a word as a common prefix and a common
suffix, whose lengths add up to at least the longer word's length less one. So one of the two covers
half of the longer word, and words that may be neighbours meet under an equal first or last half. The
words of a tile are laid out as matrices of code points, padded on the right for prefixes and on the
left for suffixes, and whole blocks of pairs are compared column by column; only neighbours leave it.

A half that very many words share is dealt over several tiles, one for each pair of its parts.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizframes.session import stage

# A-Z, a-z and U+00C0 to U+00FF in UTF-8, after A-Z were lower-cased.
LETTERS = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf])+")
# Words of one half that a tile takes from each side.
PART_WORDS = 8192
# Pairs that are compared at once.
BLOCK_PAIRS = 1 << 20
# Rows of words, with all their halves, that one task gathers.
TASK_ROWS = 200_000


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts; only A-Z are lower-cased. Null texts have none."""
    def run(batches):
        for batch in batches:
            found: Counter[bytes] = Counter()
            for body in batch.column(0):
                found.update(m.group() for m in LETTERS.finditer(body.as_py().lower()))
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(found.values(), pa.int64())], names=["word", "n"])
    texts = docs.select(F.col(text_col).cast("binary").alias("body")).where("body is not null")
    return texts.mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _halves(words: DataFrame) -> DataFrame:
    """Every word under its first and last half, once for the length of each longer word it may meet."""
    longer = F.explode(F.sequence(F.length("word"), F.length("word") + 1)).alias("longer")
    both = words.select("word", "n", longer).withColumn("last", F.explode(F.array(F.lit(False), F.lit(True))))
    size = F.floor(F.col("longer") / 2).cast("int")
    return both.withColumn("half", F.when(F.col("last"), F.right("word", size)).otherwise(F.left("word", size)))


def _tiles(words: DataFrame) -> DataFrame:
    """The halves with the pair of parts (``one`` up to ``two``) and the ``part`` that a row belongs to."""
    key = ["longer", "last", "half"]
    rows = stage(_halves(words), "word-halves")
    large = rows.groupBy(*key).agg(F.count("*").alias("held")).where(F.col("held") > PART_WORDS)
    parts = F.ceil(F.coalesce("held", F.lit(1)) / PART_WORDS).cast("int")
    dealt = (rows.join(stage(large, "large-halves"), key, "left").withColumn("part", F.pmod(F.xxhash64("word"), parts).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1))))
    tasks = max(1, rows.count() // TASK_ROWS)
    one, two = F.least("part", "other").alias("one"), F.greatest("part", "other").alias("two")
    return dealt.select("word", "n", *key, "part", one, two).withColumn("task", F.pmod(F.xxhash64(*key, "one", "two"), F.lit(tasks)).cast("int"))


def _code_points(words: list[str], width: int, from_end: bool) -> np.ndarray:
    """One row for each word and one column for each place, counted from the start or the end; 0 is padding."""
    if from_end:
        words = [w[::-1] for w in words]
    points = np.array(words, f"<U{width}").view(np.uint32).reshape(len(words), width)
    return points.astype(np.uint8) if points.max(initial=0) < 256 else points


def _common(a: np.ndarray, b: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each pair of rows, how many leading columns are equal, up to the given length."""
    same = np.ones((len(a), len(b)), bool)
    length = np.zeros((len(a), len(b)), np.uint16)
    for column in range(a.shape[1]):
        same &= a[:, column, None] == b[None, :, column]
        if not same.any():
            break
        length += same
    return np.minimum(length, sizes)


def _neighbours(left: list[str], right: list[str] | None, longer: int, last: bool) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs at one edit whose longer word has ``longer`` characters.

    Without ``right``, the pairs within ``left``. Pairs that share the first half too are left to that half's tile.
    """
    within = right is None
    right = left if within else right
    sides = [(_code_points(words, longer, False), _code_points(words, longer, True), np.array([len(w) for w in words], np.uint16)) for words in (left, right)]
    (a_start, a_end, a_size), (b_start, b_end, b_size) = sides
    found = []
    step = max(1, BLOCK_PAIRS // len(right))
    for at in range(0, len(left), step):
        rows = slice(at, at + step)
        shorter = np.minimum(a_size[rows, None], b_size[None, :])
        prefix = _common(a_start[rows], b_start, shorter)
        near = prefix + _common(a_end[rows], b_end, shorter) >= longer - 1
        near &= (np.maximum(a_size[rows, None], b_size[None, :]) == longer) & (prefix < longer)
        if last:
            near &= prefix < longer // 2
        i, j = np.nonzero(near)
        found.append((i + at, j))
    i, j = (np.concatenate(x) for x in zip(*found))
    return (i[i < j], j[i < j]) if within else (i, j)


def _compare_tiles(table: pa.Table) -> pa.Table:
    """``word``, ``near`` and ``near_n``, in both directions, for all neighbours in one task's tiles."""
    table = table.sort_by([(c, "ascending") for c in ("longer", "last", "half", "one", "two", "part")])
    words, n, part = table["word"].to_pylist(), table["n"].to_numpy(), table["part"].to_numpy()
    keys = list(zip(*(table[c].to_pylist() for c in ("longer", "last", "half", "one", "two"))))
    ends = [i for i in range(1, len(keys)) if keys[i] != keys[i - 1]] + [len(keys)]
    pairs, start = [], 0
    for end in ends:
        longer, last, _, one, two = keys[start]
        if end - start > 1:
            if one == two:
                i, j = _neighbours(words[start:end], None, longer, last)
                pairs.append((i + start, j + start))
            else:
                cut = start + int(np.searchsorted(part[start:end], two))
                if start < cut < end:
                    i, j = _neighbours(words[start:cut], words[cut:end], longer, last)
                    pairs.append((i + start, j + cut))
        start = end
    i, j = (np.concatenate(x).astype(np.int64) for x in zip(*pairs)) if pairs else (np.zeros(0, np.int64),) * 2
    here, there = np.concatenate([i, j]), np.concatenate([j, i])
    column = table["word"].combine_chunks()
    return pa.table({"word": column.take(pa.array(here)), "near": column.take(pa.array(there)), "near_n": n[there]})


def _with_roots(words: DataFrame) -> DataFrame:
    """``words`` with ``root``: the end of the chain of forms.

    Every pass follows twice as many forms. A form is at least twice as frequent as its word, so a chain
    has fewer than 63 steps.
    """
    state = stage(words.withColumn("root", F.coalesce("form", "word")), "word-roots")
    while True:
        onward = state.where("root != word").select(F.col("word").alias("at"), F.col("root").alias("next"))
        moved = stage(state.join(onward, F.col("root") == F.col("at"), "left").withColumn("moved", F.col("next").isNotNull())
                      .withColumn("root", F.coalesce("next", "root")).drop("at", "next"), "word-roots")
        if moved.where("moved").isEmpty():
            return moved.drop("moved")
        state = moved.drop("moved")


def spelling_variants(docs: DataFrame, min_chars: int = 5, min_count: int = 3, text_col: str = "text") -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every frequent enough word of the texts.

    Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF of at least ``min_chars`` characters that
    occur ``min_count`` times or more. ``n_near`` counts the words at one edit. The most frequent of them
    (the first by code points if several are) is the word's ``form`` if it is at least twice as frequent as
    the word; ``root`` is reached by following forms. Without a form, it is the word itself.
    """
    words = stage(word_counts(docs, text_col).where((F.col("n") >= min_count) & (F.length("word") >= min_chars)), "frequent-words")
    pairs = _tiles(words).groupBy("task").applyInArrow(_compare_tiles, "word string, near string, near_n long")
    best = pairs.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    joined = words.join(best, "word", "left")
    found = -F.col("best.order") >= 2 * F.col("n")
    formed = joined.select("word", F.when(found, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                           F.when(found, -F.col("best.order")).alias("form_n"))
    return _with_roots(formed).select("word", "form", "root", "n", "n_near", "form_n")
