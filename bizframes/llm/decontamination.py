"""Documents that contain benchmark items, found by SimHash over windows of each item's size.

Both sides are lower-cased words without punctuation; in scripts written without spaces between words,
each character counts as a word. Items of fewer than five words must occur word for word. For a longer
item of ``n`` words, each window of ``n`` words gets a 64-bit SimHash of its five-word shingles, weighted
by how often they occur. Item fingerprints are indexed by each of their eight bytes, every byte with all
values within two bits of it: a fingerprint within 23 bits of an item differs from it by at most two bits
in some byte, so a look-up of eight bytes finds all items in that radius. A candidate then counts only if the weighted Jaccard
similarity of its shingles with the item's is high enough. A text shorter than the item is one window
as a whole, so an item that was cut short is found as well.

Windows with fewer shingles of any item than the similarity needs get no fingerprint, which spares almost
all of a corpus and loses no match. Items are taken in slices of bounded size, so any number of them can be checked.
"""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizframes.sources.tables import load_table

# Thai, Lao, Myanmar, Khmer, kana and Chinese characters.
_UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff"
WORDS = re.compile(rf"[^\W_{_UNSPACED}]+|(?!_)\w")
WIDTH = 5
# Bits in which a window's fingerprint may differ from an item's. Two sets of shingles with similarity
# 0.8 differ in 10 bits on average, with a standard deviation of 3.
RADIUS = 23
SLICE_ITEMS = 5_000
_BITS = np.arange(64, dtype=np.uint64)


def words_of(text: str | None) -> list[str]:
    return WORDS.findall((text or "").lower())


def simhash_votes(shingles: np.ndarray) -> np.ndarray:
    """Each shingle's vote, +1 or -1, on each of the 64 bits."""
    return ((shingles[:, None] >> _BITS) & np.uint64(1)).astype(np.int32) * 2 - 1


def fingerprints(votes: np.ndarray) -> np.ndarray:
    """The 64-bit fingerprints of summed votes, as eight bytes each."""
    return np.packbits(votes > 0, axis=1, bitorder="little")


def byte_neighbours() -> list[np.ndarray]:
    """For each byte, all bytes within two bits of it."""
    masks = [0] + [sum(1 << b for b in bits) for k in (1, 2) for bits in combinations(range(8), k)]
    return [np.array([value ^ m for m in masks]) for value in range(256)]


class ItemIndex:
    """Benchmark items by shingle and by fingerprint; those of fewer than five words by the hash of all their words."""

    def __init__(self, items: list[tuple[int, str | None]]):
        self.words: dict[str, int] = {}
        sizes: dict[int, list[tuple[int, np.ndarray]]] = {}
        known = []
        self.short: dict[int, dict[int, list[int]]] = {}
        for item, text in items:
            words = words_of(text)
            for w in words:
                self.words.setdefault(w, xxhash.xxh3_64_intdigest(w) | 1)
            if 0 < len(words) < WIDTH:
                whole = int(self.shingles(self.ids(words), len(words))[0])
                self.short.setdefault(len(words), {}).setdefault(whole, []).append(item)
            elif words:
                shingles = self.shingles(self.ids(words))
                sizes.setdefault(len(words), []).append((item, shingles))
                known.append(shingles)
        self.known = np.unique(np.concatenate(known)) if known else np.zeros(0, np.uint64)
        near = byte_neighbours()
        self.by_size = {}
        for size, members in sorted(sizes.items()):
            prints = np.stack([fingerprints(simhash_votes(s).sum(axis=0)[None])[0] for _, s in members])
            blocks = np.zeros((8, 256, len(members)), bool)
            for i, row in enumerate(prints.tolist()):
                for block, value in enumerate(row):
                    blocks[block, near[value], i] = True
            self.by_size[size] = ([m for m, _ in members], [Counter(s.tolist()) for _, s in members], prints, blocks)
        self.longest = max(sizes, default=0)

    def ids(self, words: list[str]) -> np.ndarray:
        """Hashes of the words that occur in items, zero for all others."""
        get = self.words.get
        return np.fromiter((get(w, 0) for w in words), np.uint64, len(words))

    @staticmethod
    def shingles(ids: np.ndarray, width: int = WIDTH) -> np.ndarray:
        """A hash for each ``width`` consecutive words; zero where one of them is in no item."""
        count = max(0, len(ids) - width + 1)
        out, whole = np.zeros(count, np.uint64), np.ones(count, bool)
        for k in range(width):
            out = (out ^ (out >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + ids[k:k + count]
            whole &= ids[k:k + count] != 0
        out ^= out >> np.uint64(32)
        out *= np.uint64(0xC2B2AE3D27D4EB4F)
        out ^= out >> np.uint64(31)
        return np.where(whole, out | np.uint64(1), np.uint64(0))

    def is_known(self, shingles: np.ndarray) -> np.ndarray:
        """Which shingles occur in any item."""
        if not len(self.known):
            return np.zeros(len(shingles), bool)
        return self.known[np.searchsorted(self.known, shingles).clip(max=len(self.known) - 1)] == shingles

    def matches(self, text: str, percent: int) -> list[tuple[int, float, int, int]]:
        """(item, similarity, first word, words) of the best window of each item that the text contains."""
        words = words_of(text)
        known_ids = self.ids(words)
        best: dict[int, tuple[float, int, int]] = {}
        for width, wanted in self.short.items():
            runs, first = np.unique(self.shingles(known_ids, width), return_index=True)
            for run, start in zip(runs.tolist(), first.tolist()):
                best.update((item, (1.0, start, width)) for item in wanted.get(run, ()))
        shingles = self.shingles(known_ids)
        at = np.flatnonzero(shingles)
        at = at[self.is_known(shingles[at])]
        if not len(at):
            return [(item, *found) for item, found in sorted(best.items())]
        # Stretches of text in which any window can hold an item's shingle.
        cuts = np.flatnonzero(np.diff(at) > 2 * self.longest) + 1
        for stretch in np.split(at, cuts):
            low = max(0, int(stretch[0]) - self.longest)
            high = min(len(words), int(stretch[-1]) + self.longest + WIDTH)
            # Words outside all items matter as well here: they count against a window.
            full = np.fromiter((self.words.get(w) or xxhash.xxh3_64_intdigest(w) | 1 for w in words[low:high]), np.uint64, high - low)
            self._match_stretch(self.shingles(full), low, percent, best)
        return [(item, *found) for item, found in sorted(best.items())]

    def _match_stretch(self, shingles: np.ndarray, low: int, percent: int, best: dict) -> None:
        hits = np.concatenate([[0], np.cumsum(self.is_known(shingles))])
        # In parts, so that the votes of a long stretch are never all held at once.
        part = 20_000
        for begin in range(0, len(shingles), part):
            here = shingles[begin:begin + part + self.longest]
            votes = np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(simhash_votes(here), axis=0, dtype=np.int32)])
            for size, (items, contents, prints, blocks) in self.by_size.items():
                whole = size - WIDTH + 1
                # Fewer shingles than the item has: the text is shorter, and its only window.
                span = min(whole, len(shingles))
                starts = np.arange(min(part, len(here) - span + 1))
                needed = -(-(span + whole) * percent // (100 + percent))
                starts = starts[hits[begin + starts + span] - hits[begin + starts] >= needed]
                if not len(starts):
                    continue
                marks = fingerprints(votes[starts + span] - votes[starts])
                found = np.zeros((len(starts), len(items)), bool)
                for block in range(8):
                    found |= blocks[block, marks[:, block]]
                at, of = np.nonzero(found)
                near = np.bitwise_count(marks[at] ^ prints[of]).sum(axis=1) <= RADIUS
                for s, i in zip(at[near].tolist(), of[near].tolist()):
                    window = Counter(here[starts[s]:starts[s] + span].tolist())
                    both = (window & contents[i]).total()
                    similarity = both / (span + whole - both)
                    if 100 * both >= percent * (span + whole - both) and similarity > best.get(items[i], (0,))[0]:
                        best[items[i]] = (similarity, low + begin + int(starts[s]), span + WIDTH - 1)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, percent: int = 80, id_col: str = "doc_id", text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row for each document and benchmark item that it contains; clean documents have none.

    ``similarity`` is that of the best window, which starts at word ``first_word`` and has ``n_words``
    words: as many as the item, or the whole text if that is shorter. Items of fewer than five words
    match where they occur word for word. Null and empty texts match nothing, as do items without an id.
    Rows without an id are left out. Repeated rows each give their matches.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_col).cast("long").alias("item_id"), F.col(item_text_col).alias("text")).where("item_id is not null").distinct()
    slices = -(-items.count() // SLICE_ITEMS) or 1
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where("doc_id is not null and text is not null")
    schema = "doc_id long, item_id long, similarity double, first_word long, n_words long"
    found = None
    for part in range(slices):
        some = [tuple(r) for r in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(slices)) == part).collect()]
        sent = spark.sparkContext.broadcast(some)

        def run(batches, sent=sent):
            index = ItemIndex(sent.value)
            for batch in batches:
                out = [(doc, *m) for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)) for m in index.matches(text.as_py(), percent)]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else [()] * 5, (pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64()))],
                                                 names=["doc_id", "item_id", "similarity", "first_word", "n_words"])
        matched = rows.mapInArrow(run, schema)
        found = matched if found is None else found.unionByName(matched)
    return found


def document_benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and where it stands."""
    return benchmark_matches(load_table(spark, tables_dir, "documents"), load_table(spark, tables_dir, "benchmark"))
