"""Ranked search for words: the best documents for every item, from an index grouped by document length.

A document's score adds up, for each of the item's terms, the term's weight times an impact that depends
only on how often the document holds the term and on the document's length normaliser. Documents with an
equal normaliser form a stratum. Within a stratum the postings of a term stand in the order of its
frequency in the document, so each impact is computed once per frequency, and the last posting gives the
most that the term can add there. The sum of these over an item's terms bounds all scores of the stratum:
strata are visited from the highest bound down, for those items only whose bound reaches the worst of the
best documents found so far. Scores are whole numbers, so nothing depends on the order of sums.

Documents of a stratum go to tasks in parts of a bounded number of words; a stratum that holds a large
share of the corpus is many parts. Items are searched for in turns of a bounded number, and tasks read
them from the shared folder.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizframes.llm.storage import resolve
from bizframes.session import fresh_dir, stage
from bizframes.sources.tables import load_table

# Terms are runs of A-Z, a-z, 0-9 and everything outside ASCII; A-Z are lower-cased, all else is a gap.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
PART_WORDS = 4_000_000
ITEMS_PER_TURN = 10_000
# Postings times items that a visit handles at once, at most.
VISIT_CELLS = 4_000_000


def term_counts(texts: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id``, ``words`` (terms with their repeats), ``terms`` and ``tfs`` of every row that has terms."""
    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                counts = [Counter(body.as_py().translate(FOLD).split()) for body in part.column("body")]
                ends = np.cumsum([0, *map(len, counts)], dtype=np.int32)
                terms = pa.array([t for c in counts for t in c], pa.string())
                tfs = pa.array([n for c in counts for n in c.values()], pa.int32())
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array([c.total() for c in counts], pa.int64()),
                                                  pa.ListArray.from_arrays(ends, terms), pa.ListArray.from_arrays(ends, tfs)], names=["id", "words", "terms", "tfs"])
    bodies = texts.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("body"))
    return bodies.mapInArrow(run, f"id {bodies.schema['id'].dataType.simpleString()}, words long, terms array<string>, tfs array<int>").where("words > 0")


@dataclass(frozen=True)
class StratifiedIndex:
    """Every document's terms with its normaliser ``m`` and the ``part`` of the stratum it is dealt to."""

    documents: DataFrame
    n_documents: int
    n_words: int


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> StratifiedIndex:
    """The index of all documents with an id and at least one term. Rows that share an id are separate documents.

    ``m`` is 10 plus 90 times the document's length in terms by the mean length, rounded down.
    """
    counted = stage(term_counts(docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")), "id", "text"), "term-counts")
    n, total = counted.agg(F.count("*"), F.coalesce(F.sum("words"), F.lit(0))).first()
    normed = counted.withColumn("m", F.expr(f"10 + (90 * words * {n}L) div {max(total, 1)}L"))
    # One row for each different length; parts of neighbouring strata are numbered through.
    strata = normed.groupBy("m").agg(F.sum("words").alias("held"))
    before = F.sum("held").over(Window.orderBy("m").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("held")
    parts = stage(strata.select(F.col("m").alias("own"), F.floor(before / PART_WORDS).alias("first"), F.ceil(F.col("held") / PART_WORDS).alias("parts")), "strata")
    part = F.col("first") + F.pmod(F.xxhash64("id"), F.col("parts"))
    return StratifiedIndex(normed.join(parts, F.col("m") == F.col("own")).select("id", "m", part.alias("part"), "terms", "tfs"), n, total)


def _written(df: DataFrame, label: str) -> str:
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return path


def _read(path: str) -> pa.Table:
    fs, folder = resolve(path)
    return pq.read_table(folder, filesystem=fs)


@lru_cache(maxsize=2)
def _vocabulary(path: str) -> pa.Array:
    """The terms of one turn's items; a term's number is its place in this order."""
    terms = _read(path)["term"].combine_chunks()
    return terms.take(pc.sort_indices(terms))


def _only_asked(documents: DataFrame, vocabulary: str) -> DataFrame:
    """The documents with the numbers of those terms that items ask for, and their frequencies."""
    def run(batches):
        for batch in batches:
            numbers = pc.index_in(batch.column("terms").flatten(), _vocabulary(vocabulary))
            asked = pc.is_valid(numbers)
            ends = np.concatenate([[0], np.cumsum(asked.to_numpy(zero_copy_only=False))])[np.concatenate([[0], np.cumsum(pc.list_value_length(batch.column("terms")).to_numpy())])]
            ends = pa.array(ends, pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("m"), batch.column("part"), pa.ListArray.from_arrays(ends, numbers.filter(asked)),
                                              pa.ListArray.from_arrays(ends, batch.column("tfs").flatten().filter(asked))], names=["id", "m", "part", "terms", "tfs"])
    return documents.mapInArrow(run, "id long, m long, part long, terms array<int>, tfs array<int>").where(F.size("terms") > 0)


class Items:
    """The items of one turn: their terms' numbers and weights, item after item."""

    def __init__(self, asked: str, vocabulary: str, frequencies: str, n_documents: int):
        table = _read(asked)
        entries = pc.index_in(table["term"].combine_chunks(), _vocabulary(vocabulary)).to_numpy()
        names = table["item"].combine_chunks().dictionary_encode(null_encoding="encode")
        found = _read(frequencies)
        held = np.zeros(len(_vocabulary(vocabulary)), np.int64)
        held[found["term"].to_numpy()] = found["df"].to_numpy()
        order = np.argsort(names.indices.to_numpy(), kind="stable")
        self.names = names.dictionary
        self.terms, self.owner = entries[order], names.indices.to_numpy()[order]
        self.starts = np.searchsorted(self.owner, np.arange(len(self.names)))
        self.weights = np.floor(1000 * np.log((2 * n_documents + 2) / (2 * held + 1))).astype(np.int64)

    @staticmethod
    @lru_cache(maxsize=2)
    def load(*paths) -> Items:
        return Items(*paths)


class Best:
    """The ``k`` best documents found so far for each item; equal scores go by document id."""

    def __init__(self, items: int, k: int):
        self.k, self.least = k, np.ones(items, np.int64)
        self.item = self.doc = self.score = np.zeros(0, np.int64)

    def add(self, item: np.ndarray, doc: np.ndarray, score: np.ndarray) -> None:
        item, doc, score = (np.concatenate(x) for x in ((self.item, item), (self.doc, doc), (self.score, score)))
        order = np.lexsort((doc, -score, item))
        item, doc, score = item[order], doc[order], score[order]
        rank = np.arange(len(item)) - np.searchsorted(item, item)
        self.item, self.doc, self.score = (x[rank < self.k] for x in (item, doc, score))
        last = rank == self.k - 1
        self.least[item[last]] = np.maximum(score[last], 1)


class Stratum:
    """Postings of some documents with one normaliser: by term, and by frequency within a term."""

    def __init__(self, items: Items, m: int, docs: np.ndarray, owner: np.ndarray, terms: np.ndarray, tfs: np.ndarray):
        order = np.lexsort((tfs, terms))
        self.items, self.docs, self.owner = items, docs, owner[order]
        frequencies, which = np.unique(tfs[order], return_inverse=True)
        self.impacts = (1_000_000_000 * frequencies // (1000 * frequencies + 8 * m))[which]
        self.held = np.bincount(terms, minlength=len(items.weights))
        self.ends = np.cumsum(self.held)
        most = np.where(self.held > 0, self.impacts[self.ends - 1], 0)
        self.bounds = np.add.reduceat((most * items.weights)[items.terms], items.starts)

    def visit(self, best: Best) -> None:
        """Score all documents for the items whose bound still reaches their best ones."""
        items, wanted = self.items, self.bounds >= best.least
        open_items = np.flatnonzero(wanted)
        if not len(open_items):
            return
        entries = np.flatnonzero(wanted[items.owner])
        terms = items.terms[entries]
        row = np.searchsorted(open_items, items.owner[entries])
        held = self.held[terms]
        at = np.arange(held.sum()) + np.repeat(self.ends[terms] - np.cumsum(held), held)
        cells = np.repeat(row * len(self.docs), held) + self.owner[at]
        # Sums of whole numbers far below 2^53, so exact.
        scores = np.bincount(cells, np.repeat(items.weights[terms], held) * self.impacts[at], len(open_items) * len(self.docs))
        scores = scores.reshape(len(open_items), len(self.docs)).astype(np.int64)
        least = best.least[open_items]
        if len(self.docs) > best.k:
            least = np.maximum(least, np.partition(scores, -best.k, axis=1)[:, -best.k])
        i, j = np.nonzero(scores >= least[:, None])
        best.add(open_items[i], self.docs[j], scores[i, j])


def _strata(items: Items, table: pa.Table) -> list[Stratum]:
    table = table.sort_by("m")
    m, docs, lists = table["m"].to_numpy(), table["id"].to_numpy(), table["terms"].combine_chunks()
    terms, tfs = lists.flatten().to_numpy(), table["tfs"].combine_chunks().flatten().to_numpy().astype(np.int64)
    starts = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy())])
    owner = np.repeat(np.arange(len(docs)), np.diff(starts))
    edges = np.flatnonzero(np.diff(m)) + 1
    step = max(1, VISIT_CELLS // len(items.terms))
    made = []
    for a, b in zip([0, *edges], [*edges, len(m)]):
        for at in range(a, b, step):
            end = min(at + step, b)
            own = slice(starts[at], starts[end])
            made.append(Stratum(items, int(m[at]), docs[at:end], owner[own] - at, terms[own], tfs[own]))
    return made


def _search_turn(index: StratifiedIndex, asked: DataFrame, k: int) -> DataFrame:
    """The ``k`` best documents of each part of the index for each item: ``item, doc_id, score``."""
    vocabulary = _written(asked.select("term").distinct(), "asked-vocabulary")
    postings = stage(_only_asked(index.documents, vocabulary), "asked-postings")
    frequencies = postings.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df"))
    paths = _written(asked, "asked-terms"), vocabulary, _written(frequencies, "asked-frequencies")
    n_documents = index.n_documents

    def run(table: pa.Table) -> pa.Table:
        items = Items.load(*paths, n_documents)
        best = Best(len(items.names), k)
        for stratum in sorted(_strata(items, table), key=lambda s: -s.bounds.max()):
            stratum.visit(best)
        return pa.table({"item": items.names.take(pa.array(best.item)), "doc_id": best.doc, "score": best.score})
    return postings.groupBy("part").applyInArrow(run, f"item {asked.schema['item'].dataType.simpleString()}, doc_id long, score long")


def search(index: StratifiedIndex, items: DataFrame, k: int = 10, item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best documents with a score above 0 for each item.

    Rows that share an item's id are one item with the terms of all of them. Items without terms, or whose
    terms no document holds, have no rows.
    """
    asked = stage(term_counts(items, item_col, text_col).select(F.col("id").alias("item"), F.explode("terms").alias("term")).distinct(), "asked-terms")
    turns = -(-asked.select("item").distinct().count() // ITEMS_PER_TURN)
    if not turns or not index.n_documents:
        return asked.limit(0).select(F.col("item").alias("item_id"), F.lit(1).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score"))
    found = reduce(DataFrame.unionByName, [_search_turn(index, asked.where(F.pmod(F.xxhash64("item"), F.lit(turns)) == turn), k) for turn in range(turns)])
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select(F.col("item").alias("item_id"), "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that rank highest for each benchmark item."""
    return search(build_index(load_table(spark, tables_dir, "documents")), load_table(spark, tables_dir, "benchmark"))
