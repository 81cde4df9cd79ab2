"""Removal of lines that many documents repeat, kept as a reversible index.

A line's key is the line without the white space at its ends and with A-Z lower-cased. Keys of enough
characters that are found in at least ``min_docs`` documents lose their lines everywhere except in the
document with the largest id that holds them.

The index has three tables in the shared folder. ``references`` is exact: one row for each key of each
document. ``counts`` is exact too: in how many documents a key is found, and the largest of them.
``filters`` holds, for each shard of the key space, a cuckoo filter of the repeated keys. Cleaning asks
the filters first, which sends only the few lines that may have to go to the exact counts. Both
insertions and deletions of documents update all three, since a cuckoo filter, unlike a Bloom filter,
can forget a key. Every update writes new tables and returns a new index, so the old one stays valid
if a job dies half-way.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizframes.llm.storage import resolve
from bizframes.session import fresh_dir, stage
from bizframes.sources.tables import load_table

SLOTS = 4
SHARD_KEYS = 500_000
# Parts that the lines of one shard are dealt over, so that a line found in most documents isn't one task's.
SALTS = 16


class CuckooFilter:
    """A set of 64-bit hashes with deletion: 16-bit marks in buckets of four, each with two places.

    It may take a hash for a member that is none, but never misses a member.
    """

    def __init__(self, table: np.ndarray):
        self.table = table

    @classmethod
    def sized_for(cls, keys: int) -> CuckooFilter:
        buckets = 1 << max(4, int(np.ceil(np.log2(max(1, keys) / (SLOTS * 0.8)))))
        return cls(np.zeros((buckets, SLOTS), np.uint16))

    @classmethod
    def of(cls, hashes: np.ndarray) -> CuckooFilter:
        made = cls.sized_for(len(hashes))
        while not made.insert(hashes):
            made = cls(np.zeros((2 * len(made.table), SLOTS), np.uint16))
        return made

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, np.uint16).reshape(-1, SLOTS).copy())

    def to_bytes(self) -> bytes:
        return self.table.tobytes()

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        marks = (hashes >> np.uint64(48)).astype(np.uint16) | np.uint16(1)
        first = (hashes & np.uint64(len(self.table) - 1)).astype(np.int64)
        return marks, first, self._other(first, marks)

    def _other(self, bucket, mark):
        return bucket ^ ((np.asarray(mark, np.int64) * 0x5BD1E995) & (len(self.table) - 1))

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        marks, first, second = self._places(hashes)
        return ((self.table[first] == marks[:, None]) | (self.table[second] == marks[:, None])).any(axis=1)

    def insert(self, hashes: np.ndarray) -> bool:
        """Add the hashes; false when the table is too full, which leaves it unusable."""
        for mark, first, second in zip(*(x.tolist() for x in self._places(hashes))):
            if not (self._put(first, mark) or self._put(second, mark) or self._move(second, mark)):
                return False
        return True

    def _put(self, bucket: int, mark: int) -> bool:
        for slot in range(SLOTS):
            if self.table[bucket, slot] == 0:
                self.table[bucket, slot] = mark
                return True
        return False

    def _move(self, bucket: int, mark: int) -> bool:
        for turn in range(500):
            slot = (turn + mark) % SLOTS
            mark, self.table[bucket, slot] = int(self.table[bucket, slot]), mark
            bucket = int(self._other(bucket, mark))
            if self._put(bucket, mark):
                return True
        return False

    def delete(self, hashes: np.ndarray) -> None:
        """Forget hashes that were inserted before, one mark for each."""
        for mark, first, second in zip(*(x.tolist() for x in self._places(hashes))):
            for bucket in (first, second):
                slots = np.flatnonzero(self.table[bucket] == mark)
                if len(slots):
                    self.table[bucket, slots[0]] = 0
                    break


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """The 128-bit key of a line, or none when it has too few characters to count."""
    text = line.strip().lower()
    if len(text) < min_chars or (len(text) < 4 * min_chars and len(text.decode("utf-8", "replace")) < min_chars):
        return None
    return xxhash.xxh3_128_digest(text)


def _with_bytes(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).cast("long").alias("doc"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("body"))


def line_references(docs: DataFrame, min_chars: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc`` and ``key`` for each distinct line key of each row with an id."""
    def run(batches):
        for batch in batches:
            ids, keys = [], []
            for doc, body in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = {line_key(line, min_chars) for line in body.as_py().split(b"\n")} - {None}
                ids += [doc] * len(found)
                keys += found
            yield pa.RecordBatch.from_pydict({"doc": pa.array(ids, pa.int64()), "key": pa.array(keys, pa.binary())})
    return _with_bytes(docs, id_col, text_col).where("doc is not null").mapInArrow(run, "doc long, key binary")


def _shard_of(shards: int):
    return F.pmod(F.xxhash64("key"), F.lit(shards)).cast("int")


def _hashes(keys: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(keys), np.uint64)[::2]


def _filter_of_shard(table: pa.Table) -> pa.Table:
    return pa.table({"shard": table["shard"][:1], "filter": pa.array([CuckooFilter.of(_hashes(table["key"].to_pylist())).to_bytes()], pa.binary())})


def _updated_filter(old: pa.Table, changes: pa.Table) -> pa.Table:
    """One shard's filter after some keys became repeated and others stopped being so."""
    made = CuckooFilter.from_bytes(old["filter"][0].as_py()) if old.num_rows else CuckooFilter.sized_for(changes.num_rows)
    if changes.num_rows:
        keys, added = _hashes(changes["key"].to_pylist()), changes["added"].to_numpy()
        made.delete(keys[~added])
        if not made.insert(keys[added]):
            return pa.table({"shard": changes["shard"][:1], "filter": pa.nulls(1, pa.binary())})
    return pa.table({"shard": (old if old.num_rows else changes)["shard"][:1], "filter": pa.array([made.to_bytes()], pa.binary())})


@dataclass(frozen=True)
class LineIndex:
    """The exact tables and filters of one state of the index; see the module's description."""

    spark: SparkSession
    min_docs: int = 3
    min_chars: int = 20
    shards: int = 0
    references: str | None = None
    counts: str | None = None
    filters: str | None = None

    def _table(self, path: str | None, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(path) if path else self.spark.createDataFrame([], schema)

    def _references(self) -> DataFrame:
        return self._table(self.references, "doc long, key binary")

    def _counts(self) -> DataFrame:
        return self._table(self.counts, "key binary, docs long, last long")

    def _written(self, df: DataFrame, label: str) -> str:
        path = fresh_dir(self.spark, label)
        df.write.parquet(path)
        return path

    def insert(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> LineIndex:
        """The index with these documents too. Their ids must not be in it; rows without an id are left out.

        Rows that share an id are one document.
        """
        new = stage(line_references(docs, self.min_chars, id_col, text_col).distinct(), "line-references")
        counted = new.groupBy("key").agg(F.count("*").alias("docs"), F.max("doc").alias("last"))
        if self.references:
            counted = counted.unionByName(self._counts()).groupBy("key").agg(F.sum("docs").alias("docs"), F.max("last").alias("last"))
        return self._next(self._references().unionByName(new) if self.references else new, counted)

    def delete(self, ids: DataFrame, id_col: str = "doc_id") -> LineIndex:
        """The index without the documents whose ids are given, as if they had never been inserted."""
        gone = ids.select(F.col(id_col).cast("long").alias("doc")).distinct()
        left = stage(self._references().join(gone, "doc", "left_anti"), "line-references")
        touched = self._references().join(gone, "doc", "left_semi").select("key").distinct()
        again = left.join(touched, "key", "left_semi").groupBy("key").agg(F.count("*").alias("docs"), F.max("doc").alias("last"))
        return self._next(left, self._counts().join(touched, "key", "left_anti").unionByName(again))

    def _next(self, references: DataFrame, counts: DataFrame) -> LineIndex:
        following = replace(self, references=self._written(references, "line-references"), counts=self._written(counts, "line-counts"))
        repeated = following._counts().where(F.col("docs") >= self.min_docs).select("key")
        shards = -(-repeated.count() // SHARD_KEYS)
        if self.filters and shards <= self.shards:
            before = self._counts().where(F.col("docs") >= self.min_docs).select("key")
            changes = (repeated.join(before, "key", "left_anti").withColumn("added", F.lit(True))
                       .unionByName(before.join(repeated, "key", "left_anti").withColumn("added", F.lit(False)))
                       .withColumn("shard", _shard_of(self.shards)))
            old = self._table(self.filters, "shard int, filter binary")
            path = self._written(old.groupBy("shard").cogroup(changes.groupBy("shard")).applyInArrow(_updated_filter, "shard int, filter binary"), "line-filters")
            if self.spark.read.parquet(path).where("filter is null").isEmpty():
                return replace(following, filters=path)
        # The first filters, or larger ones in place of those that have become too full.
        shards = max(1, 2 * shards if self.filters else shards)
        made = repeated.withColumn("shard", _shard_of(shards)).groupBy("shard").applyInArrow(_filter_of_shard, "shard int, filter binary")
        return replace(following, shards=shards, filters=self._written(made, "line-filters"))

    def _maybe_repeated(self, lines: DataFrame) -> DataFrame:
        """The lines whose keys pass their shard's filter."""
        folder = self.filters

        def run(batches):
            fs, path = resolve(folder)
            loaded: dict[int, CuckooFilter | None] = {}
            for batch in batches:
                shard, keep = batch.column("shard").to_numpy(), np.zeros(batch.num_rows, bool)
                hashes = _hashes(batch.column("key").to_pylist())
                for s in np.unique(shard).tolist():
                    if s not in loaded:
                        rows = pq.read_table(path, filesystem=fs, filters=[("shard", "=", s)])
                        loaded = {s: CuckooFilter.from_bytes(rows["filter"][0].as_py()) if rows.num_rows else None}
                    if loaded[s]:
                        keep[shard == s] = loaded[s].contains(hashes[shard == s])
                yield batch.filter(pa.array(keep)).select(["doc", "key"])
        dealt = lines.withColumn("shard", _shard_of(self.shards))
        return dealt.repartition("shard", F.pmod(F.hash("doc"), F.lit(SALTS))).sortWithinPartitions("shard").mapInArrow(run, "doc long, key binary")

    def clean(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """``docs`` with the repeated lines taken out of the text, and ``n_lines`` and ``n_dropped`` added.

        A null text is one empty line and becomes an empty text. Rows without an id are returned whole.
        Columns of ``docs`` that are named like the two counts give way to them.
        """
        repeated = self._counts().where(F.col("docs") >= self.min_docs).select("key", "last")
        lost = (self._maybe_repeated(line_references(docs, self.min_chars, id_col, text_col)).join(repeated, "key")
                .where("doc != last").groupBy("doc").agg(F.collect_list("key").alias("lost")))
        kept = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
        min_chars, others = self.min_chars, [c for c in kept if c != text_col]

        def run(batches):
            for batch in batches:
                texts, total, dropped = [], [], []
                for body, gone in zip(batch.column("body"), batch.column("lost").to_pylist()):
                    lines = body.as_py().split(b"\n")
                    total.append(len(lines))
                    if gone:
                        gone = set(gone)
                        lines = [line for line in lines if line_key(line, min_chars) not in gone]
                    dropped.append(total[-1] - len(lines))
                    texts.append(b"\n".join(lines))
                yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(total, pa.int64()), pa.array(dropped, pa.int64())],
                                                 names=["row", "text", "n_lines", "n_dropped"])
        rows = docs.select(F.col(id_col).cast("long").alias("doc"), F.struct(*[F.col(f"`{c}`") for c in others]).alias("row"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("body"))
        result = T.StructType([rows.schema["row"], *T.StructType.fromDDL("text string, n_lines long, n_dropped long")])
        cleaned = rows.join(lost, "doc", "left").select("row", "body", "lost").mapInArrow(run, result)
        return cleaned.select(*[F.col("text").alias(text_col) if c == text_col else F.col(f"row.`{c}`") for c in kept], "n_lines", "n_dropped")


def document_line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's line counts and a digest of its text without the lines that others repeat."""
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "text")
    cleaned = LineIndex(spark).insert(docs).clean(docs)
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
