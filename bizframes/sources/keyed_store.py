"""Keyed Parquet stores: upserts that rewrite only the partitions the updates touch.

A store is a Parquet folder partitioned by a column derived from the key (a hash bucket of the key,
or the month of a dated key), so an update set maps to a known set of partitions. An upsert

1. stages the deduplicated updates, partitioned like the store, under the session's work folder
   (cutting their lineage, so the update plan runs once);
2. lists the staged partition folders (a file-system listing, no Spark job) and reads only those
   partitions of the store, by path and with the store's schema, so a store with thousands of
   partitions is neither listed nor scanned as a whole;
3. merges them with the updates and writes the merged partitions to a second staging folder
   (never overwriting a path it reads);
4. notes that folder in the store, swaps its partitions in with a dynamic partition overwrite, which
   replaces exactly those partitions, and clears the note and both staging folders.

Untouched partitions are never read or written. Re-applying the same updates gives the same rows.
A swap that was interrupted is repeated from its note by the next upsert, before anything else; until
then readers may miss the partition that was being replaced. An interrupted first write is completed
by repeating it. A store has one writer at a time.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bizframes.operators.frames import latest_per_key
from bizframes.operators.merge import merge_by_key
from bizframes.session import fresh_dir, remove_own_dir

# Notes kept in the store's folder; Spark's readers skip names with a leading underscore.
LAYOUT_NOTE = "_layout.json"
SWAP_NOTE = "_swap.json"


def hash_bucket(cols, buckets: int) -> Column:
    """A stable bucket number in ``[0, buckets)`` from key columns."""
    cols = [cols] if isinstance(cols, str) else list(cols)
    return F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(buckets)).cast("int")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _read_note(spark: SparkSession, path: str, name: str) -> dict | None:
    """A note's content; None when it is missing or was cut off while being written."""
    fs, note = _fs(spark, f"{path}/{name}")
    if not fs.exists(note):
        return None
    stream = fs.open(note)
    try:
        return json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()


def _write_note(spark: SparkSession, path: str, name: str, content: dict) -> None:
    fs, note = _fs(spark, f"{path}/{name}")
    stream = fs.create(note, True)
    stream.write(bytearray(json.dumps(content), "utf-8"))
    stream.close()


def store_exists(spark: SparkSession, path: str) -> bool:
    """Whether a first write into the store was completed."""
    fs, done = _fs(spark, f"{path}/_SUCCESS")
    return _read_note(spark, path, LAYOUT_NOTE) is not None or fs.exists(done)


def store_buckets(spark: SparkSession, path: str, default: int) -> int:
    """The number of hash buckets the store was created with; ``default`` for a new store."""
    return (_read_note(spark, path, LAYOUT_NOTE) or {}).get("buckets") or default


def _replace_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Write ``df``, replacing exactly the partitions it has rows in."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(path)


def _create(spark: SparkSession, rows: DataFrame, path: str, partition_col: str, buckets: int | None) -> None:
    _replace_partitions(rows.hint("rebalance", F.col(partition_col)), path, partition_col)
    _write_note(spark, path, LAYOUT_NOTE, {"buckets": buckets})


def finish_swap(spark: SparkSession, path: str) -> None:
    """Swap in the merged partitions that the store's note names, if any, and clear the note."""
    swap = _read_note(spark, path, SWAP_NOTE)
    if swap:
        merged = spark.read.schema(StructType.fromJson(swap["schema"])).parquet(swap["merged"])
        _replace_partitions(merged, path, swap["partition_col"])
        _write_note(spark, path, SWAP_NOTE, {})


def partition_dirs(spark: SparkSession, path: str, partition_col: str) -> list[str]:
    """Names (``col=value``) of the partition folders directly under ``path``."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    prefix = partition_col + "="
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath)
                  if s.isDirectory() and s.getPath().getName().startswith(prefix))


def count_files(spark: SparkSession, folder: str, glob: str) -> int:
    """How many files of a folder match ``glob`` (one listing, no Spark job)."""
    fs, pattern = _fs(spark, f"{folder}/{glob}")
    return len(fs.globStatus(pattern) or [])


def read_store(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def read_partitions(spark: SparkSession, path: str, names, schema) -> DataFrame:
    """Only the named partition folders of a store, with its schema (no inference, no full listing)."""
    paths = [f"{path}/{n}" for n in names]
    return spark.read.schema(schema).option("basePath", path).parquet(*paths)


def swap_in(spark: SparkSession, merged: DataFrame, path: str, partition_col: str) -> None:
    """Replace the store's partitions that ``merged`` has rows in; it may itself read from the store."""
    staged_merged = fresh_dir(spark, "upsert-merged")
    # Rows are gathered by partition first, so a store partition gets a few large files.
    merged.hint("rebalance", F.col(partition_col)).write.partitionBy(partition_col).parquet(staged_merged)
    order = [c for c in merged.columns if c != partition_col] + [partition_col]
    _write_note(spark, path, SWAP_NOTE, {"merged": staged_merged, "partition_col": partition_col,
                                         "schema": StructType([merged.schema[c] for c in order]).jsonValue()})
    finish_swap(spark, path)
    remove_own_dir(spark, staged_merged)


def merge_staged(spark: SparkSession, staged_path, path: str, keys, partition_col: str,
                 order_by=None, buckets: int | None = None) -> None:
    """Merge updates already staged into the store at ``path``.

    The staged rows are either partitioned like the store (the touched partitions are then found by
    listing folders) or carry the partition value as a column.

    ``staged_path`` may be a list of staged folders (several update sets, such as consecutive days);
    they are merged in one pass, ``order_by`` deciding between them as between them and the store.
    A store that does not exist yet is created from them, with ``buckets`` as its number of buckets.
    """
    finish_swap(spark, path)
    staged_paths = [staged_path] if isinstance(staged_path, str) else list(staged_path)
    staged = reduce(DataFrame.unionByName, [spark.read.parquet(p) for p in staged_paths])
    if not store_exists(spark, path):
        first = latest_per_key(staged, keys, order_by) if order_by else staged
        _create(spark, first, path, partition_col, buckets)
        return
    if partition_col in staged.columns and not partition_dirs(spark, staged_paths[0], partition_col):
        # Staged as plain files with the partition value as a column: ask the data (at most one
        # small row per store partition comes back).
        touched = sorted(f"{partition_col}={r[0]}" for r in staged.select(partition_col).distinct().collect())
    else:
        touched = sorted({n for p in staged_paths for n in partition_dirs(spark, p, partition_col)})
    if not touched:
        return
    schema = staged.schema
    stored = set(partition_dirs(spark, path, partition_col))
    existing = [n for n in touched if n in stored]
    current = read_partitions(spark, path, existing, schema) if existing else \
        spark.createDataFrame([], schema)
    merged = merge_by_key(current, staged.select(*current.columns), keys, order_by)
    swap_in(spark, merged, path, partition_col)


def write_upsert(spark: SparkSession, updates: DataFrame, path: str, keys, partition_col: str,
                 partition_value: Column | int, order_by=None) -> None:
    """Upsert ``updates`` into the store at ``path``.

    ``partition_value`` computes the partition from the key columns, so every version of a key
    lives in one partition. A number means so many hash buckets of the key; the store remembers it,
    and later upserts use the remembered number whatever they ask for. ``order_by`` picks the winner
    among several updates of one key (and against stored rows carrying the same columns); without it
    each key must occur once. A store that does not exist yet is written directly.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    buckets = None
    if isinstance(partition_value, int):
        buckets = store_buckets(spark, path, partition_value)
        partition_value = hash_bucket(keys, buckets)
    incoming = updates.withColumn(partition_col, partition_value)
    if not store_exists(spark, path):
        _create(spark, latest_per_key(incoming, keys, order_by) if order_by else incoming, path, partition_col, buckets)
        return
    staged_updates = fresh_dir(spark, "upsert-updates")
    incoming.hint("rebalance", F.col(partition_col)).write.partitionBy(partition_col).parquet(staged_updates)
    merge_staged(spark, staged_updates, path, keys, partition_col, order_by)
    remove_own_dir(spark, staged_updates)


def append_snapshot(df: DataFrame, path: str, batch_id: int, batch_col: str = "batch_id") -> None:
    """Write one batch of an append-only log as its own partition.

    The batch's partition is replaced, never appended to, so replaying a batch after a failure
    leaves a single copy of its rows.
    """
    (df.withColumn(batch_col, F.lit(int(batch_id)).cast("long")).write
     .mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(batch_col).parquet(path))
