"""Near-duplicate embeddings by cosine similarity: an epsilon grid order join.

On unit vectors a least cosine is a greatest distance, epsilon. A grid with cells of that width on the
leading principal dimensions orders the vectors, cell by cell, into a sequence, which is cut into
blocks. Two blocks are joined unless their boxes are further than epsilon apart. A task joins one pair
of blocks by halving both intervals again and again, dropping pairs of intervals that are provably
distant, until a small matrix product decides. The join is exact, whatever the vectors are: the grid
only saves work.

Tasks report how many links each vector has and only as many links as connect the vectors, so a large
group of near copies never becomes a table of all its pairs.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizframes.llm.components import Forest, connected_components
from bizframes.session import stage
from bizframes.sources.tables import load_table

# A task holds two blocks. A block goes to a task for each partner it may link with, so few large blocks move
# least; small tables still make enough pairs for many tasks.
BLOCK_BYTES = 32 << 20
LEAST_BLOCKS = 8
LEAF = 256
LEADING = 6


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _placed(axes: np.ndarray, epsilon: float):
    """Each vector's position on the leading axes and its grid cell there."""
    def run(batches):
        for batch in batches:
            if batch.num_rows:
                v = _unit(batch.column("v").flatten().to_numpy().reshape(batch.num_rows, -1))
                at = v @ axes
                cells = np.floor(at / epsilon).astype(np.int64)
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(list(map(bytes, v)), pa.binary()), pa.array(at.tolist(), pa.list_(pa.float64())), pa.array(cells.tolist(), pa.list_(pa.int64()))],
                                                 names=["id", "v", "at", "cell"])
    return run


def _packed(size: int):
    """Consecutive vectors of the sequence as blocks of at most ``size``, each with its box on the leading axes."""
    def block(part: pa.Table) -> pa.RecordBatch:
        part = part.combine_chunks()
        at = np.array(part.column("at").to_pylist())
        ids = part.column("id").to_numpy()
        return pa.RecordBatch.from_pydict({
            "block": [int(ids.min())], "low": [at.min(axis=0).tolist()], "high": [at.max(axis=0).tolist()],
            "ids": [ids.tobytes()], "vectors": [b"".join(part.column("v").to_pylist())], "at": [at.tobytes()]})

    def run(batches):
        held, rows = [], 0
        for batch in batches:
            held, rows = [*held, batch], rows + batch.num_rows
            while rows >= size:
                table = pa.Table.from_batches(held)
                yield block(table.slice(0, size))
                held, rows = table.slice(size).to_batches(), rows - size
        if rows:
            yield block(pa.Table.from_batches(held))
    return run


def _apart(a: np.ndarray, b: np.ndarray) -> float:
    """The squared distance of the boxes around two sets of points."""
    gap = np.maximum(0, np.maximum(a.min(axis=0) - b.max(axis=0), b.min(axis=0) - a.max(axis=0)))
    return float(gap @ gap)


def join_intervals(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray] | None, least: float) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Links of each vector, and links that connect the linked ones, numbered through ``a`` and then ``b``.

    ``a`` and ``b`` are unit vectors and their positions on the leading axes, in sequence order; without
    ``b``, ``a`` is joined with itself.
    """
    vectors = a[0] if b is None else np.vstack([a[0], b[0]])
    at = a[1] if b is None else np.vstack([a[1], b[1]])
    near = 2 - 2 * least + 1e-9
    counts, links, forest = np.zeros(len(vectors), np.int64), [], Forest(len(vectors))
    todo = [(0, len(a[0]), 0, len(a[0])) if b is None else (0, len(a[0]), len(a[0]), len(vectors))]
    while todo:
        i, j, k, m = todo.pop()
        same = i == k
        if i == j or k == m or (not same and _apart(at[i:j], at[k:m]) > near):
            continue
        if j - i > LEAF or m - k > LEAF:
            x, y = (i + j) // 2, (k + m) // 2
            todo += [(i, x, k, y), (i, x, y, m), (x, j, y, m)] + ([] if same else [(x, j, k, y)])
            continue
        linked = vectors[i:j] @ vectors[k:m].T >= least
        if same:
            np.fill_diagonal(linked, False)
        if not linked.any():
            continue
        counts[i:j] += linked.sum(axis=1)
        if not same:
            counts[k:m] += linked.sum(axis=0)
        # Once a row's partner is met, the partner's other partners add nothing new.
        met = np.zeros(m - k, bool)
        for row in np.flatnonzero(linked.any(axis=1)).tolist():
            fresh = np.flatnonzero(linked[row] & ~met)
            known = np.flatnonzero(linked[row] & met)
            for column in [*fresh.tolist(), *_one_of_each(known, k, forest)]:
                if forest.link(i + row, k + column):
                    links.append((i + row, k + column))
            met |= linked[row]
    return counts, links


def _one_of_each(columns: np.ndarray, offset: int, forest: Forest) -> list[int]:
    """One column for each component among those met before."""
    return list({forest.root(offset + c): c for c in columns.tolist()}.values())


def _join_pair(least: float):
    def run(table: pa.Table) -> pa.Table:
        sides, ids = [], []
        for of, vectors, at in zip(*(table[c].to_pylist() for c in ("ids", "vectors", "at"))):
            ids.append(np.frombuffer(of, np.int64))
            sides.append(tuple(np.frombuffer(x, np.float64).reshape(len(ids[-1]), -1) for x in (vectors, at)))
        counts, links = join_intervals(sides[0], sides[1] if len(sides) > 1 else None, least)
        ids = np.concatenate(ids)
        some = counts > 0
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": np.concatenate([ids[some], ids[a]]), "links": np.concatenate([counts[some], np.zeros(len(a), np.int64)]),
                         "b": pa.chunked_array([pa.nulls(int(some.sum()), pa.int64()), pa.array(ids[b])]).combine_chunks()})
    return run


def _links(sound: DataFrame, size: int, count: int, least: float) -> DataFrame:
    """Links among vectors of ``size`` components: rows with a null ``b`` count those of ``a``, the others connect."""
    norm = "sqrt(aggregate(v, double(0), (s, x) -> s + x * x))"
    spread = sound.selectExpr(f"transform(v, x -> coalesce(x / nullif({norm}, 0), 0)) as v").select(array_to_vector("v").alias("v"))
    axes = PCA(k=min(LEADING, size), inputCol="v").fit(spread).pc.toArray()
    epsilon = float(np.sqrt(2 - 2 * least))
    placed = sound.mapInArrow(_placed(axes, epsilon), "id long, v binary, at array<double>, cell array<long>")
    parts = max(LEAST_BLOCKS, -(-count * size * 8 // BLOCK_BYTES))
    # Ranges are cut by a sample, so some hold more than their share; the slack keeps those whole.
    blocks = stage(placed.repartitionByRange(parts, "cell", "id").sortWithinPartitions("cell", "id")
                   .mapInArrow(_packed(1 + count * 5 // (parts * 4)), "block long, low array<double>, high array<double>, ids binary, vectors binary, at binary"), "vector-blocks")

    # Blocks that could hold a link lie in the same or neighbouring cells of the first axis.
    boxes = blocks.select("block", "low", "high")
    cells = lambda more: F.explode(F.sequence(F.floor(F.col("low")[0] / epsilon) - more, F.floor(F.col("high")[0] / epsilon) + more)).alias("cell")
    left = boxes.select("*", cells(0))
    right = boxes.select(F.col("block").alias("other"), F.col("low").alias("low2"), F.col("high").alias("high2"), cells(1))
    gap = "aggregate(zip_with(zip_with(low, high2, (x, y) -> x - y), zip_with(low2, high, (x, y) -> x - y), (x, y) -> greatest(x, y, double(0))), double(0), (s, x) -> s + x * x)"
    pairs = left.join(right, "cell").where("block <= other").where(F.expr(gap) <= epsilon ** 2 + 1e-9).select("block", "other").distinct()
    work = pairs.select(F.struct("block", "other").alias("pair"), F.explode(F.array_distinct(F.array("block", "other"))).alias("block")).join(blocks, "block")
    return stage(work.select("pair", "ids", "vectors", "at").groupBy("pair").applyInArrow(_join_pair(least), "a long, links long, b long"), "vector-links")


def embedding_components(vectors: DataFrame, least: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every id.

    Vectors with the same number of components link when their cosine is at least ``least``. Null vectors,
    those of length zero and those with a null or non-finite component link with nothing. Rows that share an
    id count as one, with the least of their vectors that can link; rows without an id are left out.
    """
    every = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v")).where("id is not null")
    sound = every.where("size(v) > 0 and not exists(v, x -> x is null or isnan(x) or abs(x) = double('infinity')) and exists(v, x -> x != 0)")
    sound = stage(sound.groupBy("id").agg(F.min("v").alias("v")), "single-vectors")
    sizes = sound.groupBy(F.size("v").alias("d")).count().where("count > 1").orderBy("d").collect()
    ids = every.select(F.col("id").alias("vec_id")).distinct()
    if not sizes:
        return ids.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    found = reduce(DataFrame.unionByName, [_links(sound.where(F.size("v") == s.d), s.d, s["count"], least) for s in sizes])
    counts = found.where("b is null").groupBy(F.col("a").alias("vec_id")).agg(F.sum("links").alias("n_links"))
    components = connected_components(found.where("b is not null"), "a", "b").withColumnRenamed("node", "vec_id")
    return (ids.join(counts, "vec_id", "left").join(components, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of the embeddings table at cosine 0.95."""
    return embedding_components(load_table(spark, tables_dir, "embeddings"))
