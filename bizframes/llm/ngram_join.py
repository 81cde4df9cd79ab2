"""Near-duplicate documents by the Jaccard similarity of their word shingles: a grouped prefix join.

Two documents link when their sets of ``width``-word shingles reach the similarity. The join is exact:

1. Each document becomes a set of 64-bit shingle hashes, named by a fingerprint of the whole set, so
   that a group of copies, however large, is one set from then on. The hashes go to shards by value,
   packed in blocks of many sets, and each shard counts in how many sets a shingle occurs. A shard gets
   only the sets that have shingles there, so more shards make each of them smaller.
2. Only shingles found in several sets can lie in an intersection. A set whose shared shingles
   are too few for the similarity has no partner and leaves the join; most documents do.
3. The others order their shingles from rare to frequent. Linked sets must share a shingle in their
   prefixes (the first ``n - ceil(t * n) + 1``). Sets with the same prefix and size form one
   group, and groups that share a prefix shingle are gathered into clusters by connected components,
   so links need no row for each pair.
4. In each cluster, group pairs that share a prefix shingle and have compatible sizes are expanded,
   and their members are verified by exact intersection unless they are connected already. Clusters
   too large for one task are cut into chunks, and each pair of chunks is a task of its own.

The links that remain form the components of the result, each named by the smallest id in it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizframes.llm.components import Forest, connected_components
from bizframes.session import stage
from bizframes.sources.tables import load_table

# Text of one packed block of documents, and shingles that one verification task holds.
BLOCK_BYTES = 6_000_000
TASK_SHINGLES = 1_500_000
_MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)]
# A shingle that several sets hold, and how many do.
_SHARED = np.dtype([("token", "<u8"), ("found", "<i4")])


class WordHashes(dict):
    """64-bit hashes of words, remembered up to a bound."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 300_000:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def _fold(parts: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of ``width`` consecutive word hashes."""
    count = len(parts) - width + 1
    out = np.full(count, width, np.uint64)
    for k in range(width):
        out = (out ^ (out >> np.uint64(31))) * _MIX[0] + parts[k:k + count]
    out ^= out >> np.uint64(32)
    out *= _MIX[1]
    out ^= out >> np.uint64(29)
    return out


def shingle_sets(texts: list[bytes], width: int, hashes: WordHashes) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text: words are runs without ASCII white space,
    with A-Z lower-cased; a text of fewer words is one shingle, one without words has none."""
    words = [t.lower().split() for t in texts]
    ends = np.cumsum([len(w) for w in words])
    flat = np.fromiter((hashes[x] for w in words for x in w), np.uint64, int(ends[-1]) if len(ends) else 0)
    runs = _fold(flat, width) if len(flat) >= width else flat[:0]
    sets = []
    for end, w in zip(ends.tolist(), words):
        start = end - len(w)
        if len(w) >= width:
            sets.append(np.unique(runs[start:end - width + 1]))
        else:
            sets.append(_fold(flat[start:end], len(w)) if w else flat[:0])
    return sets


def _packed_blocks(width: int, shards: int):
    """Arrow batches of (id, text) to one row for each block of documents and shard that it has shingles for.

    One of a block's rows also lists the id, set and size of all its documents.
    """
    columns = ("members", "keys", "sizes", "lens", "tokens")

    def block(ids: list[int], texts: list[bytes], hashes: WordHashes) -> pa.RecordBatch:
        sets = shingle_sets(texts, width, hashes)
        sizes = np.array([len(s) for s in sets], np.int32)
        keys = np.array([xxhash.xxh3_64_intdigest(s.tobytes()) for s in sets], np.uint64)
        members = np.array(ids, np.int64).tobytes() + keys.tobytes() + sizes.tobytes()
        listed_in = xxhash.xxh3_64_intdigest(members) % shards
        keys, first = np.unique(keys, return_index=True)
        sizes, tokens = sizes[first], np.concatenate([sets[i] for i in first])
        shard = (((tokens >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)).astype(np.uint16 if shards < 65536 else np.int64)
        order = np.argsort(shard, kind="stable")
        owner = np.repeat(np.arange(len(keys)), sizes)[order]
        tokens, shard = tokens[order], shard[order]
        # Runs of one set's shingles in one shard. Only the first run of a set tells the set's size.
        new = np.ones(len(tokens), bool)
        new[1:] = (owner[1:] != owner[:-1]) | (shard[1:] != shard[:-1])
        starts = np.flatnonzero(new)
        lens, owner = np.diff(np.append(starts, len(tokens))).astype(np.int32), owner[starts]
        told, at = np.zeros(len(starts), np.int32), np.unique(owner, return_index=True)[1]
        told[at] = sizes[owner[at]]
        keys, cuts = keys[owner], np.searchsorted(shard, np.arange(shards + 1))
        runs = np.searchsorted(starts, cuts)
        rows = {"shard": [], **{c: [] for c in columns}}
        for s in np.union1d(np.flatnonzero(np.diff(cuts)), [listed_in]).astype(int).tolist():
            own = slice(runs[s], runs[s + 1])
            for name, value in zip(rows, (s, members if s == listed_in else b"", keys[own].tobytes(), told[own].tobytes(), lens[own].tobytes(), tokens[cuts[s]:cuts[s + 1]].tobytes())):
                rows[name].append(value)
        return pa.RecordBatch.from_pydict(rows, schema=pa.schema([("shard", pa.int32()), *((n, pa.binary()) for n in columns)]))

    def run(batches):
        hashes = WordHashes()
        for batch in batches:
            ids, texts, size = [], [], 0
            for i, text in zip(batch.column(0), batch.column(1)):
                text = text.as_py()
                ids.append(i.as_py())
                texts.append(text)
                size += len(text) + 200
                if size >= BLOCK_BYTES:
                    yield block(ids, texts, hashes)
                    ids, texts, size = [], [], 0
            if ids:
                yield block(ids, texts, hashes)
    return run


def _lists(values: np.ndarray, lens: np.ndarray) -> pa.Array:
    """A binary column whose rows are consecutive slices of ``values``."""
    offsets = np.concatenate([[0], np.cumsum(lens * values.itemsize)]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(lens), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def _shared_in_shard(shards: int):
    """All blocks of one shard to the shingles that several sets hold, and to the documents listed there.

    Equal sets have the same shingles in a shard, so one of them stands for all.
    """
    def run(table: pa.Table) -> pa.Table:
        listed = [(np.frombuffer(x, np.int64, len(x) // 20), np.frombuffer(x, np.int64, len(x) // 20, len(x) // 20 * 8), np.frombuffer(x, np.int32, len(x) // 20, len(x) // 20 * 16))
                  for x in table["members"].to_pylist() if x]
        members = pa.table(dict(zip(("doc", "key", "n"), map(np.concatenate, zip(*listed))))) if listed else \
            pa.table({"doc": pa.array([], pa.int64()), "key": pa.array([], pa.int64()), "n": pa.array([], pa.int32())})
        keys, sizes, counts, tokens = (np.frombuffer(b"".join(table[c].to_pylist()), t) for c, t in
                                       (("keys", np.int64), ("sizes", np.int32), ("lens", np.int32), ("tokens", np.uint64)))
        leads = np.zeros(len(keys), bool)
        leads[np.unique(keys, return_index=True)[1]] = True
        tokens = tokens[np.repeat(leads, counts)]
        owner = np.repeat(np.arange(leads.sum(), dtype=np.int32), counts[leads])
        order = np.argsort(tokens)
        ordered = tokens[order]
        starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(ordered) else np.zeros(0, int)
        runs = np.diff(np.append(starts, len(ordered)))
        shared = np.empty(len(tokens), _SHARED)
        shared["token"], shared["found"][order] = tokens, np.repeat(runs, runs)
        several = shared["found"] > 1
        # Packed by parts of the sets, so that the number of rows doesn't grow with sets and shards.
        heads = np.stack([keys[leads], sizes[leads], np.bincount(owner[several], minlength=int(leads.sum()))], axis=1)
        part = heads[:, 0] % shards
        order, kept = np.argsort(part, kind="stable"), shared[several]
        kept = kept[np.argsort(part[owner[several]], kind="stable")]
        order = order[heads[order, 1:].any(axis=1)]
        heads, part = heads[order], part[order]
        cuts = np.searchsorted(part, np.arange(shards + 1))
        ends = np.concatenate([[0], np.cumsum(heads[:, 2])])[cuts]
        packed = pa.table({"part": pa.array(range(shards), pa.int32()), "heads": pa.array([heads[i:j].tobytes() for i, j in zip(cuts, cuts[1:])], pa.binary()),
                           "shared": pa.array([kept[i:j].tobytes() for i, j in zip(ends, ends[1:])], pa.binary())})
        return pa.concat_tables([members, packed], promote_options="default").select(["doc", "key", "n", "part", "heads", "shared"])
    return run


def _able_to_link(percent: int):
    """All shards' shared shingles of a part of the sets to those sets that hold enough of them."""
    def run(table: pa.Table) -> pa.Table:
        heads = np.frombuffer(b"".join(table["heads"].to_pylist()), np.int64).reshape(-1, 3)
        shared = np.frombuffer(b"".join(table["shared"].to_pylist()), _SHARED)
        keys, slot = np.unique(heads[:, 0], return_inverse=True)
        sizes, owner = np.zeros(len(keys), np.int64), np.repeat(slot, heads[:, 2])
        np.maximum.at(sizes, slot, heads[:, 1])
        counts = np.bincount(owner, minlength=len(keys))
        able = (counts > 0) & (counts * 100 >= sizes * percent)
        keep = np.flatnonzero(able[owner])
        keep = keep[np.argsort(owner[keep], kind="stable")]
        return pa.table({"key": keys[able], "n": sizes[able].astype(np.int32), "shared": _lists(shared[keep], counts[able])})
    return run


def _needed(n, percent: int):
    """The least intersection that a set of ``n`` shingles needs with any partner."""
    return (n * percent + 99) // 100


def _prefixes(percent: int):
    """Each set's prefix of shared shingles, from rare to frequent, in one order for all sets."""
    def run(batches):
        for batch in batches:
            rows = []
            for n, shared in zip(batch.column("n").to_pylist(), batch.column("shared").to_pylist()):
                shared = np.frombuffer(shared, _SHARED)
                # Shingles that no other set holds come first in the order and match nothing.
                keep = n - _needed(n, percent) + 1 - (n - len(shared))
                rows.append(shared["token"][np.lexsort((shared["token"], shared["found"]))][:keep].view(np.int64).tolist())
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("n"), pa.array(rows, pa.list_(pa.int64()))], names=["key", "n", "prefix"])
    return run


def verified_links(keys: np.ndarray, sizes: np.ndarray, sets: list[np.ndarray], parts: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect every linked pair of these sets, one less than the members of each component.

    ``sets`` hold the shared shingles and how many sets hold each. When ``parts`` has two values, only
    pairs across them are compared.
    """
    lens = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(lens)])
    shared = np.concatenate(sets)
    distinct, first, code = np.unique(shared["token"], return_index=True, return_inverse=True)
    rank = np.empty(len(distinct), np.int64)
    rank[np.lexsort((distinct, shared["found"][first]))] = np.arange(len(distinct))
    code = rank[code]
    crossing = len(np.unique(parts)) > 1
    forest, mark, links = Forest(len(keys)), np.zeros(len(distinct), bool), []
    by_token: dict[int, list[int]] = {}
    groups: dict[tuple, int] = {}
    members: list[list[int]] = []
    for x in np.argsort(sizes, kind="stable").tolist():
        n, own = int(sizes[x]), np.sort(code[starts[x]:starts[x + 1]])
        prefix = own[:n - _needed(n, percent) + 1 - (n - len(own))].tolist()
        near = {g for t in prefix for g in by_token.get(t, ())}
        least, here = _needed(n, percent), forest.root(x)
        rivals = [y for g in near if sizes[members[g][0]] >= least for y in members[g]
                  if (not crossing or parts[x] != parts[y]) and forest.root(y) != here]
        mark[own] = True
        # Few at a time, as the first links connect most of a group of near copies.
        at, step = 0, 16
        while at < len(rivals):
            some = [y for y in rivals[at:at + step] if forest.root(y) != forest.root(x)]
            at, step = at + step, min(step * 2, 512)
            if not some:
                continue
            common = np.add.reduceat(mark[np.concatenate([code[starts[y]:starts[y + 1]] for y in some])].astype(np.int32), np.concatenate([[0], np.cumsum(lens[some])[:-1]]))
            for y, both in zip(some, common.tolist()):
                if 100 * both >= percent * (n + int(sizes[y]) - both) and forest.root(x) != forest.root(y):
                    links.append((int(keys[x]), int(keys[y])))
                    forest.up[forest.root(y)] = forest.root(x)
        mark[own] = False
        key = (n, *prefix)
        if key not in groups:
            groups[key] = len(members)
            members.append([])
            for t in prefix:
                by_token.setdefault(t, []).append(groups[key])
        members[groups[key]].append(x)
    return links


def _links_in_task(percent: int):
    def run(table: pa.Table) -> pa.Table:
        links = verified_links(table["key"].to_numpy(), table["n"].to_numpy(), [np.frombuffer(x, _SHARED) for x in table["shared"].to_pylist()],
                               table["part"].to_numpy(), percent)
        a, b = zip(*links) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
    return run


def ngram_components(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text",
                     shards: int | None = None) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row with an id.

    Documents link when the Jaccard similarity of their distinct ``width``-word shingles is at least
    ``percent`` hundredths; ``component_id`` is the smallest id reachable by links. A null or empty text
    has no shingles and no links. Rows without an id are left out; repeated ids are one document for each row.
    ``shards`` (default: the session's shuffle partitions) spreads the shingle counts.
    """
    spark = docs.sparkSession
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_col).cast("long").alias("doc"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("body")).where("doc is not null")
    blocks = rows.mapInArrow(_packed_blocks(width, shards), "shard int, members binary, keys binary, sizes binary, lens binary, tokens binary")
    counted = stage(blocks.groupBy("shard").applyInArrow(_shared_in_shard(shards), "doc long, key long, n int, part int, heads binary, shared binary"), "shingles")
    members = counted.where("part is null").select("doc", "key", "n")
    able = stage(counted.where("part is not null").groupBy("part").applyInArrow(_able_to_link(percent), "key long, n int, shared binary"), "shingle-sets")

    prefixes = stage(able.mapInArrow(_prefixes(percent), "key long, n int, prefix array<long>")
                     .withColumns({"print": F.xxhash64("prefix"), "print2": F.hash("prefix")}), "prefixes")
    same = ["n", "print", "print2"]
    groups = prefixes.groupBy(*same).agg(F.min("key").alias("group"), F.first("prefix").alias("prefix"), F.count("*").alias("members"))
    postings = groups.select("group", F.explode("prefix").alias("token"))
    hubs = postings.groupBy("token").agg(F.min("group").alias("hub"), F.count("*").alias("groups")).where("groups > 1")
    clusters = connected_components(postings.join(hubs, "token").select("group", "hub"), "group", "hub")
    clustered = (groups.join(clusters.withColumnRenamed("node", "group"), "group", "left").where("component is not null or members > 1")
                 .select(*same, F.coalesce("component", "group").alias("cluster")))
    placed = stage(prefixes.join(clustered, same).select("key", "cluster").join(able, "key"), "clustered-sets")

    # Small clusters share tasks; a large one is cut into chunks, with a task for each pair of them.
    sizes = placed.groupBy("cluster").agg(F.sum(F.octet_length("shared") / _SHARED.itemsize).alias("shingles")) \
        .withColumn("chunks", F.ceil(F.col("shingles") / TASK_SHINGLES).cast("int"))
    bins = int((sizes.agg(F.sum("shingles")).first()[0] or 0) // (TASK_SHINGLES // 4)) + 1
    together = F.array(F.struct(F.pmod(F.xxhash64("cluster"), F.lit(bins)).alias("of"), F.lit(-1).alias("i"), F.lit(-1).alias("j")))
    apart = F.transform(F.sequence(F.lit(0), F.col("chunks") - 1),
                        lambda other: F.struct(F.col("cluster").alias("of"), F.least("part", other).alias("i"), F.greatest("part", other).alias("j")))
    work = (placed.join(sizes, "cluster").withColumn("part", F.pmod(F.xxhash64("key"), F.col("chunks")).cast("int"))
            .withColumn("task", F.explode(F.when(F.col("chunks") == 1, together).otherwise(apart))))
    links = work.select("task", "key", "n", "shared", "part").groupBy("task").applyInArrow(_links_in_task(percent), "a long, b long")
    components = connected_components(links, "a", "b").withColumnRenamed("node", "key")
    sets = (members.where("n > 0").groupBy("key").agg(F.min("doc").alias("least")).join(components, "key", "left")
            .select("key", "least", F.coalesce("component", "key").alias("component")))
    # Written first, so that the join can split a component that holds much of the corpus.
    names = stage(sets.groupBy("component").agg(F.min("least").alias("component_id")), "component-names")
    return (members.join(sets.join(names, "component").select("key", "component_id"), "key", "left")
            .select(F.col("doc").alias("doc_id"), F.col("n").cast("long").alias("n_shingles"), F.coalesce("component_id", "doc").alias("component_id")))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components of the documents table: four-word shingles, similarity 0.85."""
    return ngram_components(load_table(spark, tables_dir, "documents"), width=4, percent=85)
