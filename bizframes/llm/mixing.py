"""A training mix: documents taken so that each source comes near its target number of words.

Sources share a budget by weight, but none may be taken more than ``most`` times over; what such a
source can't hold is shared among the others. A target of 1.3 times a source's size means all of its
documents once and 0.3 of them a second time.

The documents to take once more are those whose hash lies below their source's threshold, so nothing
is sorted and a larger budget takes the same documents and some more. To find the threshold, sizes are
summed by source and leading bits of the hash; the budget runs out inside one bucket, and only this
boundary bucket's documents are summed again by the next bits, until a single hash value is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizframes.session import stage
from bizframes.sources.tables import load_table

# Each level of the histogram looks at this many bits of the hash, so it has at most 65,536 buckets a source.
LEVEL_BITS = 16
LEVELS = 3


def word_count(text: str) -> Column:
    """Runs of characters that are no ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, share: float, most: int) -> DataFrame:
    """``sources`` (``source, source_size, weight``; one row each) with a ``target`` for each source.

    The targets add up to ``share`` of all sizes, in proportion to the positive weights, except that a
    target stops at ``most`` times its source's size and the rest goes to the others. Sources fill up in
    the order of limit by weight, so running sums over this small table give every level at which the
    rest could stand; the highest is the one that holds.
    """
    limit = F.col("source_size") * F.lit(float(most))
    filling = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum(limit).over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weights = F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everything = Window.partitionBy(F.lit(0))
    level = (F.sum("source_size").over(everything) * F.lit(float(share)) - full) / open_weights
    return (sources.withColumn("level", level).withColumn("level", F.max("level").over(everything))
            .withColumn("target", F.least(limit, F.col("weight") * F.col("level"))).drop("level"))


def _thresholds(sized: DataFrame, sources: DataFrame) -> DataFrame:
    """``sources`` with ``whole`` (times that every document is taken) and ``below`` (hashes taken once more)."""
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0)).cast("long")
    state = (sources.withColumn("whole", whole).withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
             .withColumn("below", F.lit(0).cast("long")))
    for level in range(LEVELS):
        shift = (LEVELS - 1 - level) * LEVEL_BITS
        known = stage(state, "mix-thresholds")
        edge = known.select(F.col("source").alias("edge_source"), F.col("below").alias("edge"))
        inside = sized.join(edge, F.col("source").eqNullSafe(F.col("edge_source")) & (F.shiftright("place", shift + LEVEL_BITS) == F.col("edge")))
        buckets = inside.groupBy("source", F.shiftright("place", shift).alias("bucket")).agg(F.sum("size").alias("words"))
        before = F.coalesce(F.sum("words").over(Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        at = (buckets.withColumn("before", before).join(known.select(F.col("source").alias("edge_source"), "rest"), F.col("source").eqNullSafe(F.col("edge_source")))
              .where("before < rest").groupBy("source").agg(F.max(F.struct("bucket", "before", "words")).alias("last")))
        at = at.select(F.col("source").alias("at_source"), "last")
        state = (known.join(at, F.col("source").eqNullSafe(F.col("at_source")), "left")
                 .select(*[c for c in known.columns if c not in ("rest", "below", "words")],
                         (F.col("rest") - F.coalesce("last.before", F.lit(0))).alias("rest"),
                         F.coalesce("last.bucket", F.shiftleft("below", LEVEL_BITS)).alias("below"), F.coalesce("last.words", F.lit(0)).alias("words")))
    # The documents at the very edge are taken if that brings the source nearer to its target.
    return state.withColumn("below", F.col("below") + (F.col("rest") * 2 > F.col("words")).cast("long")).drop("rest", "words")


def mix_documents(docs: DataFrame, weights: DataFrame, share: float = 1.0, most: int = 2, id_col: str = "doc_id", text_col: str = "text",
                  source_col: str = "source") -> DataFrame:
    """``doc_id, size, source_size, target, copies`` for every row: how often the mix takes the document.

    ``weights`` has ``source`` and ``weight``, one row for each source to mix, null included; documents of
    other sources aren't in the result. Sizes are words. A source misses its target by half of one document
    at most. Rows equal in id and text have one hash and are taken together. Where rows are stored or
    computed doesn't change the choice.
    """
    place = F.shiftrightunsigned(F.xxhash64(id_col, text_col), 64 - LEVELS * LEVEL_BITS)
    sized = stage(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), word_count(text_col).alias("size"), place.alias("place")), "document-sizes")
    totals = sized.groupBy(F.col("source").alias("own")).agg(F.sum("size").alias("source_size"))
    sources = weights.select("source", "weight").join(totals, F.col("source").eqNullSafe(F.col("own"))).drop("own")
    chosen = stage(_thresholds(sized, source_targets(sources, share, most)).withColumnRenamed("source", "own"), "mix-thresholds")
    copies = F.col("whole") + (F.col("place") < F.col("below")).cast("long")
    return sized.join(chosen, F.col("source").eqNullSafe(F.col("own"))).select("doc_id", "size", "source_size", "target", copies.alias("copies"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document a mix of 1.5 times the corpus takes, sources weighing 3, 1, 2 in turn by name."""
    docs = load_table(spark, tables_dir, "documents")
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) % 3
    weights = docs.select("source").distinct().select("source", F.element_at(F.array(F.lit(2.0), F.lit(3.0), F.lit(1.0)), turn + 1).alias("weight"))
    return mix_documents(docs, weights, share=1.5).select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
