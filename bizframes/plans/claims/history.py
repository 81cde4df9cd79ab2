"""Every state of every claim, from the export that brought it to the export that replaced it.

The claim store keeps a claim's latest state only; the history can tell what it was after any export. A row
holds one unbroken run of exports that left the claim as it was. For any export ``f``, the rows with
``from_file <= f`` and ``to_file`` null or greater than ``f`` are the claim store as ``f`` left it.

The history is a keyed store like the claim store: adding exports reads the current states in the order
months they touch and writes only the states that they end or begin.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizframes.operators.quality import DataQualityError
from bizframes.plans.claims import cleaning as cl
from bizframes.session import fresh_dir, remove_own_dir
from bizframes.sources.keyed_store import finish_swap, partition_dirs, read_partitions, read_store, store_exists, write_upsert

HISTORY_COLUMNS = [*cl.STORE_COLUMNS, "version", "from_file", "to_file"]
HISTORY_SCHEMA = ("order_id string, claim_date date, case_amount double, cashflow_type string, claim_amount double, reason string, "
                  "sub_claim_type_id long, sales_channel_id long, purchased_date date, id string, version int, from_file string, to_file string")


def _new_exports(spark: SparkSession, sheet: DataFrame, path: str) -> DataFrame:
    """Rows of exports not added before; one that is older than those fails, as it would change the past."""
    if not store_exists(spark, f"{path}/exports"):
        return sheet
    added = spark.read.parquet(f"{path}/exports")
    new = sheet.join(added.distinct(), "export_file", "left_anti")
    oldest, newest = new.agg(F.min("export_file")).first()[0], added.agg(F.max("export_file")).first()[0]
    if oldest is not None and newest is not None and oldest < newest:
        raise DataQualityError(f"export {oldest} comes after {newest} was added; exports must be added in the order of their names")
    return new


def next_states(current: DataFrame, found: DataFrame) -> DataFrame:
    """History rows that ``found`` ends or begins.

    ``current`` holds the open history row of each claim, ``found`` each claim's state after each new export
    that mentions it. Amounts compare as numbers and null equals null.
    """
    history = current.select(*HISTORY_COLUMNS)
    new = found.select(*cl.STORE_COLUMNS, F.lit(None).cast("int").alias("version"), F.col("export_file").alias("from_file"),
                       F.lit(None).cast("string").alias("to_file"))
    of_claim = Window.partitionBy("id")
    in_order = of_claim.orderBy("from_file")
    # States that an interrupted run has stored already are not later than the open row.
    known = F.max(F.when(F.col("version").isNotNull(), F.col("from_file"))).over(of_claim)
    later = (history.unionByName(new).withColumn("known", known)
             .where(F.col("version").isNotNull() | F.col("known").isNull() | (F.col("from_file") > F.col("known"))))
    before = later.withColumn("before", F.lag(F.struct(*cl.STORE_COLUMNS)).over(in_order))
    differs = reduce(or_, [~F.col(c).eqNullSafe(F.col("before")[c]) for c in cl.STORE_COLUMNS])
    runs = (before.where(F.col("before").isNull() | differs)
            .withColumn("stored", F.col("version").isNotNull())
            .withColumn("to_file", F.lead("from_file").over(in_order))
            .withColumn("version", (F.coalesce(F.max("version").over(of_claim), F.lit(1)) + F.row_number().over(in_order) - 1).cast("int")))
    return runs.where(~F.col("stored") | F.col("to_file").isNotNull()).select(*HISTORY_COLUMNS)


def add_exports(spark: SparkSession, sheet: DataFrame, orders: DataFrame, path: str) -> None:
    """Add the states that the exports in ``sheet`` bring to the history at ``path``.

    Exports added before are left out, so adding one again changes nothing. Exports must come in the order of
    their names, one by one or many together.
    """
    new = _new_exports(spark, sheet, path)
    staged, changes, states = fresh_dir(spark, "claim-states"), fresh_dir(spark, "claim-history-changes"), f"{path}/states"
    found = cl.clean_claims(new.withColumn("export", F.col("export_file")), orders, keep_lineage=True, group_by=["export"])
    found.withColumn(cl.STORE_PARTITION, cl.order_month()).write.partitionBy(cl.STORE_PARTITION).parquet(staged)
    months = partition_dirs(spark, staged, cl.STORE_PARTITION)
    if months:
        finish_swap(spark, states)
        stored = sorted(set(months) & set(partition_dirs(spark, states, cl.STORE_PARTITION))) if store_exists(spark, states) else []
        found = spark.read.parquet(staged)
        empty = found.limit(0).select(*cl.STORE_COLUMNS, F.lit(0).alias("version"), F.lit("").alias("from_file"), F.lit("").alias("to_file"))
        current = read_partitions(spark, states, stored, read_store(spark, states).schema).where("to_file is null") if stored else empty
        next_states(current.join(found.select("id"), "id", "left_semi"), found).write.parquet(changes)
        changed = spark.read.parquet(changes)
        if not changed.isEmpty():
            write_upsert(spark, changed, states, keys=["id", "version"], partition_col=cl.STORE_PARTITION, partition_value=cl.order_month())
        remove_own_dir(spark, changes)
    remove_own_dir(spark, staged)
    # Noted last: if the job dies before this, adding the same exports again finds their states stored.
    new.select("export_file").distinct().coalesce(1).write.mode("append").parquet(f"{path}/exports")


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The whole history; without rows as long as no export brought a claim of a known order."""
    if not store_exists(spark, f"{path}/states"):
        return spark.createDataFrame([], HISTORY_SCHEMA)
    return read_store(spark, f"{path}/states").select(*HISTORY_COLUMNS)
