"""Keep allocated daily profit current as sales lines stream in.

A line can land weeks after its report day. It changes that day's sums, and through the month's sold
quantity it can change the unit profit, and so the profit, of every day of its month. Each micro-batch
therefore restates whole months: the stream keeps running sums for each product, country and day and
emits the days its lines touched; the other days of the same product, country and month are taken from
the daily profit table; profit is allocated to all of them and the rows overwrite their ids in the table.

The sums come from the stream's own state and overwrite what is stored, so a batch that runs again after
a failure writes the same rows, and the table doesn't depend on how lines were split into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bizframes.functions import month_of
from bizframes.plans.profit import allocation as al
from bizframes.session import fresh_dir, remove_own_dir, stage
from bizframes.sources.keyed_store import finish_swap, partition_dirs, read_partitions, store_exists, swap_in
from bizframes.streaming.sales_rollup import ROCKSDB_PROVIDER, running_daily_sums, use_state_store

# The folder of the rows whose month is null.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _stored_rows(spark: SparkSession, store_path: str, days: DataFrame) -> DataFrame | None:
    """Stored rows of the calendar months that ``days`` has rows in, read from those partitions only."""
    if not store_exists(spark, store_path):
        return None
    finish_swap(spark, store_path)
    # One short text for each calendar month that the batch has lines for.
    months = {f"{al.STORE_PARTITION}={r[0] or NULL_PARTITION}" for r in days.select(month_of("date")).distinct().collect()}
    stored = [name for name in partition_dirs(spark, store_path, al.STORE_PARTITION) if name in months]
    if not stored:
        return None
    return read_partitions(spark, store_path, stored, al.read_daily_profit(spark, store_path).schema)


def restate_months(spark: SparkSession, days: DataFrame, monthly: DataFrame, store_path: str) -> None:
    """Overwrite the given days' sums in the daily profit table and allocate their whole months anew.

    ``days`` has one row for each product, country and date; ``monthly`` one unit profit for each month.
    Given and stored days are gathered by product, country and month once; there the given days replace
    the stored ones, and months without a given day keep their stored profit.
    """
    stored = _stored_rows(spark, store_path, days)
    if stored is None:
        al.upsert_daily_profit(spark, al.allocate(monthly, days), store_path)
        return
    given = days.select(*al.DAILY_COLUMNS, F.lit(None).cast("double").alias("profit"), F.lit(True).alias("given"))
    both = (given.unionByName(stored.select(*al.DAILY_COLUMNS, "profit", F.lit(False).alias("given")))
            .withColumn("month", month_of("date")).repartition(*al.MONTH_KEY))
    version = F.row_number().over(Window.partitionBy(*al.MONTH_KEY, "date").orderBy(F.desc("given")))
    current = both.withColumn("version", version).where(F.col("version") == 1)
    restated = current.withColumn("restated", F.max("given").over(Window.partitionBy(*al.MONTH_KEY)))
    rows = al.profit_rows(al.with_unit_profit(monthly, restated), F.when(F.col("restated"), al.day_profit()).otherwise(F.col("profit")))
    swap_in(spark, rows.withColumn(al.STORE_PARTITION, month_of("date")), store_path, al.STORE_PARTITION)


def start_profit_allocation(lines: DataFrame, unit_profit: DataFrame, store_path: str, checkpoint: str, available_now: bool = True,
                            processing_time: str | None = None, state_store: str | None = ROCKSDB_PROVIDER) -> StreamingQuery:
    """Start the allocation over a stream of sales lines; returns the running query.

    Fails before it starts, listing them, when stored unit profit holds two different rows for a product,
    country and month. The triggers and ``state_store`` are those of the sales rollup.
    """
    spark = lines.sparkSession
    monthly = stage(al.monthly_versions(unit_profit), "stored-unit-profit")
    al.require_one_version(monthly)
    use_state_store(spark, state_store)

    def restate_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        # Written once, since several steps read it and the batch itself would run again for each.
        path = fresh_dir(session, "touched-days")
        batch.select(*al.DAILY_COLUMNS).write.parquet(path)
        restate_months(session, session.read.parquet(path), monthly, store_path)
        remove_own_dir(session, path)

    writer = (running_daily_sums(lines).writeStream.outputMode("update")
              .foreachBatch(restate_batch).option("checkpointLocation", checkpoint))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
