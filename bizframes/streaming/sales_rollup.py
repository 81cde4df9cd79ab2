"""Keep per-product, per-country daily sales sums current as sales lines stream in.

Sales lines land as Parquet files in load order; a line may load weeks after its report day and
must still count. The stream is a running aggregation keyed by (product, country, report day) in
update mode: each micro-batch emits only the keys its lines touched, with their full sums so far,
and those rows overwrite their keys in a keyed store partitioned by month. Past days are updated
as late lines arrive.

No watermark is set, because a watermark on the report day would drop lines that load later than
its delay (and a single line dated in the future would move it for all); the aggregation state
therefore holds one small row per key, the same size as the result. The RocksDB state store keeps
that state on executor disks, not in their heaps, with its changes written to the checkpoint.

Exactly once: the checkpoint records the files of each batch and the state version after it, so a
restart after a stop or a failure re-runs an unfinished batch from the same state; the store write
overwrites keys with the sums of that state, so a replayed batch writes the same rows again. Sums
are associative, so the result does not depend on how lines were split into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from bizframes.functions import month_of
from bizframes.sources.keyed_store import read_store, write_upsert

MEASURES = ["quantity", "revenue", "quantity_fc", "revenue_fc", "profit_fc"]
KEY = ["product_id", "country_id", "date"]
COLUMNS = ["product_id", "quantity", "revenue", "quantity_fc", "revenue_fc", "profit_fc",
           "country_id", "date"]
STORE_PARTITION = "month"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def sales_line_stream(spark: SparkSession, landing: str, schema: T.StructType,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming sales lines from the Parquet files landing under ``landing`` (a path or glob),
    oldest file first, with a declared schema."""
    reader = spark.readStream.schema(schema).option("latestFirst", False)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def running_daily_sums(lines: DataFrame) -> DataFrame:
    """Measures summed per product, country and report day (nulls skipped; all-null gives null)."""
    return (lines.groupBy("product_id", "country_id", F.col("report_date").alias("date"))
            .agg(*[F.sum(m).alias(m) for m in MEASURES]))


def upsert_daily_sums(spark: SparkSession, rows: DataFrame, store_path: str) -> None:
    """Overwrite the given keys' rows in the rollup store (one row per key in ``rows``)."""
    write_upsert(spark, rows.select(*COLUMNS), store_path, KEY, STORE_PARTITION, month_of("date"))


def read_sales_rollup(spark: SparkSession, store_path: str) -> DataFrame:
    return read_store(spark, store_path).select(*COLUMNS)


def use_state_store(spark: SparkSession, provider: str | None) -> None:
    """Set the state store of queries that start from now on; ``None`` keeps the session's setting."""
    if provider:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", provider)
        # Counting the keys costs one more lookup for each row that is written.
        spark.conf.set("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", "false")


def start_daily_sales_rollup(lines: DataFrame, store_path: str, checkpoint: str,
                             available_now: bool = True, processing_time: str | None = None,
                             state_store: str | None = ROCKSDB_PROVIDER) -> StreamingQuery:
    """Start the rollup over a stream of sales lines; returns the running query.

    ``available_now`` processes what has landed and stops; ``processing_time`` runs on a schedule
    instead. The state store provider is fixed when a checkpoint is first created, so it is set
    here only for a new query (pass ``None`` to keep the session's setting).
    """
    spark = lines.sparkSession
    use_state_store(spark, state_store)

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        upsert_daily_sums(batch.sparkSession, batch, store_path)

    writer = (running_daily_sums(lines).writeStream.outputMode("update")
              .foreachBatch(load_batch).option("checkpointLocation", checkpoint))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
