"""Load claim exports continuously as CSV files land, upserting each micro-batch into the claim store.

The stream is a file source over the landing folder with all cells as text. Each micro-batch finds its
columns by each file's own header, is cleaned and enriched exactly like the batch load, and is upserted
into the claim store. Stored rows keep their export lineage and the upsert keeps the latest
``(export_file, export_row)`` per id, so the final store does not depend on how files were split into
batches or in which order they arrived, and a replayed batch changes nothing. The checkpoint records
which files each batch took, so after a restart no file is applied twice or skipped.

Every batch looks its claims up in all orders and rewrites whole order months of the store, however few
files it has. A backlog is therefore drained in a bounded number of batches, which grow with it: the
work then grows with the backlog, not with its square.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from bizframes.plans.claims import cleaning as cl
from bizframes.sources.keyed_store import count_files
from bizframes.sources.sheet_exports import named_records, with_csv_options, with_file_name


def claim_export_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None,
                        glob: str = "*.csv") -> DataFrame:
    """Streaming records of the export files landing under ``landing``, with their file names."""
    reader = with_csv_options(spark.readStream, glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return with_file_name(reader.csv(landing))


def start_claims_stream(spark: SparkSession, landing: str, orders: DataFrame, store_path: str,
                        checkpoint: str, max_files_per_trigger: int | None = None,
                        available_now: bool = True, processing_time: str | None = None,
                        backlog_batches: int | None = None) -> StreamingQuery:
    """Start the claim stream; returns the running query (``available_now`` drains and stops).

    With ``backlog_batches``, batches take more than ``max_files_per_trigger`` files where the landed files
    would otherwise need more batches than that.
    """
    if max_files_per_trigger and backlog_batches:
        max_files_per_trigger = max(max_files_per_trigger, -(-count_files(spark, landing, "*.csv") // backlog_batches))

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        sheet = named_records(batch, cl.SHEET_COLUMNS, cl.SHEET_HEADERS)
        cl.upsert_claims(batch.sparkSession, cl.clean_claims(sheet, orders, keep_lineage=True), store_path)

    writer = (claim_export_stream(spark, landing, max_files_per_trigger).writeStream
              .foreachBatch(load_batch).option("checkpointLocation", checkpoint))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
