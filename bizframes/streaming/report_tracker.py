"""Track report workbooks as they land: log each feed's newest ranking sheet with its capture time.

Report files are downloaded into one folder per feed. The stream lists new workbooks with the
``binaryFile`` source (paths only; no content is read while listing). Each micro-batch:

1. parses the new file names into report date and copy number and keeps valid names;
2. goes through each feed's new files in landing order and keeps those that are newer (date, then copy
   number, then name) than every file landed before them, so an old file landing late is not logged,
   and the log does not depend on how files were split into batches;
3. reads the ``Shop Ranking`` sheet of just those workbooks as text grids,
   prepends one capture time, and writes them as the batch's own partition of the log; workbooks
   without the sheet go to the rejects log with the reason. The names of all of them, unreadable ones
   too, go to a small index that step 2 reads: a workbook that can't be read still is the newest of its
   feed, so an older one landing after it isn't logged, in the same batch or a later one.

A replayed batch overwrites its own partition, so the log holds each batch once; the checkpoint
records which files each batch took, so a restart neither skips nor repeats a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from bizframes.functions import report_version
from bizframes.operators.frames import stamp
from bizframes.plans.tracker.reports import REPORT_PREFIX
from bizframes.session import stage
from bizframes.sources.keyed_store import append_snapshot, partition_dirs
from bizframes.sources.workbooks import sheet_grids

RANKING_SHEET = "Shop Ranking"
CAPTURE_COLUMN = "Updated time"
# The fixed schema of the binaryFile source.
BINARY_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), False), T.StructField("modificationTime", T.TimestampType(), False),
    T.StructField("length", T.LongType(), False), T.StructField("content", T.BinaryType(), True)])


def _path_part(index: int):
    """A part of the file path (``-1`` the file name, ``-2`` its folder)."""
    return F.element_at(F.split(F.col("path"), "/"), index)


def report_file_stream(spark: SparkSession, landing: str, glob: str = "*.xlsx",
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """New workbook files in the feed folders under ``landing``: ``path``, ``modificationTime``."""
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(f"{landing.rstrip('/')}/*").select("path", "modificationTime")


def new_record_files(files: DataFrame, logged: DataFrame | None, prefix: str = REPORT_PREFIX) -> DataFrame:
    """The valid files among ``files`` that beat every file landed before them in their feed, ``logged`` ones included.

    ``files`` has ``path`` and ``modificationTime``, which gives the landing order.
    """
    version = F.struct("v.report_date", "v.copy_no", "file_name")
    parsed = (files.select("path", "modificationTime", _path_part(-2).alias("feed"), _path_part(-1).alias("file_name"))
              .withColumn("v", report_version("file_name", prefix)).where("v.valid").withColumn("version", version))
    earlier = Window.partitionBy("feed").orderBy("modificationTime", "path").rowsBetween(Window.unboundedPreceding, -1)
    ranked = parsed.withColumn("best", F.max("version").over(earlier)).where("best is null or version > best")
    if logged is None:
        return ranked.select("feed", "path")
    seen = (logged.select("feed", "file_name").distinct().withColumn("v", report_version("file_name", prefix))
            .groupBy("feed").agg(F.max(version).alias("seen")))
    return ranked.join(seen, "feed", "left").where("seen is null or version > seen").select("feed", "path")


def start_report_tracker(spark: SparkSession, landing: str, log_path: str, rejects_path: str,
                         checkpoint: str, sheet: str = RANKING_SHEET, max_files_per_trigger: int | None = None,
                         available_now: bool = True, processing_time: str | None = None,
                         index_path: str | None = None) -> StreamingQuery:
    """Start the tracker; returns the running query (``available_now`` drains and stops,
    ``processing_time`` polls on a schedule instead).

    ``index_path`` (default: beside the log, suffixed ``-files``) keeps one row per file chosen for
    the log and batch, so deciding what is new reads that small index rather than the log's rows.
    """
    index = index_path or f"{log_path.rstrip('/')}-files"

    def log_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        logged = None
        if partition_dirs(session, index, "batch_id"):
            logged = session.read.parquet(index).where(F.col("batch_id") != F.lit(batch_id))
        # The paths of a batch's chosen files come back to the driver, to read only those workbooks.
        chosen = [r.path for r in new_record_files(batch, logged).collect()]
        if not chosen:
            return
        # Parsed once, then written to the log, the rejects and the index.
        grids = stage(sheet_grids(session.read.format("binaryFile").load(chosen), sheet).select(
            F.col("folder").alias("feed"), "file_name", "row_no", "cells", "error"), "report-tracker-grids")
        at = F.lit(session.range(1).select(F.current_timestamp()).first()[0])
        ok = grids.where(F.col("error").isNull()).drop("error")
        bad = grids.where(F.col("error").isNotNull()).select("feed", "file_name", F.col("error").alias("reason"))
        append_snapshot(stamp(ok, at, CAPTURE_COLUMN), log_path, batch_id)
        append_snapshot(bad, rejects_path, batch_id)
        append_snapshot(grids.select("feed", "file_name").distinct(), index, batch_id)

    writer = (report_file_stream(spark, landing, max_files_per_trigger=max_files_per_trigger).writeStream
              .foreachBatch(log_batch).option("checkpointLocation", checkpoint))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_report_log(spark: SparkSession, log_path: str) -> DataFrame:
    return spark.read.parquet(log_path)
