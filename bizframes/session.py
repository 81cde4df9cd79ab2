"""Session helpers: a tuned local/cluster session and the shared work folder for staged writes."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job here relies on: adaptive execution (coalescing, skew-join splitting),
# UTC dates, and no web UI.
SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "bizframes", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the defaults above.

    On a cluster leave ``master`` unset so the launcher decides; ``shuffle_partitions`` should be
    sized so one shuffle partition holds roughly 128-256 MB of the largest shuffled input.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """The shared folder for staged tables, stores and streaming checkpoints.

    It is the cluster's ``spark.checkpoint.dir``. Only when that is unset and the session runs in
    local mode is a private folder created and registered as the checkpoint folder; on a cluster an
    unset setting is an error, because a machine-local folder is not visible to other executors.
    """
    conf_value = spark.conf.get("spark.checkpoint.dir", None) or \
        spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf_value:
        return conf_value.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder (HDFS, S3, ...)")
    root = tempfile.mkdtemp(prefix="bizframes-work-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder name under the work root, for one run's staged data."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def remove_own_dir(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller got from ``fresh_dir`` in this run and no longer reads."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under the work folder and read it back.

    Used where a plan would otherwise repeat a costly subplan (self-joins of an intermediate result)
    or where lineage must be cut; unlike ``localCheckpoint`` the data lives in the shared folder, so
    it survives the loss of an executor.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)
