"""End-to-end jobs per business domain. Each public job takes ``(spark, tables_dir)``, where
``tables_dir`` holds one Parquet folder or file per table (``<tables_dir>/<name>.parquet``)."""
