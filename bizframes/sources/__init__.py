"""Readers and writers: Parquet tables, CSV sheet exports, spreadsheet workbooks, JDBC, keyed stores."""
