"""bizframes: business-data jobs written as Spark DataFrame, SQL, Structured Streaming and MLlib plans.

Subpackages:

- ``functions``: Column expressions (date parsing, number coercion, keys, banding, dampening).
- ``operators``: DataFrame operators (validation, keyed latest-row selection, month densifying,
  trailing-median and hierarchical gap filling, attrition aggregates, models).
- ``sources``: readers and writers (Parquet tables, CSV sheet exports, spreadsheet workbooks,
  JDBC, keyed Parquet stores with partition-scoped upserts).
- ``streaming``: Structured Streaming jobs (claims loading, daily sales rollup, report tracking).
- ``plans``: end-to-end jobs per business domain; each job takes ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
