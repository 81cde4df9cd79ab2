"""Profit-plan, daily sales and allocation jobs; ``*.sql`` beside them state each job's result in DuckDB SQL."""

from pathlib import Path

from bizframes.plans._sql import sql_files


def reference_sql() -> dict[str, str]:
    return sql_files(Path(__file__).parent)
