"""Access to the reference SQL kept beside each domain's jobs.

Each ``<name>.sql`` file states in DuckDB SQL what the job of the same name returns, over the input
tables registered as views under their table names. The test suite runs both and compares them.
"""

from __future__ import annotations

from pathlib import Path


def sql_files(package_dir: str | Path) -> dict[str, str]:
    """All ``*.sql`` texts of a domain folder, by job name."""
    folder = Path(package_dir)
    return {p.stem: p.read_text() for p in sorted(folder.glob("*.sql"))}
