"""Keyed merge of a target table with updates, as one aggregate (no join)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizframes.operators.frames import latest_per_key

_SOURCE = "__merge_source"


def merge_by_key(target: DataFrame, updates: DataFrame, keys, order_by=None) -> DataFrame:
    """Upsert semantics: every key of ``updates`` takes its update row, other target rows stay.

    An update replaces the whole row, nulls included (values are never merged column by column).
    Several updates for one key are resolved by ``order_by`` (the greatest wins). When ``order_by``
    columns are stored in the target too, a stored row that is newer than an update is kept, which
    makes replaying old updates harmless; on equal order the update wins, so applying the same
    updates twice changes nothing.

    Both inputs are stacked and reduced with one partial + final aggregate per key, so a hot key
    is pre-reduced on the mappers and no sort-merge join has to hold it.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    order_by = [] if order_by is None else ([order_by] if isinstance(order_by, str) else list(order_by))
    cols = target.columns
    stacked = target.select(*cols, F.lit(0).alias(_SOURCE)).union(
        updates.select(*cols, F.lit(1).alias(_SOURCE)))
    return latest_per_key(stacked, keys, order_by + [_SOURCE], drop=[_SOURCE])
