"""General DataFrame operators: renaming, splitting, lookups, stacking, top-k, latest row per key."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizframes.functions._util import as_col


def normalize_columns(df: DataFrame, mapping: dict | None = None, lower: bool = False) -> DataFrame:
    """Lower-case headers (when asked) and then rename by ``mapping``; unnamed columns pass through."""
    out = df.toDF(*[c.lower() for c in df.columns]) if lower else df
    if mapping:
        present = {k: v for k, v in mapping.items() if k in out.columns}
        out = out.withColumnsRenamed(present)
    return out


def require_columns(df: DataFrame, columns, what: str = "input") -> None:
    """Fail at plan time when required columns are missing."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required column(s) {missing}; it has {df.columns}")


def split_by(df: DataFrame, cond: Column) -> tuple[DataFrame, DataFrame]:
    """Rows where ``cond`` holds, and all other rows; an unknown (null) condition counts as false."""
    holds = F.coalesce(cond, F.lit(False))
    return df.where(holds), df.where(~holds)


def enrich(df: DataFrame, dim: DataFrame, left_on, right_on=None, null_safe: bool = False) -> DataFrame:
    """Left lookup of ``dim`` columns; repeated dimension keys repeat the row.

    Keys compare with SQL equality (null matches nothing) unless ``null_safe``. Spark chooses a
    broadcast join when the dimension is under the broadcast threshold and a sort-merge join
    otherwise; adaptive execution splits skewed left-side keys.
    """
    left_on = [left_on] if isinstance(left_on, str) else list(left_on)
    right_on = left_on if right_on is None else ([right_on] if isinstance(right_on, str) else list(right_on))
    renamed = dim
    pairs = []
    for lk, rk in zip(left_on, right_on):
        tmp = f"__dim_{rk}"
        renamed = renamed.withColumnRenamed(rk, tmp)
        pairs.append((lk, tmp))
    cond = [df[lk].eqNullSafe(renamed[rk]) if null_safe else df[lk] == renamed[rk] for lk, rk in pairs]
    joined = df.join(renamed, cond, "left")
    return joined.drop(*[rk for _, rk in pairs])


def union_all(dfs) -> DataFrame:
    """Stack frames by column name; a column missing from a frame becomes null there."""
    dfs = list(dfs)
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def top_k(df: DataFrame, by, k: int, tie_break=None, descending: bool = True) -> DataFrame:
    """The ``k`` first rows ordered by ``by`` (descending by default), ties broken by ``tie_break`` ascending.

    Planned as a single ``TakeOrderedAndProject``: each partition keeps its own top ``k`` and only
    those reach the final merge, so the cost does not grow with the number of rows sent anywhere.
    """
    order = [as_col(by).desc() if descending else as_col(by).asc()]
    if tie_break is not None:
        for c in ([tie_break] if isinstance(tie_break, (str, Column)) else tie_break):
            order.append(as_col(c).asc())
    return df.orderBy(*order).limit(k)


def latest_per_key(df: DataFrame, keys, order_by, drop=()) -> DataFrame:
    """One row per key: the row with the greatest ``order_by`` values (compared left to right).

    Written as ``max`` over a struct whose first fields are the ordering columns, which Spark runs as
    a partial (map-side) aggregate followed by a final one, so a key holding a large share of all rows
    is reduced on every mapper before the shuffle instead of being sorted in one task. Columns in
    ``drop`` are left out of the result.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    order_by = [order_by] if isinstance(order_by, str) else list(order_by)
    payload = [c for c in df.columns if c not in keys and c not in order_by]
    fields = [F.col(c).alias(f"o{i}") for i, c in enumerate(order_by)] + \
             [F.col(c).alias(f"p{i}") for i, c in enumerate(payload)]
    best = df.groupBy(*keys).agg(F.max(F.struct(*fields)).alias("__best"))
    source = {k: F.col(k) for k in keys}
    source.update({c: F.col(f"__best.o{i}") for i, c in enumerate(order_by)})
    source.update({c: F.col(f"__best.p{i}") for i, c in enumerate(payload)})
    return best.select(*[source[c].alias(c) for c in df.columns if c not in drop])


def stamp(df: DataFrame, at, name: str = "Updated time") -> DataFrame:
    """Prepend one capture time to every row."""
    value = at if isinstance(at, Column) else F.lit(at)
    return df.select(value.alias(name), "*")
