"""Join helpers."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join where NULL keys match each other; keeps one copy of each key column."""
    if not keys:
        raise ValueError("at least one key is required")
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        part = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = part if cond is None else cond & part
    joined = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti"):
        return joined
    if how in ("inner", "left", "left_outer"):
        return joined.drop(*[f"_r_{k}" for k in keys])
    merged = [F.coalesce(left[k], renamed[f"_r_{k}"]).alias(k) for k in keys]
    rest = [c for c in joined.columns if c not in keys and not c.startswith("_r_")]
    return joined.select(*merged, *[joined[c] if c in right.columns else left[c] for c in rest])


def join_spreading_nulls(left: DataFrame, right: DataFrame, key: str, spread_by: str) -> DataFrame:
    """Left join on a key that many rows lack: these rows match nothing and are spread by another column instead of meeting in one task."""
    spread = F.when(F.col(key).isNull(), F.xxhash64(spread_by)).otherwise(F.xxhash64(key))
    return left.withColumn("_spread", spread).join(right.withColumn("_spread", F.xxhash64(key)), [key, "_spread"], "left").drop("_spread")


#: Rows of keys and numbers that every executor can hold (some 10 MB).
FEW_ROWS = 100_000


def broadcast_for(stored: DataFrame, limit: int = FEW_ROWS) -> Callable[[DataFrame], DataFrame]:
    """How to join tables that have about as many rows as `stored`: broadcast up to `limit` rows, else shuffled as they are.

    For narrow rows. They are counted, so pass stored ones.
    """
    return F.broadcast if stored.limit(limit + 1).count() <= limit else lambda rows: rows
