"""Exact, linearly interpolated quantiles and box statistics per group.

A quantile p of n sorted values sits at 0-based position (n - 1) * p; the
result interpolates between the values at the floor and the ceiling of
that position. The values are selected by counting, neither sorted nor stored:

1. An approximate percentile on either side of each wanted one cuts a group's values into ranges.
2. One pass counts the rows of each range, which tells the range that holds a position.
3. One pass counts the distinct values of those narrow ranges only.

The counts are exact, so a poor cut costs time but never changes a result, and
no task holds a whole group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pregao.operators.joins import broadcast_for
from pregao.operators.ranking import GROUP, group_key
from pregao.session import checkpointed

#: Accuracy of the approximate percentiles that cut the ranges; a range between two of them holds about 4 / ACCURACY of a group.
ACCURACY = 10_000


def _values(df: DataFrame, group_cols: Sequence[str], value: str) -> DataFrame:
    vals = df.select(group_key(group_cols).alias(GROUP), F.col(value).cast("double").alias("_v"))
    return vals.where(F.col("_v").isNotNull())


def _ungroup(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    cols = [F.col(f"{GROUP}.{c}").alias(c) for c in group_cols]
    return df.select(*cols, *[c for c in df.columns if c != GROUP])


def _quantiles_keyed(vals: DataFrame, probs: Mapping[str, float]) -> DataFrame:
    """Quantiles of the values `_v` of each group."""
    margin = 2 / ACCURACY
    sides = sorted({min(max(p + side, 0.0), 1.0) for p in probs.values() for side in (-margin, margin)})
    # Stored, since approximate percentiles may differ from one computation to the next.
    cuts = checkpointed(vals.groupBy(GROUP).agg(F.percentile_approx("_v", sides, ACCURACY).alias("_cuts")))
    per_group = broadcast_for(cuts)
    passed = F.size(F.filter("_cuts", lambda cut: cut <= F.col("_v")))
    ranged = vals.join(per_group(cuts), GROUP).select(GROUP, "_v", passed.alias("_range"))

    group = Window.partitionBy(GROUP)
    earlier = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranged.groupBy(GROUP, "_range").agg(F.count(F.lit(1)).alias("_rows"))
    sizes = sizes.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0))).withColumn("_n", F.sum("_rows").over(group))

    def position(p: float) -> Column:
        return (F.col("_n") - 1) * float(p)

    def within(at: Column, start: str, rows: str) -> Column:
        return (F.col(start) <= at) & (at < F.col(start) + F.col(rows))

    ends = [end(position(p)) for p in probs.values() for end in (F.floor, F.ceil)]
    holding = sizes.where(F.exists(F.array(*ends), lambda at: within(at, "_before", "_rows"))).drop("_rows")

    counted = ranged.join(per_group(holding), [GROUP, "_range"]).groupBy(GROUP, "_n", "_range", "_before", "_v").agg(
        F.count(F.lit(1)).alias("_w")
    )
    smaller = Window.partitionBy(GROUP, "_range").orderBy("_v").rowsBetween(Window.unboundedPreceding, -1)
    placed = counted.withColumn("_start", F.col("_before") + F.coalesce(F.sum("_w").over(smaller), F.lit(0)))

    def value_at(at: Column) -> Column:
        return F.max(F.when(within(at, "_start", "_w"), F.col("_v")))

    found = placed.groupBy(GROUP, "_n").agg(
        *[value_at(end(position(p))).alias(f"_{side}_{q}") for q, p in probs.items() for side, end in (("lo", F.floor), ("hi", F.ceil))]
    )
    return found.select(
        GROUP,
        F.col("_n").cast("bigint").alias("n"),
        *[
            (F.col(f"_lo_{q}") + (F.col(f"_hi_{q}") - F.col(f"_lo_{q}")) * (position(p) - F.floor(position(p)))).alias(q)
            for q, p in probs.items()
        ],
    )


def exact_quantiles(df: DataFrame, group_cols: Sequence[str], value: str, probs: Mapping[str, float]) -> DataFrame:
    """One row per group with a non-null value: group columns, `n` and one column per quantile."""
    return _ungroup(_quantiles_keyed(_values(df, group_cols, value), probs), group_cols)


def exact_median(df: DataFrame, group_cols: Sequence[str], value: str, name: str = "mediana") -> DataFrame:
    return exact_quantiles(df, group_cols, value, {name: 0.5})


def box_stats(df: DataFrame, group_cols: Sequence[str], value: str) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outlier counts per group.

    Whiskers are the most extreme values inside the fences; outliers are
    counted outside them. The quartile table has one row per group and is
    joined back to the values; one partial aggregation finishes.
    """
    vals = _values(df, group_cols, value)
    q = checkpointed(_quantiles_keyed(vals, {"q1": 0.25, "mediana": 0.5, "q3": 0.75}))
    fences = q.select(
        GROUP,
        (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("_lo_f"),
        (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("_hi_f"),
    )
    tails = vals.join(broadcast_for(q)(fences), GROUP).groupBy(GROUP).agg(
        F.min(F.when(F.col("_v") >= F.col("_lo_f"), F.col("_v"))).alias("whisker_baixo"),
        F.max(F.when(F.col("_v") <= F.col("_hi_f"), F.col("_v"))).alias("whisker_alto"),
        F.count_if(F.col("_v") < F.col("_lo_f")).alias("outliers_baixo"),
        F.count_if(F.col("_v") > F.col("_hi_f")).alias("outliers_alto"),
    )
    out = q.join(tails, GROUP).select(
        GROUP, "n", "q1", "mediana", "q3", "whisker_baixo", "whisker_alto", "outliers_baixo", "outliers_alto"
    )
    return _ungroup(out, group_cols)
