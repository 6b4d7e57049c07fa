"""Exact positions of rows within groups without gathering a group in one task.

A window partitioned by the group would send every row of a group to one
task; with one group holding a third of the data that task would not
finish. Instead the rows are range-partitioned on (group, order), so a
large group spreads over many partitions, each task numbers its sorted
rows, and a small table of per-partition counts turns local numbers into
positions within the group. This is the DataFrame form of zipWithIndex.

The numbered rows are read twice (for the counts and for the final
numbers), and range boundaries come from sampling, so two computations
could disagree. The numbered rows are therefore checkpointed to the
session's shared checkpoint folder: one computation, read by both
branches, and safe if executors are lost afterwards. Positions are exact
when (group, order) is unique; with ties the tied rows share one order
value, so a consumer that reads values by position is unaffected.

Groups are keyed by one struct column: struct equality treats NULL fields
as equal, so a NULL group value is a group of its own and joins stay
plain equi-joins that Spark can broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pregao.session import shared_dir

GROUP = "_g"


def group_key(cols: Sequence[str]) -> Column:
    """The struct key of a group; a constant for the whole frame when cols is empty."""
    if not cols:
        return F.struct(F.lit(0).alias("_all"))
    return F.struct(*[F.col(c) for c in cols])


PARTITIONS_CONF = "pregao.positions.partitions"


def _partitions(df: DataFrame, partitions: int | None) -> int:
    """Range partitions for numbering: the argument, else the session setting
    pregao.positions.partitions, else spark.sql.shuffle.partitions. Large
    inputs should set it so one partition holds about a gigabyte."""
    if partitions:
        return partitions
    conf = df.sparkSession.conf
    return int(conf.get(PARTITIONS_CONF, None) or conf.get("spark.sql.shuffle.partitions", "200"))


def positions_within(df: DataFrame, order_cols: Sequence[str], partitions: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Add `_pos`, the 0-based position of each row within its `_g` group by `order_cols`.

    `df` must carry the group key column `_g`. Returns (rows with `_pos`,
    one row per group with its size `_n`).
    """
    ordered = [GROUP, *order_cols]
    sorted_rows = (
        df.repartitionByRange(_partitions(df, partitions), *ordered)
        .sortWithinPartitions(*ordered)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id())
    )
    shared_dir(df.sparkSession)
    # Persist first: an eager checkpoint otherwise computes its input twice.
    cached = sorted_rows.persist()
    sorted_rows = cached.checkpoint(eager=True)
    cached.unpersist()
    per_part = sorted_rows.groupBy("_pid", GROUP).agg(
        F.min("_local").alias("_first"), F.count(F.lit(1)).alias("_cnt")
    )
    before = Window.partitionBy(GROUP).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.withColumn("_base", F.coalesce(F.sum("_cnt").over(before), F.lit(0)) - F.col("_first"))
    ranked = (
        sorted_rows.join(offsets.select("_pid", GROUP, "_base"), ["_pid", GROUP])
        .withColumn("_pos", F.col("_base") + F.col("_local"))
        .drop("_pid", "_local", "_base")
    )
    sizes = per_part.groupBy(GROUP).agg(F.sum("_cnt").alias("_n"))
    return ranked, sizes


#: Sampled keys for each range of ranked rows.
SAMPLES = 20


def ranks_by_range(df: DataFrame, key: str, ties: Sequence[str] = (), partitions: int | None = None) -> DataFrame:
    """Add `_rank`, the 1-based rank of each row within its `_g` group by `key`, then `ties`.

    For wide rows: they are shuffled once and never stored. A group's keys are cut
    into ranges at values from a sample that hashing picks, so every computation
    cuts them alike. A narrow pass counts the rows of each range; a row's rank is its
    place in its range after the rows of the ranges before. Few rows may share a key,
    since they share a range. `df` is read three times, twice for these columns only.
    """
    spark, narrow = df.sparkSession, df.select(GROUP, key)
    every = max(1, narrow.count() // (_partitions(df, partitions) * SAMPLES))
    picked = narrow.where(F.pmod(F.xxhash64(GROUP, key), F.lit(every)) == 0).groupBy(GROUP).agg(F.sort_array(F.collect_set(key)).alias("_keys"))
    cuts = picked.select(GROUP, F.filter("_keys", lambda _, k: k % SAMPLES == SAMPLES - 1).alias("_cuts"))
    # At most one cut for every partition, and one row for every group.
    cuts = F.broadcast(spark.createDataFrame(cuts.collect(), cuts.schema))

    def ranged(rows: DataFrame) -> DataFrame:
        passed = F.size(F.filter(F.coalesce("_cuts", F.array()), lambda cut: cut <= F.col(key)))
        return rows.join(cuts, GROUP, "left").withColumn("_range", passed).drop("_cuts")

    before = Window.partitionBy(GROUP).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranged(narrow).groupBy(GROUP, "_range").count()
    offsets = sizes.select(GROUP, "_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(GROUP, "_range").orderBy(key, *ties)
    placed = ranged(df).withColumn("_place", F.row_number().over(inside)).join(F.broadcast(offsets), [GROUP, "_range"])
    return placed.withColumn("_rank", F.col("_before") + F.col("_place")).drop("_range", "_before", "_place")
