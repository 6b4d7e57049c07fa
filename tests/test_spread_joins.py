"""Joins on keys that many rows lack. All rows are made up."""

from pyspark.sql import functions as F

from pregao.operators.joins import join_spreading_nulls


def test_rows_without_key_are_spread_and_kept(spark):
    left = spark.range(200).select("id", F.when(F.col("id") < 10, F.col("id").cast("string")).alias("k"))
    right = spark.createDataFrame([("1", "one"), ("2", "two"), (None, "none")], "k string, name string")
    joined = join_spreading_nulls(left, right.hint("merge"), "k", "id")
    assert joined.columns == ["k", "id", "name"]
    assert {(r.id, r.k, r.name) for r in joined.where("name is not null").collect()} == {(1, "1", "one"), (2, "2", "two")}
    assert joined.count() == 200
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        tasks = len({r.task for r in joined.select("k", F.spark_partition_id().alias("task")).collect() if r.k is None})
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert tasks > 1
