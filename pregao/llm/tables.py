"""Tables that jobs of this package write between steps, and bounded samples of labelled texts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pregao.session import shared_dir


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """Write the rows under the shared checkpoint folder and read them back.

    Later steps then start from files that every executor can read, so the
    loss of an executor never repeats the steps before.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark).rstrip('/')}/step-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame) -> DataFrame:
    """The rows with a number of their own, `row_key`, stored so that it stays the same."""
    return stored(df.withColumn("row_key", F.monotonically_increasing_id()))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """Texts of at most `rows` labelled documents as (text, label), equal texts once.

    `labels` has doc_id and the label column (0 or 1; null labels are left
    out). The documents are those whose hashed ids come first, so the choice
    is the same on every run; the bound on its size makes it safe to broadcast.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
        .select(F.col("doc_id").alias("labelled_id"), F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("labelled_id"), "labelled_id", "label")
        .limit(rows)
    )
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    joined = texts.join(F.broadcast(chosen), texts.doc_id == chosen.labelled_id)
    return joined.groupBy(F.xxhash64("text").alias("key")).agg(F.first("text").alias("text"), F.min("label").alias("label")).select("text", "label")
