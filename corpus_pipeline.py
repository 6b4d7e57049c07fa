"""From raw documents to packed training sequences: filter, deduplicate, mask and pack.

`run(spark, folder)` applies STAGES to the documents of a data folder. Each
stage takes (spark, docs, folder), where docs is what the stage before kept,
and its result is written as Parquet before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pregao.llm import packing, private_data, quality, queries, simhash, tables, toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents not found toxic."""
    model = toxicity.fit(docs, tables.read(spark, folder, "labels"))
    return docs.where(model.score(F.col("text")) < queries.DECIDED)


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of good quality; all documents if the labels are too few to train and calibrate a model."""
    model = quality.fit(docs, tables.read(spark, folder, "labels"))
    return docs.where(model.score(F.col("text")) >= queries.DECIDED) if model.usable else docs


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id.

    Documents count by their texts alone, so unlike ones that share an id or have none all stay.
    """
    rows = tables.numbered(docs)
    groups = simhash.near_duplicates(rows.select(F.col("row_key").alias("doc_id"), "text")).select(F.col("doc_id").alias("member"), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    first = rows.select("doc_id", "row_key").join(groups, F.col("row_key") == F.col("member")).groupBy("component_id").agg(F.min_by("row_key", order).alias("row_key"))
    return rows.join(first.select("row_key"), "row_key", "left_semi").select(*docs.columns)


def mask_private_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with personal data replaced by its kind."""
    hidden = docs.withColumn("text", private_data.mask(F.col("text")))
    return hidden.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else hidden


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all documents with their text and training sequence."""
    rows = tables.numbered(docs)
    plan = packing.pack(queries.packable(rows.withColumn("doc_id", F.col("row_key"))), queries.SEQUENCE_CHARS)
    return packing.sequences(rows, plan, queries.SEQUENCE_CHARS, "row_key")


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("private_data", mask_private_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed corpus of a data folder."""
    docs = tables.read(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        docs = tables.stored(stage(spark, docs, folder))
    return tables.stored(STAGES[-1][1](spark, docs, folder))
