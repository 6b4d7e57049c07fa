"""Streaming ingestion of raw records and landed page files.

Raw records may arrive in any order and batching. Silver lies by collection
month, and is itself what the first-copy rule needs to remember: each
micro-batch is merged with the stored rows of the months it touches, the copy
with the smallest (page, position) wins, and those months get a new version.
Other months are neither read nor written. A first copy over the value cap
stays stored, marked, so that later copies don't take its place. A batch that
is replayed after a stop gives the same months again. Merging pays when a
batch holds many files of few months, as a collection lands them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pregao.functions.money import exact_sum
from pregao.operators.picks import keep_first
from pregao.plans.incremental import SILVER_SCHEMA_WITH_LINEAGE, Warehouse, manifest_from_status, page_status, write_months
from pregao.plans.raw import flatten_records
from pregao.plans.silver import DEFAULT_RUN_TS, VALUE_CAP, clean_copies, dedup_keep_first
from pregao.schemas import RAW_SCHEMA, SILVER_COLUMNS
from pregao.sources.store import is_complete, write_parquet

PAGE_SCHEMA = "arquivo string, mes_coleta string, pagina int, gravado_em timestamp_ntz, conteudo string"

STATE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
#: Most files in a micro-batch.
FILES_PER_BATCH = 1000
#: Stored rows keep the id as it was sent, which the first-copy rule compares.
STORED_SCHEMA = T.StructType([*SILVER_SCHEMA_WITH_LINEAGE.fields, T.StructField("id_enviado", T.StringType())])
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session chose another store.

    The manifest's state has one entry per landed file, which grows with
    the history; RocksDB keeps it on local disk instead of the JVM heap.
    """
    current = spark.conf.get(STATE_PROVIDER_CONF, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_PROVIDER_CONF, ROCKSDB_PROVIDER)


def _stream(spark: SparkSession, schema, folder: str, name_glob: str | None, files_per_batch: int) -> DataFrame:
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    return reader.parquet(folder)


def table_pattern(folder: str, name: str) -> str:
    """A path pattern that matches just the named table, be it one file or a folder of files.

    File streams read a single file only if its path is a pattern.
    """
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def read_raw_stream(spark: SparkSession, folder: str, name_glob: str | None = None, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Raw record files arriving in a folder (optionally only names matching a glob)."""
    return _stream(spark, RAW_SCHEMA, folder, name_glob, files_per_batch)


def read_page_stream(spark: SparkSession, folder: str, name_glob: str | None = None, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Landed page-file rows arriving in a folder (optionally only names matching a glob)."""
    return _stream(spark, PAGE_SCHEMA, folder, name_glob, files_per_batch)


def _batch_writer(folder: str, partition_by: list[str] | None = None):
    def write(batch: DataFrame, batch_id: int) -> None:
        target = f"{folder}/batch={batch_id}"
        if is_complete(batch.sparkSession, target):
            return
        write_parquet(batch, target, partition_by, mode="overwrite")

    return write


def merge_batch(warehouse: Warehouse, batch: DataFrame, run_ts: dt.datetime = DEFAULT_RUN_TS) -> list[str]:
    """Merge raw records into the months of silver that they belong to; returns those months (yyyyMM)."""
    flat = flatten_records(batch)
    months = sorted(r[0] for r in flat.select(F.regexp_replace("mes_coleta", "_", "")).distinct().collect())
    if months:
        new = clean_copies(dedup_keep_first(flat.withColumn("id_enviado", F.col("id"))), run_ts, ["id_enviado"])
        held = warehouse.read_months("silver", "silver", STORED_SCHEMA).where(F.col("ano_mes_coleta").isin(months))
        merged = keep_first(held.unionByName(new), ["ano_mes_coleta", "id_enviado"], ["pagina", "posicao"])
        write_months(warehouse, "silver", "silver", merged, months, run_ts, ["ano_mes_coleta", "id_enviado"])
    return months


def read_ingested(spark: SparkSession, root: str) -> DataFrame:
    """Silver as ingested so far."""
    rows = Warehouse(spark, root).read_months("silver", "silver", STORED_SCHEMA)
    return rows.where(F.col("valor_global") <= VALUE_CAP).select(*[n for n, _ in SILVER_COLUMNS])


def start_silver_ingest(raw_stream: DataFrame, root: str, available_now: bool = True, run_ts: dt.datetime = DEFAULT_RUN_TS):
    """Start merging raw records into silver under root; returns the query."""
    warehouse = Warehouse(raw_stream.sparkSession, root)

    def sink(batch: DataFrame, _: int) -> None:
        merge_batch(warehouse, batch, run_ts)

    q = raw_stream.writeStream.option("checkpointLocation", f"{root}/_checkpoint/silver").foreachBatch(sink)
    q = q.trigger(availableNow=True) if available_now else q.trigger(processingTime="1 minute")
    return q.start()


def monthly_totals(silver: DataFrame) -> DataFrame:
    """Count and sum of positive values per collection month."""
    return (
        silver.where(F.col("valor_global") > 0)
        .groupBy("ano_mes_coleta")
        .agg(F.count(F.lit(1)).cast("bigint").alias("qtd"), exact_sum(F.col("valor_global")).alias("valor_total"))
    )


def start_monthly_totals(raw_stream: DataFrame, root: str, run_ts: dt.datetime = DEFAULT_RUN_TS):
    """Merge raw records into silver, and renew the running totals of the months that each batch touches."""
    warehouse = Warehouse(raw_stream.sparkSession, root)

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark, months = batch.sparkSession, merge_batch(warehouse, batch, run_ts)
        if not months:
            return
        touched = read_ingested(spark, root).where(F.col("ano_mes_coleta").isin(months))
        wanted = spark.createDataFrame([(m,) for m in months], "ano_mes_coleta string")
        totals = wanted.join(monthly_totals(touched), "ano_mes_coleta", "left").select(
            "ano_mes_coleta", F.coalesce("qtd", F.lit(0)).cast("bigint").alias("qtd"), "valor_total"
        )
        write_parquet(totals, f"{root}/totals/batch={batch_id}", mode="overwrite")

    return raw_stream.writeStream.option("checkpointLocation", f"{root}/_checkpoint/totals").foreachBatch(sink).trigger(availableNow=True).start()


def read_monthly_totals(spark: SparkSession, root: str) -> DataFrame:
    """Latest running total per month; months whose positive count is 0 are absent."""
    rows = spark.read.parquet(f"{root}/totals")
    latest = rows.groupBy("ano_mes_coleta").agg(F.max_by(F.struct("qtd", "valor_total"), "batch").alias("_t"))
    return latest.select("ano_mes_coleta", "_t.qtd", "_t.valor_total").where(F.col("qtd") > 0)


def start_page_manifest(page_stream: DataFrame, root: str):
    """Stream of landed files: each file counts once (state keyed by file name); month rows update per batch."""
    use_rocksdb_state(page_stream.sparkSession)
    status = page_status(page_stream).dropDuplicates(["arquivo"])
    manifest = manifest_from_status(status)
    return (
        manifest.writeStream.outputMode("update")
        .option("checkpointLocation", f"{root}/_checkpoint/manifest")
        .foreachBatch(_batch_writer(f"{root}/manifest"))
        .trigger(availableNow=True)
        .start()
    )


def read_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The latest manifest row per collection month."""
    rows = spark.read.parquet(f"{root}/manifest")
    cols = [c for c in rows.columns if c not in ("batch", "mes_coleta")]
    latest = rows.groupBy("mes_coleta").agg(F.max_by(F.struct(*cols), "batch").alias("_m"))
    return latest.select("mes_coleta", *[F.col(f"_m.{c}").alias(c) for c in cols])
