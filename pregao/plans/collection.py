"""Month-by-month collection of raw pages: plan, fetch, land, manifest."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pyspark import cloudpickle

from pregao.plans.incremental import FIRST_MONTH, REFRESH_WINDOW_MONTHS, manifest_from_status, month_spine, page_flags
from pregao.session import new_run_dir
from pregao.sources import paged_api
from pregao.sources.paged_api import ATTEMPTS, ContractsApiSource
from pregao.sources.store import path_exists

# The source module needs only the standard library and PySpark, so it is
# shipped to Python workers by value and the package need not be installed there.
cloudpickle.register_pickle_by_value(paged_api)


MANIFEST_SCHEMA = (
    "mes_coleta string, ano int, mes int, status string, paginas long, registros long, paginas_vazias long, "
    "paginas_ilegiveis long, coletado_em timestamp_ntz, total_paginas int"
)


def land_pages(pages: DataFrame, folder: str) -> None:
    """Write fetched pages under folder/paginas by month and block of pages, with what the manifest needs to know of each.

    `pages` has the columns of the API source. A block that is fetched again
    replaces the former one. A page that failed has no content and counts as
    unreadable.
    """
    failed = F.coalesce(F.col("http_status") != 200, F.lit(False))
    records, empty, broken = page_flags()
    landed = pages.withColumn("conteudo", F.coalesce("conteudo", F.lit(""))).select(
        F.format_string("%s/pagina_%04d.json", "mes_coleta", "pagina").alias("arquivo"),
        "pagina", "gravado_em", "conteudo", "total_paginas",
        records, (empty & ~failed).alias("vazia"), (broken | failed).alias("ilegivel"),
        "mes_coleta", F.floor((F.col("pagina") - 1) / paged_api.BLOCK).alias("bloco"),
    )
    landed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("mes_coleta", "bloco").parquet(f"{folder}/paginas")


def landed_pages(spark: SparkSession, folder: str) -> DataFrame | None:
    """The pages landed so far, or None."""
    schema = (
        "arquivo string, pagina int, gravado_em timestamp_ntz, conteudo string, total_paginas int, "
        "registros long, vazia boolean, ilegivel boolean, mes_coleta string, bloco long"
    )
    return spark.read.schema(schema).parquet(f"{folder}/paginas") if path_exists(spark, f"{folder}/paginas") else None


def write_manifests(spark: SparkSession, folder: str, months: list[str]) -> None:
    """Renew the manifests of these months from their landed pages; ok only if all reported pages came and are readable."""
    landed = landed_pages(spark, folder).where(F.col("mes_coleta").isin(months))
    reported = landed.groupBy("mes_coleta").agg(F.max("total_paginas").alias("total_paginas"))
    manifests = manifest_from_status(landed).join(reported, "mes_coleta")
    missing = F.coalesce(F.col("paginas") < F.col("total_paginas"), F.lit(False))
    manifests = manifests.withColumn("status", F.when(missing, "falha").otherwise(F.col("status")))
    manifests.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("mes_coleta").parquet(f"{folder}/manifestos")


def read_manifests(spark: SparkSession, folder: str) -> DataFrame:
    """One row per collected month."""
    if not path_exists(spark, f"{folder}/manifestos"):
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifestos")


def months_to_collect(spark: SparkSession, folder: str, as_of: dt.date, first: dt.date = FIRST_MONTH) -> dict[str, int]:
    """Months to ask the source for, each with the number of its pages that need not be fetched again.

    Months with an ok manifest are left alone, except recent ones, which may have
    grown. Of an unfinished month the blocks count that landed whole, up to the first gap.
    """
    spine = month_spine(spark, as_of, first).select("mes_coleta", "ano", "mes")
    done = read_manifests(spark, folder).where("status = 'ok'").select("mes_coleta", F.col("paginas").alias("ok_pages"))
    recent = F.lit(as_of.year * 12 + as_of.month) - (F.col("ano") * 12 + F.col("mes")) <= REFRESH_WINDOW_MONTHS
    months = {r.mes_coleta: r.ok_pages for r in spine.join(done, "mes_coleta", "left").where(F.col("ok_pages").isNull() | recent).collect()}
    found = dict.fromkeys(months, 0) | {m: n for m, n in months.items() if n}
    landed = landed_pages(spark, folder)
    unfinished = [m for m, n in months.items() if n is None]
    if landed is not None and unfinished:
        blocks = landed.where(F.col("mes_coleta").isin(unfinished)).groupBy("mes_coleta", "bloco").agg(F.count_if(~F.col("ilegivel")).alias("good"))
        whole = blocks.where(F.col("good") == paged_api.BLOCK).withColumn("place", F.row_number().over(Window.partitionBy("mes_coleta").orderBy("bloco")) - 1)
        leading = whole.where(F.col("place") == F.col("bloco")).groupBy("mes_coleta").count()
        found |= {r.mes_coleta: r["count"] * paged_api.BLOCK for r in leading.collect()}
    return found


def collect_from_api(
    spark: SparkSession, folder: str, options: dict[str, str], as_of: dt.date, first: dt.date = FIRST_MONTH,
    source: type[ContractsApiSource] = ContractsApiSource,
) -> DataFrame:
    """Fetch what the folder lacks of all months up to as_of; returns the manifests.

    Pages land batch by batch and a month's manifest follows its last page. What
    has landed is the only state: a run that was stopped, or had pages fail, is
    followed by one that fetches the unfinished blocks. The driver holds one number a month.
    """
    months = months_to_collect(spark, folder, as_of, first)
    spark.dataSource.register(source)
    pages = spark.readStream.format(source.name()).options(**options, months=json.dumps(months)).load()

    def land(batch: DataFrame, _: int) -> None:
        land_pages(batch, folder)
        write_manifests(batch.sparkSession, folder, sorted(months))

    query = pages.writeStream.option("checkpointLocation", new_run_dir(spark, "collection")).foreachBatch(land).start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return read_manifests(spark, folder)


def land_collected(pages: DataFrame, folder: str) -> DataFrame:
    """Land pages that were fetched elsewhere (mes_coleta, pagina, gravado_em, conteudo); returns their months' manifests."""
    spark = pages.sparkSession
    land_pages(pages.select("mes_coleta", "pagina", "gravado_em", "conteudo", F.lit(200).alias("http_status"), F.lit(None).cast("int").alias("total_paginas")), folder)
    write_manifests(spark, folder, [r.mes_coleta for r in landed_pages(spark, folder).select("mes_coleta").distinct().collect()])
    return read_manifests(spark, folder)


def fetch_outcomes(answers: DataFrame, records: DataFrame, attempts: int = ATTEMPTS) -> DataFrame:
    """Per requested page: whether it came, the requests it took and its number of records.

    answers: mes_coleta, pagina, tentativa, http_status (null: connection
    error), one row per request. A page fails after `attempts` requests.
    """
    page = ["mes_coleta", "pagina"]
    tried = answers.groupBy(*page, "tentativa").agg(F.bool_or(F.coalesce(F.col("http_status") == 200, F.lit(False))).alias("came"))
    in_turn = F.transform(F.array_sort(F.collect_list(F.struct("tentativa", "came"))), lambda a: a["came"])
    first = tried.groupBy(*page).agg(F.array_position(F.slice(in_turn, 1, attempts), True).alias("_first"))
    held = records.select(*page, "posicao").distinct().groupBy(*page).agg(F.count("*").alias("registros"))
    came = F.col("_first") > 0
    return first.join(held, page, "left").select(
        *page, came.alias("recebida"), F.when(came, F.col("_first")).otherwise(attempts).alias("requisicoes"), F.coalesce("registros", F.lit(0)).alias("registros")
    )


def month_outcomes(plan: DataFrame, outcomes: DataFrame) -> DataFrame:
    """One row per month that `plan` selects: 'ok' with its counts, or 'falha' without any if a page did not come."""
    lowest = outcomes.groupBy("mes_coleta").agg(F.min("pagina").alias("_lowest"))
    months = outcomes.join(F.broadcast(lowest), "mes_coleta").groupBy("mes_coleta").agg(
        F.bool_and("recebida").alias("_all"),
        F.count("*").alias("total_paginas"),
        F.sum("registros").alias("total_registros"),
        F.count_if((F.col("registros") == 0) & (F.col("pagina") > F.col("_lowest"))).alias("paginas_vazias"),
        F.sum("requisicoes").alias("requisicoes"),
    )
    complete = F.coalesce("_all", F.lit(True))
    counts = [F.when(complete, F.coalesce(c, F.lit(0)).cast("long")).alias(c) for c in ("total_paginas", "total_registros", "paginas_vazias", "requisicoes")]
    return plan.where("buscar").select("mes_coleta", "motivo").join(months, "mes_coleta", "left").select(
        "mes_coleta", "motivo", F.when(complete, "ok").otherwise("falha").alias("status"), *counts
    )


def resume_collection(plan: DataFrame, answers: DataFrame, records: DataFrame, folder: str, parallel: int = 5, months_at_once: int = 12) -> DataFrame:
    """Collect the months that a refresh plan selects and that `folder` has no sufficient manifest of yet.

    Pages are landed by month and page under folder/paginas by at most
    `parallel` tasks, so that the source never gets more requests at once. A
    month's manifest follows once all its pages have landed. Months go in
    groups, so a run that was stopped goes on with the unfinished ones. Returns
    the outcome of every month that this run fetched.
    """
    spark = plan.sparkSession
    manifests = f"{folder}/manifestos"
    schema = "mes_coleta string, motivo string, status string, total_paginas long, total_registros long, paginas_vazias long, requisicoes long"
    chosen, done = plan.where("buscar").select("mes_coleta", "motivo", "fonte_paginas"), set()
    if path_exists(spark, manifests):
        landed = spark.read.schema(schema).parquet(manifests).groupBy("mes_coleta").agg(F.max("total_paginas").alias("_landed"))
        # A month that has grown is finished only once all the pages that the source reports have landed.
        finished = chosen.join(landed, "mes_coleta").where("motivo = 'sem_manifesto' or _landed >= fonte_paginas")
        done = {r.mes_coleta for r in finished.select("mes_coleta").collect()}
    waiting = sorted({r.mes_coleta for r in chosen.select("mes_coleta").collect()} - done)
    for k in range(0, len(waiting), months_at_once):
        now = F.col("mes_coleta").isin(waiting[k:k + months_at_once])
        outcomes = fetch_outcomes(answers.where(now), records.where(now))
        came = outcomes.where("recebida").select("mes_coleta", "pagina")
        pages = records.where(now).join(came, ["mes_coleta", "pagina"], "left_semi").repartition(parallel, "mes_coleta", "pagina")
        pages.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("mes_coleta", "pagina").parquet(f"{folder}/paginas")
        month_outcomes(plan.where(now), outcomes).where("status = 'ok'").coalesce(1).write.mode("append").parquet(manifests)
    fetched = F.col("mes_coleta").isin(waiting)
    return month_outcomes(plan.where(fetched), fetch_outcomes(answers.where(fetched), records.where(fetched)))
