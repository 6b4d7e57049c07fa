"""Questions about contracts as they stand now, each counted once however often it was republished."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pregao.functions.text import accented_words, words, words_starting_like
from pregao.operators.picks import keep_first
from pregao.plans.star import fact_rows
from pregao.session import checkpointed

DEFAULT_WORDS = "oxigênio medicinal com instalação"


def _newest(rows: DataFrame) -> DataFrame:
    """The row of each id's latest month; of several there, the one that was landed first."""
    return keep_first(rows, ["id"], [F.col("ano_mes_coleta").desc(), "pagina", "posicao"])


def current_rows(silver: DataFrame) -> DataFrame:
    """Silver (with page and position) without superseded versions; rows with the id '' can't be told apart and all stay."""
    return _newest(silver.where("id <> ''")).unionByName(silver.where("id = ''"))


def supplier_groups(silver: DataFrame) -> DataFrame:
    """What each company receives over all its branches, however its tax id and name were written.

    A company's tax id has 14 letters and digits, of which the first 8 stand for the
    company and the others for the branch. Rows are first added up by tax id and
    name, so a company with very many contracts reaches the last step as few rows.
    """
    value = F.round("valor_global", 2).cast("decimal(38,2)")
    place = F.struct(-F.col("ano_mes_coleta").cast("int"), "pagina", "posicao")
    company = F.regexp_replace(F.upper("ni_fornecedor"), "[^A-Z0-9]", "")
    rows = current_rows(silver).withColumn("_company", company).where(F.length("_company") == 14)
    parts = rows.groupBy("_company", F.nullif("nome_contratada", F.lit("")).alias("_name")).agg(
        F.min(place).alias("_place"), F.count_if(F.col("valor_global") > 0).alias("_n"), F.sum(F.when(F.col("valor_global") > 0, value)).alias("_v")
    )
    named = F.col("_name").isNotNull()
    return parts.groupBy(F.substring("_company", 1, 8).alias("raiz")).agg(
        F.min_by("_name", F.when(named, F.col("_place"))).alias("nome"),
        F.array_sort(F.collect_set("_name")).alias("nomes"),
        F.count_distinct("_company").alias("estabelecimentos"),
        F.sum("_n").alias("contratos"),
        F.coalesce(F.sum("_v"), F.lit(0)).cast("decimal(38,2)").alias("valor_total"),
    )


def commitment_schedule(silver: DataFrame) -> DataFrame:
    """Each buyer's committed spending by calendar month: a contract's value spread evenly over the days it is valid.

    Contracts without usable dates count whole in a row without a month. Months are
    added up in the task that spreads them, so the shuffle carries one row per
    buyer and month from each task.
    """
    start, end, month = F.col("data_vigencia_inicio"), F.col("data_vigencia_fim"), F.col("_month")
    rows = fact_rows(current_rows(silver)).where("valor_global > 0")
    months = F.when(start <= end, F.sequence(F.trunc(start, "month"), F.trunc(end, "month"), F.expr("interval 1 month")))
    spread = rows.select("orgao_entidade_id", start, end, F.col("valor_global").cast("double").alias("_v"), F.explode_outer(months).alias("_month"))
    days = F.datediff(F.least(F.last_day(month), end), F.greatest(month, start)) + 1
    share = F.when(month.isNull(), F.col("_v")).otherwise(F.col("_v") * days / (F.datediff(end, start) + 1))
    return spread.groupBy("orgao_entidade_id", F.date_format(month, "yyyyMM").alias("mes")).agg(F.count("*").alias("contratos"), F.sum(share).alias("valor"))


def _relevance(terms: int, documents: int, mean: float, having: list[int]) -> Column:
    """The BM25 score of a row with its number of words and the count of each term."""
    score = F.lit(0.0)
    for i in range(terms):
        f = F.col("_found")[i]
        rarity = F.log(F.lit(1 + (documents - having[i] + 0.5) / (having[i] + 0.5)))
        score = score + F.when(f > 0, rarity * 2.2 * f / (f + 0.3 + 0.9 * F.col("_words") / F.lit(mean))).otherwise(0.0)
    return F.round(score, 6)


def object_search(silver: DataFrame, termos: str = DEFAULT_WORDS, n: int = 50) -> DataFrame:
    """The n contracts whose description matches a few words best, by BM25; case and accents don't matter.

    Words are counted where the descriptions are read. Only the counts are
    shuffled and stored, and the n best rows fetch their other columns at the end.
    """
    if not 1 <= n <= 500:
        raise ValueError(f"n must be in [1, 500], got {n}")
    terms = sorted(set(silver.sparkSession.range(1).select(words(F.lit(termos))).first()[0]))
    place = ["id", "ano_mes_coleta", "pagina", "posicao"]
    read = silver.where("id <> ''").select(*place, accented_words(F.col("objeto_contrato")).alias("_all"))
    read = read.select(*place, F.size("_all").alias("_words"), words_starting_like(F.col("_all"), terms).alias("_like"))
    found = F.array(*[F.size("_like") - F.size(F.array_remove("_like", t)) for t in terms]).cast("array<int>")
    counted = checkpointed(_newest(read.select(*place, "_words", found.alias("_found"))))
    total = counted.agg(F.count("*"), F.avg("_words"), *[F.count_if(F.col("_found")[i] > 0) for i in range(len(terms))]).first()
    matching = counted.where(F.exists("_found", lambda f: f > 0)).withColumn("pontos", _relevance(len(terms), total[0], total[1] or 1.0, list(total[2:])))
    best = matching.orderBy(F.col("pontos").desc(), "id").limit(n)
    # At most n rows are left to rank and to join.
    ranked = best.select(*place, "pontos", F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.col("pontos").desc(), "id")).alias("ranking"))
    return silver.join(F.broadcast(ranked), place).select(
        "ranking", "pontos", "id", "ano_mes_coleta", "objeto_contrato", "orgao_entidade_nome", "nome_contratada", "data_assinatura", "valor_global"
    ).orderBy("ranking")
