"""Questions an auditor asks: how contracts changed, which values stand out, what a collection missed, how the star stood before, and free SQL."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pregao.operators.joins import join_spreading_nulls
from pregao.operators.quantiles import exact_quantiles
from pregao.plans.star import Star, dim_buyer, dim_calendar, dim_calendar_extend, dim_contract_type, dim_status, dim_supplier

#: Columns whose changes between republications are listed, in this order.
TRACKED = (
    "valor_inicial", "valor_global", "data_assinatura", "data_vigencia_inicio",
    "data_vigencia_fim", "ni_fornecedor", "objeto_contrato", "situacao_contrato_id",
)
PAGE_RECORDS = 500
#: Contracts that expire between :inicio and :fim, per buyer.
EXPIRING = """
SELECT f.orgao_entidade_id, max(o.nome_orgao) AS nome_orgao, count(*) AS contratos,
       CAST(sum(f.valor_global) AS DECIMAL(38,2)) AS valor_total
FROM (SELECT orgao_entidade_id, valor_global FROM fato_contratos
      WHERE valor_global > 0 AND data_vigencia_fim BETWEEN :inicio AND :fim) f
LEFT JOIN dim_orgaos o ON f.orgao_entidade_id = o.orgao_entidade_id
GROUP BY f.orgao_entidade_id
"""
EXPIRING_VALUES = {"inicio": dt.date(2026, 3, 21), "fim": dt.date(2026, 6, 19)}


def star_sql(star: Star, text: str = EXPIRING, values: Mapping[str, object] = EXPIRING_VALUES) -> DataFrame:
    """The result of an SQL text over the star's tables, with named markers bound to values.

    The six tables are registered as temporary views of the session under
    their names. Values are data, never SQL; a marker without a value is an error.
    """
    tables = {
        "fato_contratos": star.fact, "dim_tempo": star.calendar, "dim_orgaos": star.buyers,
        "dim_fornecedores": star.suppliers, "dim_modalidades": star.types, "dim_situacoes": star.statuses,
    }
    for name, table in tables.items():
        table.createOrReplaceTempView(name)
    return star.fact.sparkSession.sql(text, args=dict(values))


def contract_versions(silver: DataFrame) -> DataFrame:
    """One row per contract and collection month, with what changed since the month before it appears in.

    silver carries page and position; of a month's rows with one id the first
    counts. Rows with the id '' are left out. A contract has at most one row a
    month, so its versions are few.
    """
    rows = silver.where("id <> ''").select("id", "ano_mes_coleta", "pagina", "posicao", *TRACKED)
    first = F.row_number().over(Window.partitionBy("id", "ano_mes_coleta").orderBy("pagina", "posicao"))
    versions = rows.withColumn("_copy", first).where("_copy = 1")
    months = Window.partitionBy("id").orderBy("ano_mes_coleta")
    number = F.row_number().over(months)
    before = F.lag(F.struct(*TRACKED)).over(months)
    numbered = versions.select("*", number.alias("versao"), before.alias("_before"), F.lead("ano_mes_coleta").over(months).alias("substituido_em"))
    changed = [F.when((F.col("versao") > 1) & ~F.col(c).eqNullSafe(F.col(f"_before.{c}")), F.lit(c)) for c in TRACKED]
    return numbered.select(
        "id", "ano_mes_coleta", "versao", "valor_global", F.col("_before.valor_global").alias("valor_anterior"),
        F.array_compact(F.array(*changed)).alias("campos_alterados"), "substituido_em", F.col("substituido_em").isNull().alias("atual"),
    )


def abnormal_values(star: Star) -> DataFrame:
    """Contracts whose value lies outside the box-plot fences of contracts of their type and category, on a log scale."""
    peers = ["id_modalidade", "categoria_processo_id"]
    rows = star.fact.where("valor_global > 0").select("id_contrato", "id_contrato_pncp", *peers, "valor_global", F.log10(F.col("valor_global").cast("double")).alias("_x"))
    spread = F.col("q3") - F.col("q1")
    fences = exact_quantiles(rows, peers, "_x", {"q1": 0.25, "q3": 0.75}).select(
        *[F.col(c).alias(f"_{c}") for c in peers], (F.col("q1") - 1.5 * spread).alias("_low"), (F.col("q3") + 1.5 * spread).alias("_high")
    )
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in peers]
    side = F.when(F.col("_x") < F.col("_low") - 1e-9, "baixo").when(F.col("_x") > F.col("_high") + 1e-9, "alto")
    return rows.join(fences, same[0] & same[1]).withColumn("lado", side).where(F.col("lado").isNotNull()).select(
        "id_contrato", "id_contrato_pncp", *peers, "valor_global",
        F.pow(F.lit(10.0), "_low").alias("limite_inferior"), F.pow(F.lit(10.0), "_high").alias("limite_superior"), "lado",
    )


def page_collection_check(answers: DataFrame, raw: DataFrame) -> DataFrame:
    """Per page: requests made, what the source's totals say the page holds, and the records landed."""
    answered = (F.col("http_status") == 200) & F.col("totalRegistros").isNotNull()
    last = F.max_by(F.when(answered, F.struct("totalPaginas", "totalRegistros")), F.when(answered, F.col("tentativa")))
    asked = answers.groupBy("mes_coleta", "pagina").agg(F.count("*").alias("_asked"), last.alias("_last"))
    landed = raw.select("mes_coleta", "pagina", "posicao").distinct().groupBy("mes_coleta", "pagina").agg(F.count("*").alias("_landed"))
    total = F.col("_last.totalRegistros")
    expected = F.when(total.isNotNull(), F.least(F.greatest(total - PAGE_RECORDS * (F.col("pagina") - 1), F.lit(0)), F.lit(PAGE_RECORDS)))
    found = asked.join(landed, ["mes_coleta", "pagina"], "full").select(
        "mes_coleta", "pagina", F.coalesce("_asked", F.lit(0)).alias("tentativas"), F.col("_last.totalPaginas").alias("total_paginas"),
        total.alias("total_registros"), expected.cast("long").alias("previstos"), F.coalesce("_landed", F.lit(0)).alias("gravados"),
    )
    state = F.when(F.col("previstos").isNull(), "sem_resposta").when(F.col("gravados") == F.col("previstos"), "completa")
    return found.withColumn("situacao", state.when(F.col("gravados") < F.col("previstos"), "incompleta").otherwise("excedente"))


def star_as_of(fact: DataFrame, silver: DataFrame, loads: DataFrame, types: DataFrame, buyers: DataFrame, suppliers: DataFrame, month: str | None = None) -> Star:
    """The six tables of the star as they stood after a collection month (yyyyMM; by default the last loaded one).

    Only months that the load log has for the gold layer count, so a month
    that was never loaded gives the star of the last one before it. types,
    buyers and suppliers are the dimensions stored before the first load. The list of
    months, one entry each, is all that the Spark driver sees.
    """
    logged = loads.where("camada = 'gold'").select("ano_mes_coleta").distinct().collect()
    included = F.col("ano_mes_coleta").isin([r[0] for r in logged if month is None or r[0] <= month])
    fact, silver = fact.where(included), silver.where(included)
    return Star(
        fact=fact, types=dim_contract_type(silver, types), statuses=dim_status(silver), buyers=dim_buyer(silver, buyers),
        suppliers=dim_supplier(silver, suppliers), calendar=dim_calendar_extend(dim_calendar(fact.sparkSession), fact),
    )


def facts_with_names(star: Star) -> DataFrame:
    """Every fact row with the names that the star's dimensions hold for its keys; nulls where a key is null or unknown."""
    # Types and statuses are small code lists with a few very frequent ids, so the facts aren't gathered by them.
    named = star.fact.join(F.broadcast(star.types), "id_modalidade", "left").join(F.broadcast(star.statuses), "id_situacao", "left")
    named = join_spreading_nulls(named, star.buyers, "orgao_entidade_id", "id_contrato")
    named = join_spreading_nulls(named, star.suppliers.drop("ni_fornecedor"), "cnpj_contratada", "id_contrato")
    return named.select(
        *star.fact.columns, "nome_orgao", "codigo_unidade", "nome_unidade", "nome_contratada", "nome_razao_social", "nome_modalidade", "nome_situacao"
    )
