"""Chart tables over the gold star: the numbers each chart draws.

They differ from their analytics cousins on purpose (labels instead of
ids, unrounded values, no value filter, other ranges), as each chart did.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pregao.functions.money import billions
from pregao.operators.quantiles import box_stats
from pregao.plans.star import Star

UNKNOWN = "N/I"


def _v() -> Column:
    return F.col("valor_global")


def _in_years(first: int, last: int) -> Column:
    d = F.col("data_assinatura")
    return (d >= F.lit(dt.date(first, 1, 1))) & (d < F.lit(dt.date(last + 1, 1, 1)))


def _type_label(df: DataFrame, star: Star) -> DataFrame:
    types = star.types.select("id_modalidade", F.col("nome_modalidade").alias("_t"))
    return df.join(types, "id_modalidade", "left").withColumn("modalidade", F.coalesce("_t", F.lit(UNKNOWN))).drop("_t")


def type_year_pivot(star: Star, first_year: int = 2021, last_year: int = 2026) -> DataFrame:
    """Positive value in billions per signing year and type, every year-type cell present (0 when empty)."""
    rows = star.fact.where((_v() > 0) & _in_years(first_year, last_year))
    per_id = rows.groupBy(F.year("data_assinatura").cast("int").alias("ano"), "id_modalidade").agg(
        F.sum(_v()).alias("_s")
    )
    sums = _type_label(per_id, star).groupBy("ano", "modalidade").agg(F.sum("_s").alias("_s"))
    # A few years, each with the list of type names, give every cell of the chart.
    names = sums.agg(F.collect_set("modalidade").alias("_names"))
    cells = sums.select("ano").distinct().join(F.broadcast(names)).select("ano", F.explode("_names").alias("modalidade"))
    return cells.join(sums, ["ano", "modalidade"], "left").select(
        "ano", "modalidade", F.coalesce(billions(F.col("_s"), 4), F.lit(0.0)).alias("valor_bilhoes")
    )


def top_buyers_by_name(star: Star, n: int = 10) -> DataFrame:
    """Top buyer labels (name, else id) by positive value in billions, label cut to 40 characters."""
    per_id = star.fact.where(_v() > 0).groupBy("orgao_entidade_id").agg(F.sum(_v()).alias("_s"))
    named = per_id.join(star.buyers.select("orgao_entidade_id", "nome_orgao"), "orgao_entidade_id", "left")
    label = F.coalesce("nome_orgao", "orgao_entidade_id", F.lit("ÓRGÃO N/I"))
    per_label = named.groupBy(label.alias("_label")).agg(F.sum("_s").alias("_s"))
    top = per_label.select("_label", billions(F.col("_s"), 2).alias("valor_bilhoes")).orderBy(
        F.col("valor_bilhoes").desc(), F.col("_label")
    ).limit(n)
    return top.select(F.substring("_label", 1, 40).alias("orgao"), "valor_bilhoes", "_label").orderBy(
        F.col("valor_bilhoes").desc(), F.col("_label")
    ).drop("_label")


def pareto_by_name(star: Star, n: int = 15) -> DataFrame:
    """Top supplier labels by positive value in millions with a row-by-row cumulative share."""
    per_id = star.fact.where(_v() > 0).groupBy("cnpj_contratada").agg(F.sum(_v()).alias("_s"))
    named = per_id.join(star.suppliers.select("cnpj_contratada", "nome_contratada"), "cnpj_contratada", "left")
    label = F.coalesce("nome_contratada", "cnpj_contratada", F.lit("NÃO IDENTIFICADO"))
    per_label = named.groupBy(label.alias("_label")).agg(F.sum("_s").alias("_s"))
    top = per_label.orderBy(F.col("_s").desc(), F.col("_label")).limit(n)
    order = Window.partitionBy(F.lit(0)).orderBy(F.col("_s").desc(), F.col("_label"))
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(F.lit(0))
    out = top.select(
        F.row_number().over(order).cast("int").alias("posicao"),
        F.substring("_label", 1, 30).alias("nome"),
        (F.col("_s").cast("double") / 1e6).alias("valor_milhoes"),
        (F.sum("_s").over(running).cast("double") * 100 / F.sum("_s").over(whole).cast("double")).alias(
            "pct_acumulado"
        ),
    )
    return out.orderBy("posicao")


def seasonality_all_values(star: Star, first_year: int = 2021, last_year: int = 2026) -> DataFrame:
    """Total value in millions and count per signing year and month; zero and negative values count."""
    rows = star.fact.where(_in_years(first_year, last_year))
    out = rows.groupBy(
        F.year("data_assinatura").cast("int").alias("ano"), F.month("data_assinatura").cast("int").alias("mes")
    ).agg(F.sum(_v()).alias("_s"), F.count(F.lit(1)).alias("qtd"))
    return out.select("ano", "mes", (F.col("_s").cast("double") / 1e6).alias("valor_milhoes"), "qtd").orderBy(
        "ano", "mes"
    )


def boxplot_by_type(star: Star, low: float = 10, high: float = 1e7) -> DataFrame:
    """Box statistics of raw values in [low, high] per contract type."""
    rows = _type_label(star.fact.where(_v().between(low, high)), star)
    return box_stats(rows, ["modalidade"], "valor_global")


def delay_distribution(star: Star, first_year: int = 2021, last_year: int = 2026, max_delay: int = 180) -> DataFrame:
    """Count and share of the year of each publication delay in [0, max_delay] days."""
    delay = F.datediff("data_publicacao", "data_assinatura")
    rows = star.fact.where(_in_years(first_year, last_year) & F.col("data_publicacao").isNotNull()).select(
        F.year("data_assinatura").cast("int").alias("ano"), delay.cast("int").alias("delay")
    ).where(F.col("delay").between(0, max_delay))
    counts = rows.groupBy("ano", "delay").agg(F.count(F.lit(1)).alias("qtd"))
    year = Window.partitionBy("ano")
    return counts.select(
        "ano", "delay", "qtd", (F.col("qtd") * 100.0 / F.sum("qtd").over(year)).alias("pct_ano")
    ).orderBy("ano", "delay")


def buyer_top_suppliers(star: Star, pattern: str = "%Universidade%S%o%Paulo%", n: int = 10) -> DataFrame:
    """Top supplier labels by value in millions for buyers whose name matches a LIKE pattern (case ignored)."""
    buyers = star.buyers.where(F.col("nome_orgao").ilike(pattern)).select("orgao_entidade_id")
    rows = star.fact.join(buyers, "orgao_entidade_id")
    per_id = rows.groupBy("cnpj_contratada").agg(F.sum(_v()).alias("_s"), F.count(F.lit(1)).alias("_n"))
    named = per_id.join(star.suppliers.select("cnpj_contratada", "nome_contratada"), "cnpj_contratada", "left")
    label = F.coalesce("nome_contratada", "cnpj_contratada", F.lit(UNKNOWN))
    per_label = named.groupBy(label.alias("_label")).agg(F.sum("_s").alias("_s"), F.sum("_n").alias("qtd"))
    top = per_label.orderBy(F.col("_s").desc_nulls_last(), F.col("_label")).limit(n)
    return top.select(
        F.substring("_label", 1, 35).alias("fornecedor"),
        (F.col("_s").cast("double") / 1e6).alias("valor_milhoes"),
        F.col("qtd").cast("bigint"),
        "_s",
        "_label",
    ).orderBy(F.col("_s").desc_nulls_last(), F.col("_label")).drop("_s", "_label")


def ticket_heatmap(star: Star, first_year: int = 2021, last_year: int = 2026) -> DataFrame:
    """Mean value in thousands per category (cut to 20 characters before grouping) and signing year."""
    rows = star.fact.where(
        (F.col("data_assinatura") >= F.lit(dt.date(first_year, 1, 1)))
        & (F.col("data_assinatura") <= F.lit(dt.date(last_year, 12, 31)))
    )
    categoria = F.substring(F.coalesce("categoria_processo", F.lit(UNKNOWN)), 1, 20)
    out = rows.groupBy(categoria.alias("categoria"), F.year("data_assinatura").cast("int").alias("ano")).agg(
        F.sum(_v()).alias("_s"), F.count(_v()).alias("_n")
    )
    return out.where(F.col("_n") > 0).select(
        "categoria", "ano", (F.col("_s").cast("double") / F.col("_n") / 1000).alias("ticket_mil")
    ).orderBy("categoria", "ano")
