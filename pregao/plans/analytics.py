"""Spending analytics over the gold star.

Conventions shared by the queries: v is valor_global (exact decimal);
"positive" means v > 0; ano and mes come from data_assinatura. Totals in
billions or millions and means are rounded half away from zero on exact
values (see functions.money). Year ranges are applied as date ranges so
Parquet statistics can skip row groups. Facts are aggregated before they
meet a dimension wherever the grouping allows, so joins see one row per
key instead of one per contract. Top-k results end with a global
orderBy().limit(), which Spark runs as a per-task top-k and one merge.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pregao.functions.money import billions, mean_2, millions, round_ratio
from pregao.functions.text import like_escape_backslash
from pregao.operators.quantiles import exact_quantiles
from pregao.plans.star import Star

NOT_INFORMED = "Não informado"
DEFAULT_AS_OF = dt.date(2026, 3, 21)
EDUCATION_PATTERNS = ("universidade", "instituto federal", "CEFET", "centro universitário")



def _v() -> Column:
    """The contract value column."""
    return F.col("valor_global")


def _check(name: str, value: int, low: int, high: int | None) -> None:
    if value < low or (high is not None and value > high):
        bound = f"[{low}, {high}]" if high is not None else f">= {low}"
        raise ValueError(f"{name} must be in {bound}, got {value}")


def _positive(fact: DataFrame) -> DataFrame:
    return fact.where(_v() > 0)


def _signed_between(first_year: int, last_year: int) -> Column:
    d = F.col("data_assinatura")
    return (d >= F.lit(dt.date(first_year, 1, 1))) & (d < F.lit(dt.date(last_year + 1, 1, 1)))


def _year() -> Column:
    return F.year("data_assinatura").cast("int")


def _with_type_name(df: DataFrame, star: Star, default: str = NOT_INFORMED) -> DataFrame:
    types = star.types.select("id_modalidade", F.col("nome_modalidade").alias("_tipo"))
    return df.join(types, "id_modalidade", "left").withColumn("modalidade", F.coalesce("_tipo", F.lit(default))).drop(
        "_tipo"
    )


def _sum_count(*extra: Column) -> list[Column]:
    return [F.count(F.lit(1)).alias("_n"), F.sum(_v()).alias("_s"), *extra]


def kpi_summary(star: Star) -> DataFrame:
    """One row over positive contracts: count, billions, mean ticket, distinct suppliers and buyers, date span."""
    agg = _positive(star.fact).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(_v()).alias("_s"),
        F.count_distinct("cnpj_contratada").alias("_f"),
        F.count_distinct("orgao_entidade_id").alias("_o"),
        F.min("data_assinatura").alias("data_inicio"),
        F.max("data_assinatura").alias("data_fim"),
    )
    some = F.col("_n") > 0
    return agg.select(
        F.col("_n").cast("bigint").alias("total_contratos"),
        billions(F.col("_s"), 2).alias("valor_total_bilhoes"),
        mean_2(F.col("_s"), F.col("_n")).alias("ticket_medio"),
        F.when(some, F.col("_f")).cast("bigint").alias("fornecedores_distintos"),
        F.when(some, F.col("_o")).cast("bigint").alias("orgaos_distintos"),
        "data_inicio",
        "data_fim",
    )


def yearly_by_type(star: Star, ano_inicio: int = 2021, ano_fim: int = 2026) -> DataFrame:
    """Count, billions and mean by signing year and contract type name."""
    rows = _positive(star.fact).where(_signed_between(ano_inicio, ano_fim))
    per_id = rows.groupBy(_year().alias("ano"), "id_modalidade").agg(*_sum_count())
    named = _with_type_name(per_id, star)
    out = named.groupBy("ano", "modalidade").agg(F.sum("_n").alias("_n"), F.sum("_s").alias("_s"))
    return out.select(
        "ano",
        "modalidade",
        F.col("_n").cast("bigint").alias("qtd_contratos"),
        billions(F.col("_s"), 4).alias("valor_bilhoes"),
        mean_2(F.col("_s"), F.col("_n")).alias("valor_medio"),
    ).orderBy(F.col("ano"), F.col("valor_bilhoes").desc(), F.col("modalidade"))


def top_buyers(star: Star, n: int = 10) -> DataFrame:
    """Top n buyer ids by positive value, with stored name and unit."""
    _check("n", n, 1, 100)
    per_id = _positive(star.fact).groupBy("orgao_entidade_id").agg(*_sum_count())
    ranked = per_id.select(
        "orgao_entidade_id",
        "_n",
        "_s",
        billions(F.col("_s"), 4).alias("valor_bilhoes"),
    ).orderBy(F.col("valor_bilhoes").desc(), F.col("orgao_entidade_id").asc_nulls_last()).limit(n)
    named = ranked.join(star.buyers, "orgao_entidade_id", "left")
    return named.select(
        F.coalesce("nome_orgao", "orgao_entidade_id").alias("orgao"),
        F.coalesce("nome_unidade", F.lit("")).alias("unidade"),
        F.col("_n").cast("bigint").alias("qtd_contratos"),
        "valor_bilhoes",
        mean_2(F.col("_s"), F.col("_n")).alias("ticket_medio"),
        "orgao_entidade_id",
    ).orderBy(F.col("valor_bilhoes").desc(), F.col("orgao_entidade_id").asc_nulls_last()).drop("orgao_entidade_id")


def supplier_pareto(star: Star, n: int = 20) -> DataFrame:
    """Top n supplier ids by positive value with the cumulative share of the top-n total.

    Tied totals share one cumulative share (a RANGE frame); the tie-break
    only orders the rank.
    """
    _check("n", n, 5, 100)
    per_id = _positive(star.fact).groupBy("cnpj_contratada").agg(*_sum_count())
    order = [F.col("_s").desc(), F.col("cnpj_contratada").asc_nulls_last()]
    top = per_id.orderBy(*order).limit(n)
    whole = Window.partitionBy(F.lit(0))
    running = Window.partitionBy(F.lit(0)).orderBy(F.col("_s").desc()).rangeBetween(Window.unboundedPreceding, 0)
    ranked = top.select(
        "*",
        F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*order)).alias("rank"),
        F.sum("_s").over(running).alias("_acc"),
        F.sum("_s").over(whole).alias("_tot"),
    )
    named = ranked.join(star.suppliers.select("cnpj_contratada", "nome_contratada"), "cnpj_contratada", "left")
    return named.select(
        F.col("rank").cast("int"),
        F.coalesce("nome_contratada", "cnpj_contratada").alias("nome"),
        "cnpj_contratada",
        F.col("_n").cast("bigint").alias("qtd"),
        millions(F.col("_s"), 2).alias("valor_milhoes"),
        round_ratio(F.col("_acc") * 100, F.col("_tot"), 2).alias("pct_acumulado"),
    ).orderBy("rank")


def monthly_seasonality(star: Star, ano_inicio: int = 2021, ano_fim: int = 2025) -> DataFrame:
    """Count, millions and mean per signing year and month."""
    rows = _positive(star.fact).where(_signed_between(ano_inicio, ano_fim))
    out = rows.groupBy(_year().alias("ano"), F.month("data_assinatura").cast("int").alias("mes")).agg(*_sum_count())
    return out.select(
        "ano",
        "mes",
        F.col("_n").cast("bigint").alias("qtd_contratos"),
        millions(F.col("_s"), 2).alias("valor_milhoes"),
        mean_2(F.col("_s"), F.col("_n")).alias("valor_medio"),
    ).orderBy("ano", "mes")


def active_commitments(star: Star, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per signing year: all positive dated contracts and those still in force after as_of."""
    active = F.col("data_vigencia_fim") > F.lit(as_of)
    rows = _positive(star.fact).where(F.col("data_assinatura").isNotNull())
    out = rows.groupBy(_year().alias("ano")).agg(
        *_sum_count(F.count_if(active).alias("_na"), F.sum(F.when(active, _v())).alias("_sa"))
    )
    return out.select(
        "ano",
        F.col("_n").cast("bigint").alias("qtd_total"),
        billions(F.col("_s"), 4).alias("valor_bilhoes"),
        F.col("_na").cast("bigint").alias("contratos_ativos"),
        F.coalesce(billions(F.col("_sa"), 4), F.lit(0.0)).alias("valor_ativo_bilhoes"),
    ).orderBy(F.col("ano").desc())


def _name_matches(col: str, patterns: Sequence[str]) -> Column:
    cond = None
    for p in patterns:
        part = F.col(col).ilike(f"%{like_escape_backslash(p)}%")
        cond = part if cond is None else cond | part
    return cond


def education_buyers(star: Star, n: int = 20, patterns: Sequence[str] = EDUCATION_PATTERNS) -> DataFrame:
    """Top n education buyer names by positive value, with count, mean and first and last signing."""
    _check("n", n, 1, 200)
    buyers = star.buyers.where(_name_matches("nome_orgao", patterns)).select("orgao_entidade_id", "nome_orgao")
    per_id = _positive(star.fact).groupBy("orgao_entidade_id").agg(
        *_sum_count(F.min("data_assinatura").alias("_d0"), F.max("data_assinatura").alias("_d1"))
    )
    named = per_id.join(buyers, "orgao_entidade_id").groupBy("nome_orgao").agg(
        F.sum("_n").alias("_n"), F.sum("_s").alias("_s"), F.min("_d0").alias("primeiro_contrato"),
        F.max("_d1").alias("ultimo_contrato"),
    )
    return named.select(
        "nome_orgao",
        F.col("_n").cast("bigint").alias("qtd_contratos"),
        millions(F.col("_s"), 2).alias("valor_milhoes"),
        mean_2(F.col("_s"), F.col("_n")).alias("valor_medio"),
        "primeiro_contrato",
        "ultimo_contrato",
    ).orderBy(F.col("valor_milhoes").desc(), F.col("nome_orgao")).limit(n)


def _contract_listing(rows: DataFrame, star: Star, n: int) -> DataFrame:
    """The n largest contracts by value (ties by id_contrato), with type and supplier names added after the cut."""
    top = rows.orderBy(_v().desc(), F.col("id_contrato")).limit(n)
    top = _with_type_name(top, star)
    sup = star.suppliers.select("cnpj_contratada", F.col("nome_contratada").alias("fornecedor"))
    return top.join(sup, "cnpj_contratada", "left")


def buyer_top_contracts(star: Star, n: int = 100, phrase: str = "universidade de são paulo") -> DataFrame:
    """The n largest positive contracts of buyers whose name contains the phrase, ranked."""
    _check("n", n, 1, 500)
    buyers = star.buyers.where(_name_matches("nome_orgao", [phrase])).select("orgao_entidade_id", "nome_unidade")
    rows = _positive(star.fact).join(buyers, "orgao_entidade_id")
    listed = _contract_listing(rows, star, n)
    ranked = listed.withColumn(
        "ranking", F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(_v().desc(), F.col("id_contrato")))
    )
    return ranked.select(
        F.col("ranking").cast("int"),
        "nome_unidade",
        "id_contrato_pncp",
        "numero_contrato",
        "categoria_processo",
        "modalidade",
        "fornecedor",
        "data_assinatura",
        "data_vigencia_fim",
        "valor_global",
    ).orderBy("ranking")


def amendments(star: Star) -> DataFrame:
    """By signing year and type: contracts, those grown above a positive initial value, mean change in percent."""
    vi = F.col("valor_inicial")
    grown = (_v() > vi) & (vi > 0)
    change = F.when(vi > 0, ((_v() - vi) / vi * 100).cast("double"))
    rows = _positive(star.fact).where(F.col("data_assinatura").isNotNull())
    per_id = rows.groupBy(_year().alias("ano"), "id_modalidade").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(grown).alias("_g"), F.sum(change).alias("_cs"),
        F.count(change).alias("_cn"),
    )
    named = _with_type_name(per_id, star).groupBy("ano", "modalidade").agg(
        F.sum("_n").alias("_n"), F.sum("_g").alias("_g"), F.sum("_cs").alias("_cs"), F.sum("_cn").alias("_cn")
    )
    return named.select(
        "ano",
        "modalidade",
        F.col("_n").cast("bigint").alias("total"),
        F.col("_g").cast("bigint").alias("com_aditivo"),
        F.round(F.try_divide(F.col("_cs"), F.col("_cn")), 2).alias("variacao_media_pct"),
    ).orderBy(F.col("ano"), F.col("com_aditivo").desc(), F.col("modalidade"))


def publication_delay(star: Star, ano_inicio: int = 2021, ano_fim: int = 2026) -> DataFrame:
    """Per signing year: mean and maximum days to publication and the count over 20 days. No value filter."""
    delay = F.datediff("data_publicacao", "data_assinatura")
    rows = star.fact.where(
        F.col("data_publicacao").isNotNull() & _signed_between(ano_inicio, ano_fim)
    ).select(_year().alias("ano"), delay.alias("d")).where(F.col("d") >= 0)
    out = rows.groupBy("ano").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("d").alias("_sd"), F.max("d").alias("delay_maximo"),
        F.count_if(F.col("d") > 20).alias("publicacao_tardia"),
    )
    return out.select(
        "ano",
        F.col("_n").cast("bigint").alias("total"),
        round_ratio(F.col("_sd"), F.col("_n"), 1).alias("delay_medio"),
        F.col("delay_maximo").cast("int"),
        F.col("publicacao_tardia").cast("bigint"),
    ).orderBy("ano")


def _type_stats(star: Star) -> tuple[DataFrame, DataFrame]:
    rows = _with_type_name(_positive(star.fact), star)
    stats = rows.groupBy("modalidade").agg(
        *_sum_count(F.min(_v()).cast("double").alias("minimo"), F.max(_v()).cast("double").alias("maximo"))
    ).select(
        "modalidade",
        F.col("_n").cast("bigint").alias("qtd_contratos"),
        mean_2(F.col("_s"), F.col("_n")).alias("media"),
        "minimo",
        "maximo",
        billions(F.col("_s"), 2).alias("total_bilhoes"),
    )
    return rows, stats


def median_by_type(star: Star) -> DataFrame:
    """Per contract type: count, mean, exact median, extremes and billions of positive values."""
    rows, stats = _type_stats(star)
    med = exact_quantiles(rows, ["modalidade"], "valor_global", {"mediana": 0.5}).drop("n")
    return stats.join(med, "modalidade").select(
        "modalidade", "qtd_contratos", "media", "mediana", "minimo", "maximo", "total_bilhoes"
    ).orderBy(F.col("mediana").desc(), F.col("modalidade"))


def approx_median_by_type(star: Star, accuracy: int = 10000) -> DataFrame:
    """As median_by_type, with a mergeable approximate median (rank error about 1/accuracy)."""
    rows, stats = _type_stats(star)
    med = rows.groupBy("modalidade").agg(
        F.percentile_approx(_v().cast("double"), 0.5, accuracy).alias("mediana")
    )
    return stats.join(med, "modalidade").select(
        "modalidade", "qtd_contratos", "media", "mediana", "minimo", "maximo", "total_bilhoes"
    ).orderBy(F.col("mediana").desc(), F.col("modalidade"))


def contract_splitting(star: Star, min_contratos: int = 5) -> DataFrame:
    """Supplier, buyer name and collection month groups with many positive contracts; top 50 by count."""
    _check("min_contratos", min_contratos, 2, None)
    rows = _positive(star.fact).where(F.col("cnpj_contratada").isNotNull())
    per_key = rows.groupBy("cnpj_contratada", "orgao_entidade_id", F.col("ano_mes_coleta").alias("ano_mes")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(_v()).alias("_s")
    )
    named = per_key.join(star.suppliers.select("cnpj_contratada", "nome_contratada"), "cnpj_contratada", "left").join(
        star.buyers.select("orgao_entidade_id", "nome_orgao"), "orgao_entidade_id", "left"
    )
    groups = named.groupBy("cnpj_contratada", "nome_contratada", "nome_orgao", "ano_mes").agg(
        F.sum("_n").alias("_n"), F.sum("_s").alias("_s")
    )
    return groups.where(F.col("_n") >= min_contratos).select(
        "cnpj_contratada",
        "nome_contratada",
        "nome_orgao",
        "ano_mes",
        F.col("_n").cast("bigint").alias("qtd_contratos_mes"),
        F.col("_s").cast("decimal(38,2)").alias("valor_total_mes"),
    ).orderBy(
        F.col("qtd_contratos_mes").desc(),
        F.col("cnpj_contratada").asc_nulls_last(),
        F.col("nome_orgao").asc_nulls_last(),
        F.col("ano_mes").asc_nulls_last(),
    ).limit(50)


def ticket_by_category(star: Star, ano_inicio: int = 2021, ano_fim: int = 2026) -> DataFrame:
    """Per process category and signing year: count, mean ticket and billions of positive contracts."""
    rows = _positive(star.fact).where(F.col("categoria_processo").isNotNull() & _signed_between(ano_inicio, ano_fim))
    out = rows.groupBy(_year().alias("ano"), "categoria_processo").agg(*_sum_count())
    return out.select(
        "ano",
        "categoria_processo",
        F.col("_n").cast("bigint").alias("qtd"),
        mean_2(F.col("_s"), F.col("_n")).alias("ticket_medio"),
        billions(F.col("_s"), 2).alias("total_bilhoes"),
    ).orderBy("categoria_processo", "ano")


def buyer_root_concentration(star: Star, n: int = 15) -> DataFrame:
    """Top n (tax-id root, buyer name) pairs by positive value, with distinct suppliers."""
    _check("n", n, 5, 50)
    per_pair = _positive(star.fact).groupBy("orgao_entidade_id", "cnpj_contratada").agg(*_sum_count())
    named = per_pair.join(star.buyers.select("orgao_entidade_id", "nome_orgao"), "orgao_entidade_id")
    out = named.groupBy(F.substring("orgao_entidade_id", 1, 8).alias("cnpj_raiz"), "nome_orgao").agg(
        F.sum("_n").alias("_n"), F.sum("_s").alias("_s"), F.count_distinct("cnpj_contratada").alias("_f")
    )
    return out.select(
        "cnpj_raiz",
        "nome_orgao",
        F.col("_n").cast("bigint").alias("total_contratos"),
        billions(F.col("_s"), 2).alias("total_bilhoes"),
        F.col("_f").cast("bigint").alias("fornecedores_distintos"),
    ).orderBy(F.col("total_bilhoes").desc(), F.col("cnpj_raiz"), F.col("nome_orgao")).limit(n)


def _check_search(nome: str, n: int) -> None:
    if nome is None or len(nome) < 3:
        raise ValueError("nome must have at least 3 characters")
    _check("n", n, 1, 500)


def search_buyer(star: Star, nome: str, n: int = 50) -> DataFrame:
    """The n largest positive contracts of buyers whose name matches %nome%, case ignored."""
    _check_search(nome, n)
    buyers = star.buyers.where(F.col("nome_orgao").ilike(f"%{like_escape_backslash(nome)}%")).select(
        "orgao_entidade_id", "nome_orgao", "nome_unidade"
    )
    rows = _positive(star.fact).join(buyers, "orgao_entidade_id")
    listed = _contract_listing(rows, star, n)
    return listed.select(
        "nome_orgao",
        "nome_unidade",
        "id_contrato_pncp",
        "numero_contrato",
        "categoria_processo",
        "modalidade",
        "fornecedor",
        "data_assinatura",
        "valor_global",
        "id_contrato",
    ).orderBy(_v().desc(), F.col("id_contrato")).drop("id_contrato")


def search_supplier(star: Star, nome: str, n: int = 50) -> DataFrame:
    """The n largest positive contracts of suppliers whose name matches %nome%, case ignored."""
    _check_search(nome, n)
    sups = star.suppliers.where(F.col("nome_contratada").ilike(f"%{like_escape_backslash(nome)}%")).select(
        "cnpj_contratada", F.col("nome_contratada").alias("fornecedor")
    )
    rows = _positive(star.fact).join(sups, "cnpj_contratada")
    top = _with_type_name(rows.orderBy(_v().desc(), F.col("id_contrato")).limit(n), star)
    top = top.join(star.buyers.select("orgao_entidade_id", "nome_orgao"), "orgao_entidade_id", "left")
    return top.select(
        "fornecedor",
        "cnpj_contratada",
        "nome_orgao",
        "id_contrato_pncp",
        "categoria_processo",
        "modalidade",
        "data_assinatura",
        "valor_global",
        "id_contrato",
    ).orderBy(_v().desc(), F.col("id_contrato")).drop("id_contrato")


def named_metrics(star: Star, by: Sequence[str] = (), where: str | Column | None = None) -> DataFrame:
    """Six named measures over the facts, optionally grouped and filtered (for BI slicing)."""
    rows = star.fact
    if where is not None:
        rows = rows.where(F.expr(where) if isinstance(where, str) else where)
    keys = list(by)
    measures = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("bigint").alias("total_contratos"),
        F.sum(_v()).cast("decimal(38,2)").alias("valor_global_sum"),
        (F.sum(_v()) / F.count(_v())).cast("double").alias("valor_global_avg"),
        F.count_distinct("cnpj_contratada").cast("bigint").alias("fornecedores_distintos"),
        F.count_distinct("orgao_entidade_id").cast("bigint").alias("orgaos_distintos"),
    )
    med = exact_quantiles(rows, keys, "valor_global", {"valor_global_median": 0.5}).drop("n")
    if keys:
        joined = measures.join(med, [measures[k].eqNullSafe(med[k]) for k in keys], "left").select(
            measures["*"], med["valor_global_median"]
        )
    else:
        joined = measures.withColumn("_k", F.lit(0)).join(med.withColumn("_k", F.lit(0)), "_k", "left").drop("_k")
    return joined.select(
        *keys,
        "total_contratos",
        "valor_global_sum",
        "valor_global_avg",
        "valor_global_median",
        "fornecedores_distintos",
        "orgaos_distintos",
    )


def approx_distinct_by_year(star: Star, lg_config_k: int = 14) -> DataFrame:
    """Per signing year: exact positive count and HLL estimates of distinct suppliers and buyers.

    Sketches merge across tasks, so the distinct counts cost one pass and
    a few kilobytes per group whatever the cardinality.
    """
    rows = _positive(star.fact).where(F.col("data_assinatura").isNotNull())
    out = rows.groupBy(_year().alias("ano")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.hll_sketch_agg("cnpj_contratada", lg_config_k).alias("_hf"),
        F.hll_sketch_agg("orgao_entidade_id", lg_config_k).alias("_ho"),
    )
    return out.select(
        "ano",
        F.col("_n").cast("bigint").alias("qtd_contratos"),
        F.hll_sketch_estimate("_hf").cast("double").alias("fornecedores_aprox"),
        F.hll_sketch_estimate("_ho").cast("double").alias("orgaos_aprox"),
    ).orderBy("ano")


def supplier_concentration(star: Star, min_contratos: int = 1) -> DataFrame:
    """Per buyer and signing year: how concentrated positive spending is among company suppliers.

    hhi is the Herfindahl-Hirschman index, 10000 * sum of squared supplier
    shares (10000 when one supplier takes everything), rounded to 2 places;
    maior_pct is the largest supplier's share in percent. Shares are exact
    ratios of cent totals. Contracts without a company supplier are left out.
    """
    rows = _positive(star.fact).where(F.col("data_assinatura").isNotNull() & F.col("cnpj_contratada").isNotNull())
    cents = (F.sum(_v()) * 100).cast("decimal(38,0)")
    per_supplier = rows.groupBy("orgao_entidade_id", _year().alias("ano"), "cnpj_contratada").agg(
        F.count(F.lit(1)).alias("_n"), cents.alias("_c")
    )
    per_buyer = per_supplier.groupBy("orgao_entidade_id", "ano").agg(
        F.sum("_n").alias("_n"),
        F.count(F.lit(1)).alias("_f"),
        F.sum("_c").alias("_t"),
        F.sum(F.col("_c") * F.col("_c")).alias("_sq"),
        F.max("_c").alias("_top"),
    ).where(F.col("_n") >= min_contratos)
    named = per_buyer.join(star.buyers.select("orgao_entidade_id", "nome_orgao"), "orgao_entidade_id", "left")
    return named.select(
        "orgao_entidade_id",
        "nome_orgao",
        "ano",
        F.col("_n").cast("bigint").alias("qtd_contratos"),
        F.col("_f").cast("bigint").alias("n_fornecedores"),
        round_ratio(F.col("_sq") * 10000, F.col("_t") * F.col("_t"), 2).alias("hhi"),
        round_ratio(F.col("_top") * 100, F.col("_t"), 2).alias("maior_pct"),
    ).orderBy("orgao_entidade_id", "ano")
