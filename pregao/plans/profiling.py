"""Silver quality profile: overview, types, missing values, sentinels, value statistics.

"Filtered" rows are silver rows with 1 <= valor_global <= 1e10 (any year).
Each section is one aggregation over silver; column-wise sections compute
every column in a single pass and unpivot the one-row result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pregao.functions.dates import wall_time
from pregao.functions.money import exact_mean, exact_sum, round_ratio
from pregao.functions.text import strip_ws
from pregao.operators.quantiles import exact_median, exact_quantiles

SENTINEL_COLUMNS = ["valor_inicial", "valor_parcelas", "situacao_contrato_id", "modalidade_id"]
PERCENTILES = {"p1": 0.01, "p5": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95, "p99": 0.99}


def _filtered_cond() -> Column:
    return F.col("valor_global").between(1, 1e10)


def filtered(silver: DataFrame) -> DataFrame:
    return silver.where(_filtered_cond())


def profile_overview(silver: DataFrame) -> DataFrame:
    """Total, filtered and discarded rows, discarded share, first and last filtered signing month, months."""
    f = _filtered_cond()
    month = F.when(f, F.col("data_assinatura"))
    agg = silver.agg(
        F.count(F.lit(1)).alias("total_linhas"),
        F.count_if(f).alias("linhas_filtradas"),
        F.min(month).alias("_d0"),
        F.max(month).alias("_d1"),
        F.count_distinct("ano_mes_coleta").alias("meses"),
    )
    disc = F.col("total_linhas") - F.col("linhas_filtradas")
    return agg.select(
        F.col("total_linhas").cast("bigint"),
        F.col("linhas_filtradas").cast("bigint"),
        disc.cast("bigint").alias("descartadas"),
        round_ratio(disc * 100, F.col("total_linhas"), 2).alias("pct_descartadas"),
        F.date_format("_d0", "yyyy-MM").alias("primeiro_mes"),
        F.date_format("_d1", "yyyy-MM").alias("ultimo_mes"),
        F.col("meses").cast("bigint"),
    )


def column_types(silver: DataFrame) -> DataFrame:
    """Every silver column with its Spark SQL type name, in schema order."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(silver.schema.fields)]
    schema = T.StructType(
        [
            T.StructField("posicao", T.IntegerType()),
            T.StructField("coluna", T.StringType()),
            T.StructField("tipo", T.StringType()),
        ]
    )
    return silver.sparkSession.createDataFrame(rows, schema)


def _missing(c: str, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return F.col(c).isNull() | (strip_ws(F.col(c)) == "")
    return F.col(c).isNull()


def missing_profile(silver: DataFrame) -> DataFrame:
    """Null-or-blank count and share per column over all rows, descending, alert above 10%."""
    fields = silver.schema.fields
    agg = silver.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(_missing(f.name, f.dataType)).alias(f.name) for f in fields],
    )
    long = agg.unpivot(["_rows"], [f.name for f in fields], "coluna", "faltantes")
    order = F.create_map(*[x for i, f in enumerate(fields) for x in (F.lit(f.name), F.lit(i))])
    pct = round_ratio(F.col("faltantes") * 100, F.col("_rows"), 4)
    return long.select(
        "coluna",
        F.col("faltantes").cast("bigint"),
        pct.alias("pct"),
        (pct > 10).alias("alerta"),
        order[F.col("coluna")].alias("_ord"),
    ).orderBy(F.col("pct").desc(), "_ord").drop("_ord")


def sentinel_zero_profile(silver: DataFrame) -> DataFrame:
    """Zero-or-null counts and shares in the four columns where 0 means not informed."""
    agg = silver.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.coalesce(F.col(c), F.lit(0)) == 0).alias(c) for c in SENTINEL_COLUMNS],
    )
    long = agg.unpivot(["_rows"], SENTINEL_COLUMNS, "coluna", "zeros")
    pct = F.col("zeros") * 100.0 / F.col("_rows")
    return long.select("coluna", F.col("zeros").cast("bigint"), pct.alias("pct"), (pct > 50).alias("alerta"))


def describe_values(silver: DataFrame) -> DataFrame:
    """Count, billions, mean, sample deviation, extremes and seven exact percentiles of filtered values."""
    rows = filtered(silver)
    stats = rows.agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        (exact_sum(F.col("valor_global")) / 1e9).alias("soma_bilhoes"),
        exact_mean(F.col("valor_global")).alias("media"),
        F.stddev_samp("valor_global").alias("desvio"),
        F.min("valor_global").alias("minimo"),
        F.max("valor_global").alias("maximo"),
    ).withColumn("_k", F.lit(0))
    q = exact_quantiles(rows, [], "valor_global", PERCENTILES).drop("n").withColumn("_k", F.lit(0))
    return stats.join(q, "_k", "left").select(
        "n", "soma_bilhoes", "media", "desvio", "minimo", "maximo", *PERCENTILES
    )


def approx_value_percentiles(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact count and mergeable approximate percentiles of filtered values (rank error about 1/accuracy)."""
    rows = filtered(silver)
    probs = list(PERCENTILES.values())
    agg = rows.agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.percentile_approx("valor_global", probs, accuracy).alias("_q"),
    )
    return agg.select("n", *[F.col("_q")[i].alias(name) for i, name in enumerate(PERCENTILES)])


def yearly_profile(silver: DataFrame) -> DataFrame:
    """Per signing year of filtered dated rows: count, billions, mean and exact median."""
    rows = filtered(silver).where(F.col("data_assinatura").isNotNull()).withColumn(
        "ano", F.year("data_assinatura").cast("int")
    )
    stats = rows.groupBy("ano").agg(
        F.count(F.lit(1)).cast("bigint").alias("qtd"),
        (exact_sum(F.col("valor_global")) / 1e9).alias("bilhoes"),
        exact_mean(F.col("valor_global")).alias("media"),
    )
    med = exact_median(rows, ["ano"], "valor_global").drop("n")
    return stats.join(med, "ano").select("ano", "qtd", "bilhoes", "media", "mediana").orderBy("ano")


def top_types(silver: DataFrame, n: int = 10) -> DataFrame:
    """The n most frequent contract type names among filtered rows ('' is a group)."""
    per = filtered(silver).groupBy("modalidade_nome").agg(
        F.count(F.lit(1)).cast("bigint").alias("qtd"), (exact_sum(F.col("valor_global")) / 1e9).alias("bilhoes")
    )
    return per.orderBy(F.col("qtd").desc(), F.col("modalidade_nome")).limit(n)


DATE_ISSUE = "data_assinatura (fora de 2021-2026)"


def quality_issues(silver: DataFrame, missing: DataFrame | None = None) -> DataFrame:
    """Graded issues: columns with missing values, plus signing dates outside 2021 to 2026."""
    missing = missing if missing is not None else missing_profile(silver)
    level = (
        F.when(F.col("pct") > 30, F.lit("CRÍTICO")).when(F.col("pct") > 10, F.lit("ALTO")).otherwise(F.lit("BAIXO"))
    )
    cols = missing.where(F.col("pct") > 0).select(F.col("coluna").alias("problema"), "pct", level.alias("nivel"))
    d = F.col("data_assinatura")
    outside = _filtered_cond() & d.isNotNull() & (
        (d < wall_time(dt.datetime(2021, 1, 1))) | (d > wall_time(dt.datetime(2026, 12, 31)))
    )
    dates = silver.agg(F.count_if(outside).alias("_bad"), F.count(F.lit(1)).alias("_rows")).where(F.col("_bad") > 0)
    pct = F.col("_bad") * 100.0 / F.col("_rows")
    dates = dates.select(
        F.lit(DATE_ISSUE).alias("problema"),
        pct.alias("pct"),
        F.when(pct > 1, F.lit("ALTO")).otherwise(F.lit("BAIXO")).alias("nivel"),
    )
    return cols.unionByName(dates).orderBy(F.col("pct").desc(), "problema")


def silver_quality_report(silver: DataFrame) -> DataFrame:
    """Every profile section as one long table (secao, item, metrica, valor as text)."""
    def long(section: str, df: DataFrame, item: str | None) -> DataFrame:
        metrics = [c for c in df.columns if c != item]
        base = df.select(
            (F.col(item).cast("string") if item else F.lit("")).alias("item"),
            *[F.col(c).cast("string").alias(c) for c in metrics],
        )
        return base.unpivot(["item"], metrics, "metrica", "valor").select(
            F.lit(section).alias("secao"), "item", "metrica", "valor"
        )

    missing = missing_profile(silver)
    parts = [
        long("visao_geral", profile_overview(silver), None),
        long("tipos", column_types(silver), "coluna"),
        long("faltantes", missing, "coluna"),
        long("zeros", sentinel_zero_profile(silver), "coluna"),
        long("estatisticas", describe_values(silver), None),
        long("por_ano", yearly_profile(silver), "ano"),
        long("modalidades", top_types(silver), "modalidade_nome"),
        long("problemas", quality_issues(silver, missing), "problema"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
