"""Exploration tables over silver: value distribution, top suppliers, series, correlations.

All start from the exploration base: dated contracts with a value in
[1, 1e10] signed from 2021 to the as_of year.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pregao.functions.dates import wall_time
from pregao.functions.money import exact_sum
from pregao.operators.quantiles import box_stats, exact_median

DEFAULT_AS_OF = dt.date(2026, 3, 21)
BINS = 80


def exploration_base(silver: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Silver rows kept for exploration, with signing year and month start."""
    d = F.col("data_assinatura")
    rows = silver.where(
        d.isNotNull()
        & F.col("valor_global").between(1, 1e10)
        & (d >= wall_time(dt.datetime(2021, 1, 1)))
        & (d < wall_time(dt.datetime(as_of.year + 1, 1, 1)))
    )
    return rows.withColumns(
        {"ano": F.year(d).cast("int"), "mes_ano": F.trunc(F.to_date(d), "month")}
    )


def _log_value() -> Column:
    return F.log10(F.greatest(F.col("valor_global"), F.lit(1.0)))


def log_boxplot_by_year(base: DataFrame) -> DataFrame:
    """Per year: box statistics of log10(value), plus the median raw value."""
    logged = base.select("ano", "valor_global", _log_value().alias("_x"))
    boxes = box_stats(logged, ["ano"], "_x")
    med = exact_median(logged, ["ano"], "valor_global", "mediana_valor").drop("n")
    return boxes.join(med, "ano").orderBy("ano")


def log_histogram(base: DataFrame, bins: int = BINS) -> DataFrame:
    """Equal-width bins of log10(value) between its minimum and maximum; empty bins included.

    The bounds are one aggregate row, joined to every row by a broadcast of
    that single row; a bin spine of `bins` rows gives the empty bins.
    """
    x = base.select(_log_value().alias("_x"))
    bounds = x.agg(F.min("_x").alias("_lo0"), F.max("_x").alias("_hi0")).where(F.col("_lo0").isNotNull())
    bounds = bounds.select(
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("_lo"),
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_hi0") + 0.5).otherwise(F.col("_hi0")).alias("_hi"),
    ).withColumn("_w", (F.col("_hi") - F.col("_lo")) / bins).withColumn("_k", F.lit(0))
    one = F.broadcast(bounds)
    guess = (F.floor((F.col("_x") - F.col("_lo")) / F.col("_w")) + 1).cast("int")
    def edge(k: Column) -> Column:
        return F.col("_lo") + (k - 1) * F.col("_w")

    b = F.when(F.col("_x") < edge(guess), guess - 1).when(F.col("_x") >= edge(guess + 1), guess + 1).otherwise(guess)
    b = F.least(F.greatest(b, F.lit(1)), F.lit(bins))
    counted = (
        x.withColumn("_k", F.lit(0)).join(one, "_k").select(b.alias("bin")).groupBy("bin").agg(
            F.count(F.lit(1)).alias("qtd")
        )
    )
    spine = base.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"), F.lit(0).alias("_k"))
    spine = spine.join(one, "_k")
    out = spine.join(counted, "bin", "left").select(
        "bin",
        (F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias("limite_inferior"),
        (F.col("_lo") + F.col("bin") * F.col("_w")).alias("limite_superior"),
        F.coalesce("qtd", F.lit(0)).cast("bigint").alias("qtd"),
    )
    return out.orderBy("bin")


def _cut_label(name: Column, n: int = 35) -> Column:
    return F.when(F.length(name) <= n, name).otherwise(F.concat(F.substring(name, 1, n), F.lit("…")))


def top_suppliers_dual(base: DataFrame, n: int = 20) -> DataFrame:
    """Top n supplier names by total value and by contract count (individuals included)."""
    per_name = base.where(F.col("nome_contratada") != "").groupBy("nome_contratada").agg(
        exact_sum(F.col("valor_global")).alias("valor_total"), F.count(F.lit(1)).alias("n_contratos")
    )

    def ranking(criterio: str, key: str) -> DataFrame:
        order = [F.col(key).desc(), F.col("nome_contratada")]
        top = per_name.orderBy(*order).limit(n)
        return top.select(
            F.lit(criterio).alias("criterio"),
            F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*order)).cast("int").alias("posicao"),
            _cut_label(F.col("nome_contratada")).alias("nome"),
            "valor_total",
            F.col("n_contratos").cast("bigint"),
        )

    return ranking("valor", "valor_total").unionByName(ranking("qtd", "n_contratos"))


def monthly_series(base: DataFrame) -> DataFrame:
    """Sum and count of values per signing month; months without contracts are absent."""
    return base.groupBy("mes_ano").agg(
        exact_sum(F.col("valor_global")).alias("valor_total"), F.count(F.lit(1)).cast("bigint").alias("n_contratos")
    ).orderBy("mes_ano")


CORRELATION_VARIABLES = ["valor_global", "log_valor", "mes", "trimestre", "ano_num"]


def correlation_matrix(base: DataFrame) -> DataFrame:
    """Sample Pearson correlations of the ten variable pairs below the diagonal, in one pass.

    NULL when a variable is constant or there are fewer than two rows.
    """
    d = F.col("data_assinatura")
    vals = base.select(
        F.col("valor_global").alias("valor_global"),
        _log_value().alias("log_valor"),
        F.month(d).cast("double").alias("mes"),
        F.quarter(d).cast("double").alias("trimestre"),
        F.year(d).cast("double").alias("ano_num"),
    )
    pairs = [
        (a, b)
        for i, a in enumerate(CORRELATION_VARIABLES)
        for b in CORRELATION_VARIABLES[:i]
    ]
    aggs = [
        F.try_divide(F.covar_samp(a, b), F.stddev_samp(a) * F.stddev_samp(b)).alias(f"{a}__{b}") for a, b in pairs
    ]
    wide = vals.agg(*aggs)
    long = wide.unpivot([], [f"{a}__{b}" for a, b in pairs], "_pair", "correlacao")
    return long.select(
        F.split("_pair", "__").getItem(0).alias("var_a"),
        F.split("_pair", "__").getItem(1).alias("var_b"),
        F.col("correlacao").cast("double"),
    )
