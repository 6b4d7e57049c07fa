"""Gold star schema: five dimensions, the fact table and the integrity check.

Dimension rule shared by contract types, statuses, buyers and suppliers:
within a collection month the first row per key (by the page and position
of its raw row) is the month's pick; across months the latest month wins,
and stored rows count as older than every month. Picks use row_number()
filters, which Spark limits per map task before shuffling, so a key that
holds a large share of the rows never piles up in one task.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pregao.functions.dates import bounded_date, wall_time
from pregao.functions.text import bounded_text
from pregao.operators.picks import keep_first
from pregao.operators.ranking import ranks_by_range
from pregao.plans.silver import DEFAULT_RUN_TS
from pregao.schemas import DATE_COLUMNS, FACT_COLUMNS

DEFAULT_LABEL = "pregao_loader"

# Portuguese month names, January to December, as stored in the calendar.
MONTH_NAMES = [
    "Janeiro", "Fevereiro", "Março", "Abril", "Maio", "Junho",
    "Julho", "Agosto", "Setembro", "Outubro", "Novembro", "Dezembro",
]

FIRST_IN_MONTH = ["pagina", "posicao"]


def _nonzero_int(c: Column) -> Column:
    return F.when(c != 0, c).try_cast("int")


# ---------------------------------------------------------------- calendar


def calendar_rows(dates: DataFrame, col: str = "id_data") -> DataFrame:
    """Calendar attributes of a column of dates."""
    d = F.col(col)
    return dates.select(
        d.alias("id_data"),
        F.dayofmonth(d).cast("smallint").alias("dia"),
        F.month(d).cast("smallint").alias("mes"),
        F.element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), F.month(d)).alias("nome_mes"),
        F.quarter(d).cast("smallint").alias("trimestre"),
        F.when(F.month(d) <= 6, 1).otherwise(2).cast("smallint").alias("semestre"),
        F.year(d).cast("smallint").alias("ano"),
        (F.weekday(d) >= 5).alias("is_fim_semana"),
    )


def dim_calendar(spark: SparkSession, first_year: int = 2021, last_year: int = 2030) -> DataFrame:
    """One row per day from January 1 of first_year to December 31 of last_year."""
    days = spark.range(1).select(
        F.explode(
            F.sequence(
                F.lit(dt.date(first_year, 1, 1)), F.lit(dt.date(last_year, 12, 31)), F.expr("INTERVAL 1 DAY")
            )
        ).alias("id_data")
    )
    return calendar_rows(days)


def fact_dates(fact: DataFrame) -> DataFrame:
    """Distinct non-null dates used by the four fact date columns."""
    return (
        fact.select(F.explode(F.array(*[F.col(c) for c in DATE_COLUMNS])).alias("id_data"))
        .where(F.col("id_data").isNotNull())
        .distinct()
    )


def dim_calendar_extend(calendar: DataFrame, fact: DataFrame) -> DataFrame:
    """The calendar plus every fact date it lacks, with the same attributes."""
    missing = fact_dates(fact).join(calendar.select("id_data"), "id_data", "left_anti")
    return calendar.unionByName(calendar_rows(missing))


# ---------------------------------------------------------------- dimensions


def _month_picks(silver: DataFrame, key: Column, values: dict[str, Column]) -> DataFrame:
    """The first row of each month per key, with its values; NULL keys skipped."""
    rows = silver.select(
        key.alias("_key"),
        F.col("ano_mes_coleta").alias("_mes"),
        "pagina",
        "posicao",
        *[v.alias(n) for n, v in values.items()],
    ).where(F.col("_key").isNotNull())
    return keep_first(rows, ["_key", "_mes"], FIRST_IN_MONTH)


def _latest(picks: DataFrame) -> DataFrame:
    return keep_first(picks, ["_key"], [F.col("_mes").desc()])


def _named_code_dim(silver: DataFrame, id_col: str, name_col: str, stored: DataFrame | None, key_name: str, value_name: str) -> DataFrame:
    key = F.when(F.col(id_col) != 0, F.col(id_col)).try_cast("int")
    picks = _month_picks(silver, key, {"_name": bounded_text(F.col(name_col), 100)})
    latest = _latest(picks.where(F.col("_name").isNotNull())).select(
        F.col("_key").alias(key_name), F.col("_name").alias(value_name)
    )
    if stored is None:
        return latest
    stored = stored.select(F.col(key_name).try_cast("int").alias(key_name), F.col(value_name))
    kept = stored.join(latest.select(key_name), key_name, "left_anti")
    return kept.unionByName(latest)


def dim_contract_type(silver: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Contract types: the latest month whose first row per id has a non-blank name wins."""
    return _named_code_dim(silver, "modalidade_id", "modalidade_nome", stored, "id_modalidade", "nome_modalidade")


def dim_status(silver: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Contract statuses, by the same rule as contract types."""
    return _named_code_dim(
        silver, "situacao_contrato_id", "situacao_contrato_nome", stored, "id_situacao", "nome_situacao"
    )


def dim_buyer(silver: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Buyers: the latest month's first row replaces name and unit, NULLs included."""
    picks = _month_picks(
        silver,
        bounded_text(F.col("orgao_entidade_id"), 50),
        {
            "nome_orgao": bounded_text(F.col("orgao_entidade_nome"), 255),
            "codigo_unidade": bounded_text(F.col("codigo_unidade"), 50),
            "nome_unidade": bounded_text(F.col("nome_unidade"), 255),
        },
    )
    latest = _latest(picks).select(
        F.col("_key").alias("orgao_entidade_id"), "nome_orgao", "codigo_unidade", "nome_unidade"
    )
    if stored is None:
        return latest
    kept = stored.select(*latest.columns).join(latest.select("orgao_entidade_id"), "orgao_entidade_id", "left_anti")
    return kept.unionByName(latest)


def dim_supplier(silver: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Company suppliers: names from the latest month; ni_fornecedor is insert-only."""
    picks = _month_picks(
        silver,
        bounded_text(F.col("cnpj_contratada"), 14),
        {
            "nome_contratada": bounded_text(F.col("nome_contratada"), 255),
            "nome_razao_social": bounded_text(F.col("nome_razao_social_fornecedor"), 255),
            "ni_fornecedor": bounded_text(F.col("ni_fornecedor"), 20),
        },
    )
    latest = _latest(picks).select(F.col("_key").alias("cnpj_contratada"), "nome_contratada", "nome_razao_social")
    earliest = keep_first(picks, ["_key"], [F.col("_mes").asc()]).select(
        F.col("_key").alias("cnpj_contratada"), "ni_fornecedor"
    )
    seen = latest.join(earliest, "cnpj_contratada")
    if stored is None:
        return seen
    stored = stored.select("cnpj_contratada", "nome_contratada", "nome_razao_social", "ni_fornecedor")
    kept = stored.join(seen.select("cnpj_contratada"), "cnpj_contratada", "left_anti")
    updated = seen.join(
        stored.select("cnpj_contratada", F.col("ni_fornecedor").alias("_stored_ni"), F.lit(True).alias("_in_store")),
        "cnpj_contratada",
        "left",
    ).fillna(False, ["_in_store"])
    updated = updated.select(
        "cnpj_contratada",
        "nome_contratada",
        "nome_razao_social",
        F.when(F.col("_in_store"), F.col("_stored_ni")).otherwise(F.col("ni_fornecedor")).alias("ni_fornecedor"),
    )
    return kept.unionByName(updated)


# ---------------------------------------------------------------- facts


def _foreign_keys() -> dict[str, Column]:
    """The fact columns that point to a dimension, from silver."""
    return {
        "orgao_entidade_id": bounded_text(F.col("orgao_entidade_id"), 50),
        "cnpj_contratada": bounded_text(F.col("cnpj_contratada"), 14),
        "id_modalidade": _nonzero_int(F.col("modalidade_id")),
        "id_situacao": _nonzero_int(F.col("situacao_contrato_id")),
        **{c: bounded_date(F.col(c)) for c in DATE_COLUMNS},
    }


def fact_rows(silver: DataFrame, run_ts: dt.datetime = DEFAULT_RUN_TS, label: str = DEFAULT_LABEL) -> DataFrame:
    """Fact columns of each silver row, before the surrogate key."""
    money = {c: F.round(F.col(c), 2).try_cast("decimal(18,2)") for c in ("valor_inicial", "valor_global", "valor_parcelas")}
    return silver.select(
        F.col("id").alias("_id_raw"),
        "pagina",
        "posicao",
        bounded_text(F.col("id"), 100).alias("id_contrato_pncp"),
        bounded_text(F.col("numero_contrato"), 100).alias("numero_contrato"),
        bounded_text(F.col("processo"), 100).alias("processo"),
        _nonzero_int(F.col("categoria_processo_id")).alias("categoria_processo_id"),
        bounded_text(F.col("categoria_processo_nome"), 100).alias("categoria_processo"),
        *[key.alias(c) for c, key in _foreign_keys().items()],
        *[v.alias(k) for k, v in money.items()],
        bounded_text(F.col("ano_mes_coleta"), 6).alias("ano_mes_coleta"),
        wall_time(run_ts).alias("data_carga"),
        F.lit(label).alias("usuario_ingestao"),
    )


def fact_contracts(silver: DataFrame, run_ts: dt.datetime = DEFAULT_RUN_TS, label: str = DEFAULT_LABEL) -> DataFrame:
    """Every silver row as a fact with id_contrato = yyyyMM * 10^9 + rank of its id in the month.

    silver must carry pagina and posicao (silver_with_lineage); they break
    ties between ids that only became equal after stripping. Silver is read
    for the ids first, so it should be a stored table. Each range of a month's
    ids comes out in one task, so a write by month makes few files.
    """
    rows = fact_rows(silver, run_ts, label).withColumn("_g", F.struct(F.col("ano_mes_coleta")))
    ranked = ranks_by_range(rows, "_id_raw", ["pagina", "posicao"])
    ranked = ranked.withColumn("id_contrato", F.col("ano_mes_coleta").cast("bigint") * F.lit(1_000_000_000) + F.col("_rank"))
    return ranked.select(*[F.col(n).cast(t).alias(n) if n == "id_contrato" else F.col(n) for n, t in FACT_COLUMNS])


def contract_summaries(fact: DataFrame) -> DataFrame:
    """Number and value of the facts by collection month, signing month, type and category, all and positive ones.

    A collection month's rows depend on its facts alone, so they can be kept and
    renewed with the month. Summing them gives the totals over any months.
    """
    value, positive = F.col("valor_global"), F.col("valor_global") > 0

    def total(amount: Column) -> Column:
        return F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(38,2)")

    return fact.groupBy(
        "ano_mes_coleta", F.year("data_assinatura").alias("ano"), F.month("data_assinatura").alias("mes"), "id_modalidade", "categoria_processo"
    ).agg(
        F.count(F.lit(1)).alias("contratos"), total(value).alias("valor_total"),
        F.count_if(positive).alias("contratos_positivos"), total(F.when(positive, value)).alias("valor_positivo"),
    )


# ---------------------------------------------------------------- integrity

_FK_COLUMNS = ["orgao_entidade_id", "cnpj_contratada", "id_modalidade", "id_situacao", *DATE_COLUMNS]


def month_keys(silver: DataFrame) -> DataFrame:
    """(mes, chave, valor, linhas, acrescenta): the foreign keys of each month's facts, in one pass over silver.

    linhas counts the facts that hold the key. acrescenta tells whether the month
    itself adds it to its dimension: types and statuses only if the month's first
    row with that id has a name, all others always.
    """
    named = {"id_modalidade": "modalidade_nome", "id_situacao": "situacao_contrato_nome"}
    pairs = F.array(*[
        F.struct(
            F.lit(c).alias("chave"), key.cast("string").alias("valor"),
            (bounded_text(F.col(named[c]), 100).isNotNull() if c in named else F.lit(True)).alias("_named"),
        )
        for c, key in _foreign_keys().items()
    ])
    place = F.col("pagina").cast("bigint") * (1 << 32) + F.col("posicao")
    rows = silver.select(F.col("ano_mes_coleta").alias("mes"), place.alias("_place"), F.inline(pairs)).where(F.col("valor").isNotNull())
    return rows.groupBy("mes", "chave", "valor").agg(F.count(F.lit(1)).alias("linhas"), F.min_by("_named", "_place").alias("acrescenta"))


def first_months(added: DataFrame, before: DataFrame | None = None) -> DataFrame:
    """(chave, valor, desde): the first month from which each key is in its dimension.

    `added` is month_keys of the months that load; `before` has such rows of the
    star as it was.
    """
    found = added.where("acrescenta").select("chave", "valor", F.col("mes").alias("desde"))
    if before is not None:
        found = found.unionByName(before)
    return found.groupBy("chave", "valor").agg(F.min("desde").alias("desde"))


def stored_keys(
    calendar: DataFrame | None,
    stored_types: DataFrame | None = None,
    stored_buyers: DataFrame | None = None,
    stored_suppliers: DataFrame | None = None,
    stored_statuses: DataFrame | None = None,
) -> DataFrame | None:
    """(chave, valor, desde) of keys the dimensions hold before any month loads; desde is '000000'."""
    parts = []
    if stored_types is not None:
        parts.append(stored_types.select(F.lit("id_modalidade").alias("chave"), F.col("id_modalidade").cast("int").cast("string").alias("valor")))
    if stored_statuses is not None:
        parts.append(stored_statuses.select(F.lit("id_situacao").alias("chave"), F.col("id_situacao").cast("int").cast("string").alias("valor")))
    if stored_buyers is not None:
        parts.append(stored_buyers.select(F.lit("orgao_entidade_id").alias("chave"), F.col("orgao_entidade_id").alias("valor")))
    if stored_suppliers is not None:
        parts.append(stored_suppliers.select(F.lit("cnpj_contratada").alias("chave"), F.col("cnpj_contratada").alias("valor")))
    if calendar is not None:
        for c in DATE_COLUMNS:
            parts.append(calendar.select(F.lit(c).alias("chave"), F.col("id_data").cast("string").alias("valor")))
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("desde", F.lit("000000"))


def fact_key_usage(fact: DataFrame) -> DataFrame:
    """(ano_mes_coleta, chave, valor, linhas): non-null foreign key values per month, pre-aggregated."""
    pairs = F.array(*[F.struct(F.lit(c).alias("chave"), F.col(c).cast("string").alias("valor")) for c in _FK_COLUMNS])
    return (
        fact.select("ano_mes_coleta", F.inline(pairs))
        .where(F.col("valor").isNotNull())
        .groupBy("ano_mes_coleta", "chave", "valor")
        .agg(F.count(F.lit(1)).alias("linhas"))
    )


def integrity_violations(usage: DataFrame, key_months: DataFrame) -> DataFrame:
    """Per month and foreign key, fact rows whose value is not yet in its dimension."""
    joined = usage.join(key_months, ["chave", "valor"], "left")
    missing = F.col("desde").isNull() | (F.col("desde") > F.col("ano_mes_coleta"))
    return (
        joined.where(missing)
        .groupBy("ano_mes_coleta", "chave")
        .agg(F.sum("linhas").cast("bigint").alias("violacoes"))
    )


def integrity_check(
    silver: DataFrame,
    fact: DataFrame,
    calendar: DataFrame,
    stored_types: DataFrame | None = None,
    stored_buyers: DataFrame | None = None,
    stored_suppliers: DataFrame | None = None,
) -> DataFrame:
    """(ano_mes_coleta, chave, violacoes) for every month and key with unresolved fact rows."""
    keys = first_months(month_keys(silver), stored_keys(calendar, stored_types, stored_buyers, stored_suppliers))
    return integrity_violations(fact_key_usage(fact), keys)


# ---------------------------------------------------------------- the star


@dataclass
class Star:
    fact: DataFrame
    types: DataFrame
    statuses: DataFrame
    buyers: DataFrame
    suppliers: DataFrame
    calendar: DataFrame


def build_star(
    silver_lineage: DataFrame,
    stored_types: DataFrame | None = None,
    stored_buyers: DataFrame | None = None,
    stored_suppliers: DataFrame | None = None,
    run_ts: dt.datetime = DEFAULT_RUN_TS,
    label: str = DEFAULT_LABEL,
) -> Star:
    """The whole star over every month of silver (with page and position lineage)."""
    spark = silver_lineage.sparkSession
    fact = fact_contracts(silver_lineage, run_ts, label)
    return Star(
        fact=fact,
        types=dim_contract_type(silver_lineage, stored_types),
        statuses=dim_status(silver_lineage),
        buyers=dim_buyer(silver_lineage, stored_buyers),
        suppliers=dim_supplier(silver_lineage, stored_suppliers),
        calendar=dim_calendar_extend(dim_calendar(spark), fact),
    )
