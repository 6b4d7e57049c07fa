"""The update that runs after each collection: it loads new months, and months collected again since their load.

Silver is written and logged before the star, and each month's load is logged after
its data, so a run that stopped is simply run again: what it finished is no longer due.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pregao.functions.dates import parse_flexible_timestamp
from pregao.plans import star as G
from pregao.plans.incremental import SILVER_SCHEMA_WITH_LINEAGE, Warehouse, write_dims, write_facts, write_months
from pregao.plans.silver import DEFAULT_RUN_TS, silver_with_lineage
from pregao.session import checkpointed

PLAN_SCHEMA = (
    "ano_mes_coleta string, coletado_em timestamp_ntz, silver_em timestamp_ntz, gold_em timestamp_ntz, "
    "silver string, gold string, linhas_silver bigint, linhas_fato bigint"
)


def due_months(raw: DataFrame, manifests: DataFrame, loads: DataFrame) -> DataFrame:
    """The months (yyyyMM) that silver or the star lacks or has from an older collection, with the times that tell.

    silver and gold say why a layer is due: 'novo' if it never had the month, 'refeito' if
    what it has is out of date. A rebuilt month of silver is always due in the star.
    """
    month = F.regexp_replace(F.substring("arquivo", 1, 7), "_", "")
    collected = manifests.where("status = 'ok'").groupBy(month.alias("ano_mes_coleta")).agg(F.max(parse_flexible_timestamp(F.col("data_coleta"))).alias("coletado_em"))
    done = F.col("concluido_em").cast("timestamp_ntz")
    loaded = loads.groupBy("ano_mes_coleta").agg(*[F.max(F.when(F.col("camada") == layer, done)).alias(f"{layer}_em") for layer in ("silver", "gold")])
    months = raw.select(F.regexp_replace("mes_coleta", "_", "").alias("ano_mes_coleta")).distinct()
    silver = F.when(F.col("silver_em").isNull(), "novo").when(F.col("coletado_em") > F.col("silver_em"), "refeito")
    gold = F.when(F.col("gold_em").isNull(), "novo").when(F.col("silver").isNotNull() | (F.col("gold_em") < F.col("silver_em")), "refeito")
    # The tables joined have one row a month.
    joined = months.join(F.broadcast(collected), "ano_mes_coleta", "left").join(F.broadcast(loaded), "ano_mes_coleta", "left")
    return joined.withColumn("silver", silver).withColumn("gold", gold).where("silver is not null or gold is not null").orderBy("ano_mes_coleta")


def _written(warehouse: Warehouse, layer: str, months: list[str]) -> dict[str, int]:
    """Rows of the latest load of these months."""
    latest = warehouse.log().where((F.col("camada") == layer) & F.col("ano_mes_coleta").isin(months))
    return {r[0]: r[1] for r in latest.groupBy("ano_mes_coleta").agg(F.max_by("linhas", "carga")).collect()}


def nightly_update(
    raw: DataFrame,
    manifests: DataFrame,
    loads: DataFrame,
    stored_types: DataFrame,
    stored_buyers: DataFrame,
    stored_suppliers: DataFrame,
    warehouse: Warehouse,
    held: DataFrame | None = None,
    run_ts: dt.datetime = DEFAULT_RUN_TS,
) -> DataFrame:
    """Bring silver and the star up to date; one row for each month that was due, with what became of it.

    `loads` logs loads made outside the warehouse, and `held` is silver (with page and
    position) for their months. A month of which some facts point to keys that no
    month up to it has named is 'rejeitado': the star keeps its former facts, and the next
    run tries it again. Other months are read for the dimensions, but not written.
    """
    spark, logged = warehouse.spark, ["camada", "ano_mes_coleta", "concluido_em"]
    log = loads.select(*logged).unionByName(warehouse.log().select(*logged))
    # One row a month: the only rows that reach the Spark driver.
    plan = [r.asDict() for r in due_months(raw, manifests, log).collect()]
    rebuilt = [p["ano_mes_coleta"] for p in plan if p["silver"]]
    if rebuilt:
        chosen = raw.where(F.regexp_replace("mes_coleta", "_", "").isin(rebuilt))
        write_months(warehouse, "silver", "silver", silver_with_lineage(chosen, run_ts), rebuilt, run_ts, ["ano_mes_coleta", "id"], chosen)

    silver = warehouse.read_months("silver", "silver", SILVER_SCHEMA_WITH_LINEAGE)
    if held is not None:
        own = warehouse.current("silver").select("ano_mes_coleta")
        silver = silver.unionByName(held.select(*silver.columns).join(F.broadcast(own), "ano_mes_coleta", "left_anti").select(*silver.columns))
    due = [p["ano_mes_coleta"] for p in plan if p["gold"]]
    rejected = _load_star(silver, due, stored_types, stored_buyers, stored_suppliers, warehouse, run_ts) if due else set()

    in_silver, in_star = _written(warehouse, "silver", rebuilt), _written(warehouse, "gold", [m for m in due if m not in rejected])
    for p in plan:
        month = p["ano_mes_coleta"]
        p["gold"] = "rejeitado" if month in rejected else p["gold"]
        p["linhas_silver"], p["linhas_fato"] = in_silver.get(month, 0), in_star.get(month, 0)
    names = [field.split()[0] for field in PLAN_SCHEMA.split(", ")]
    return spark.createDataFrame([tuple(p[n] for n in names) for p in plan], PLAN_SCHEMA)


def _load_star(
    silver: DataFrame, due: list[str], types: DataFrame, buyers: DataFrame, suppliers: DataFrame, warehouse: Warehouse, run_ts: dt.datetime
) -> set[str]:
    """Load the due months into the star, except those with unresolved keys, which are returned."""
    # What the dimensions held before any month. Later keys count from the month that named them.
    before = G.stored_keys(G.dim_calendar(warehouse.spark), types, buyers, suppliers)
    types, buyers = warehouse.read_dim("dim_modalidades", types), warehouse.read_dim("dim_orgaos", buyers)
    suppliers, statuses = warehouse.read_dim("dim_fornecedores", suppliers), warehouse.read_dim("dim_situacoes", None)
    calendar = warehouse.read_dim("dim_tempo", None) or G.dim_calendar(warehouse.spark)
    keys = checkpointed(G.month_keys(silver))
    usage = keys.where(F.col("mes").isin(due)).withColumnRenamed("mes", "ano_mes_coleta")
    rejected = {r[0] for r in G.integrity_violations(usage, G.first_months(keys, before)).select("ano_mes_coleta").distinct().collect()}
    accepted = [m for m in due if m not in rejected]
    if accepted:
        known, new = silver.where(~F.col("ano_mes_coleta").isin(list(rejected))), silver.where(F.col("ano_mes_coleta").isin(accepted))
        write_dims(warehouse, {
            "dim_modalidades": G.dim_contract_type(known, types),
            "dim_situacoes": G.dim_status(known, statuses),
            "dim_orgaos": G.dim_buyer(known, buyers),
            "dim_fornecedores": G.dim_supplier(known, suppliers),
            "dim_tempo": G.dim_calendar_extend(calendar, G.fact_rows(new)),
            "chaves": G.first_months(keys.where(~F.col("mes").isin(list(rejected))), before),
        }, run_ts)
        write_facts(warehouse, G.fact_contracts(new, run_ts), accepted, run_ts)
    return rejected
