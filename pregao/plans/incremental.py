"""Month bookkeeping and incremental loads.

The unit of incremental work is the collection month. Tables written by a
run live under a warehouse folder:

  silver/ano_mes_coleta=YYYYMM/carga=<run>/     silver rows of a month
  fato_contratos/ano_mes_coleta=YYYYMM/carga=<run>/   fact rows of a month
  dims/<table>/carga=<run>/                       a whole dimension version
  dims/chaves/carga=<run>/                        index of the dimensions' keys with the month each first appeared
  resumos/ano_mes_coleta=YYYYMM/carga=<run>/      summaries of a month's facts
  auditoria/carga=<run>/                          rows read, dropped and written per silver month
  cargas/                                         load log, appended

Data lands under a new carga folder first; the load log row that names it
is appended last. Readers take, per month or table, the latest logged
carga, so a run that stops midway leaves nothing visible, a rerun is
idempotent, and replacing a month (even by an empty one) needs no delete.
A carga's name starts with its number, one more than the highest logged so
far, so loads have a true order whatever the clocks say. One run at a time
writes to a warehouse.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pregao.functions.dates import wall_time
from pregao.plans import star as G
from pregao.plans.raw import page_record_count
from pregao.plans.silver import DEFAULT_RUN_TS, audit_of_load, silver_with_lineage
from pregao.schemas import FACT_SCHEMA, SILVER_COLUMNS, SUMMARY_SCHEMA, struct_of
from pregao.session import checkpointed
from pregao.sources.store import path_exists, write_parquet

DEFAULT_AS_OF = dt.date(2026, 3, 21)
FIRST_MONTH = dt.date(2021, 1, 1)
REFRESH_WINDOW_MONTHS = 6

LOG_SCHEMA = T.StructType(
    [
        T.StructField("camada", T.StringType()),
        T.StructField("ano_mes_coleta", T.StringType()),
        T.StructField("carga", T.StringType()),
        T.StructField("concluido_em", T.TimestampNTZType()),
        T.StructField("linhas", T.LongType()),
    ]
)


def _yyyymm(mes_coleta: Column) -> Column:
    return F.regexp_replace(mes_coleta, "_", "")


# ---------------------------------------------------------------- months


def month_spine(spark: SparkSession, as_of: dt.date = DEFAULT_AS_OF, first: dt.date = FIRST_MONTH) -> DataFrame:
    """Every collection month from `first` to the month of as_of, with first and last day as yyyyMMdd."""
    start = dt.date(first.year, first.month, 1)
    end = dt.date(as_of.year, as_of.month, 1)
    months = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 MONTH"))).alias("_d")
    )
    return months.select(
        F.date_format("_d", "yyyy_MM").alias("mes_coleta"),
        F.year("_d").cast("int").alias("ano"),
        F.month("_d").cast("int").alias("mes"),
        F.date_format("_d", "yyyyMMdd").alias("data_inicial"),
        F.date_format(F.last_day("_d"), "yyyyMMdd").alias("data_final"),
    )


def refresh_plan(manifests: DataFrame, probes: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Which months to fetch: no readable ok manifest, or recent and the source reports more pages."""
    spark = manifests.sparkSession
    man = manifests.select(
        F.substring("arquivo", 1, 7).alias("mes_coleta"), "status", "total_paginas"
    ).groupBy("mes_coleta").agg(
        F.max(F.when(F.col("status") == "ok", F.col("total_paginas"))).alias("manifest_paginas"),
        F.bool_or(F.col("status") == "ok").alias("_ok"),
    )
    src = (
        probes.where((F.col("http_status") == 200) & F.col("totalPaginas").isNotNull())
        .groupBy("mes_coleta")
        .agg(F.max_by("totalPaginas", "consultado_em").alias("fonte_paginas"))
    )
    spine = month_spine(spark, as_of)
    age = F.lit(as_of.year * 12 + as_of.month) - (F.col("ano") * 12 + F.col("mes"))
    joined = spine.join(F.broadcast(man), "mes_coleta", "left").join(F.broadcast(src), "mes_coleta", "left")
    has_ok = F.coalesce(F.col("_ok"), F.lit(False))
    grown = (F.col("idade_meses") <= REFRESH_WINDOW_MONTHS) & (F.col("fonte_paginas") > F.col("manifest_paginas"))
    out = joined.select(
        "mes_coleta",
        age.cast("int").alias("idade_meses"),
        F.col("manifest_paginas").cast("int"),
        F.col("fonte_paginas").cast("int"),
        has_ok.alias("_has_ok"),
    )
    return out.select(
        "mes_coleta",
        "idade_meses",
        "manifest_paginas",
        "fonte_paginas",
        (~F.col("_has_ok") | F.coalesce(grown, F.lit(False))).alias("buscar"),
        F.when(~F.col("_has_ok"), F.lit("sem_manifesto")).when(F.coalesce(grown, F.lit(False)), F.lit("mais_paginas")).alias(
            "motivo"
        ),
    ).orderBy("mes_coleta")


def page_flags() -> list[Column]:
    """From a page's text: its number of records, and whether it is empty or unreadable."""
    n = page_record_count(F.col("conteudo"))
    blank = F.trim(F.col("conteudo")) == ""
    return [
        F.coalesce(n, F.lit(0)).cast("bigint").alias("registros"),
        ((n == 0) | (n.isNull() & blank)).alias("vazia"),
        (n.isNull() & ~blank).alias("ilegivel"),
    ]


def page_status(pages: DataFrame) -> DataFrame:
    """Per landed file: records in it, and whether it is empty or unreadable."""
    return pages.select("arquivo", "mes_coleta", "gravado_em", *page_flags())


def manifest_from_status(status: DataFrame) -> DataFrame:
    """Fold per-file statuses into one manifest row per collection month."""
    agg = status.groupBy("mes_coleta").agg(
        F.count(F.lit(1)).alias("paginas"),
        F.sum("registros").alias("registros"),
        F.count_if("vazia").alias("paginas_vazias"),
        F.count_if("ilegivel").alias("paginas_ilegiveis"),
        F.max("gravado_em").alias("coletado_em"),
    )
    return agg.select(
        "mes_coleta",
        F.substring("mes_coleta", 1, 4).cast("int").alias("ano"),
        F.substring("mes_coleta", 6, 2).cast("int").alias("mes"),
        F.when(F.col("paginas_ilegiveis") == 0, F.lit("ok")).otherwise(F.lit("falha")).alias("status"),
        F.col("paginas").cast("bigint"),
        F.col("registros").cast("bigint"),
        F.col("paginas_vazias").cast("bigint"),
        F.col("paginas_ilegiveis").cast("bigint"),
        F.col("coletado_em").cast("timestamp_ntz"),
    )


def ingest_manifest(pages: DataFrame) -> DataFrame:
    """Per collection month: pages, records, empty and unreadable pages, last write, ok only when all readable."""
    return manifest_from_status(page_status(pages)).orderBy("mes_coleta")


def pending_months(raw: DataFrame, loads: DataFrame, camada: str = "silver") -> DataFrame:
    """Collection months (yyyyMM) present in raw records that the load log has no row for in this layer."""
    months = raw.select(_yyyymm(F.col("mes_coleta")).alias("ano_mes_coleta")).distinct()
    done = loads.where(F.col("camada") == camada).select("ano_mes_coleta").distinct()
    return months.join(done, "ano_mes_coleta", "left_anti").orderBy("ano_mes_coleta")


# ---------------------------------------------------------------- warehouse


class Warehouse:
    """The folder a pipeline writes silver, gold and its load log to."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def _read(self, schema: T.StructType, *parts: str) -> DataFrame | None:
        """The Parquet table at a path under the root, or None when nothing was written there yet."""
        if not path_exists(self.spark, self.path(*parts)):
            return None
        return self.spark.read.schema(schema).parquet(self.path(*parts))

    def log(self) -> DataFrame:
        rows = self._read(LOG_SCHEMA, "cargas")
        return rows if rows is not None else self.spark.createDataFrame([], LOG_SCHEMA)

    def append_log(self, rows: DataFrame) -> None:
        rows.select(*[f.name for f in LOG_SCHEMA.fields]).coalesce(1).write.mode("append").parquet(self.path("cargas"))

    def current(self, camada: str) -> DataFrame:
        """(ano_mes_coleta, carga) of the latest logged load per month of a layer."""
        log = self.log().where(F.col("camada") == camada)
        return log.groupBy("ano_mes_coleta").agg(F.max("carga").alias("carga"))

    def new_carga(self) -> str:
        """The name of the next load, after all logged ones."""
        last = self.log().agg(F.max("carga")).first()[0]
        return f"{int(last.split('-')[0]) + 1 if last else 1:012d}-{uuid.uuid4().hex[:8]}"

    def read_months(self, camada: str, table: str, schema: T.StructType, skip_unreadable: bool = False) -> DataFrame:
        """Rows of the current carga of every logged month of a month-partitioned table.

        A damaged file is an error unless skip_unreadable is set.
        """
        full = T.StructType(list(schema.fields) + [T.StructField("carga", T.StringType())])
        cols = [f.name for f in schema.fields]
        rows = self._read(full, table)
        if rows is None:
            return self.spark.createDataFrame([], schema)
        if skip_unreadable:
            rows = self.spark.read.schema(full).option("ignoreCorruptFiles", "true").parquet(self.path(table))
        cur = self.current(camada)
        # The load log has one row per month and layer, so the current-load table is small.
        return rows.join(F.broadcast(cur), ["ano_mes_coleta", "carga"], "left_semi").select(*cols)

    def audit(self) -> DataFrame:
        """Per silver month, what its current load read, dropped as repeated or over the cap, and wrote."""
        schema = struct_of([("ano_mes_coleta", "string"), *[(c, "bigint") for c in ("lidos", "duplicados", "acima_teto", "gravados")], ("carga", "string")])
        rows = self._read(schema, "auditoria")
        if rows is None:
            return self.spark.createDataFrame([], schema).drop("carga")
        return rows.join(F.broadcast(self.current("silver")), ["ano_mes_coleta", "carga"], "left_semi").drop("carga")

    def read_dim(self, name: str, fallback: DataFrame | None) -> DataFrame | None:
        cur = self.current(f"dim:{name}").collect()
        if not cur:
            return fallback
        return self.spark.read.parquet(self.path("dims", name, f"carga={cur[0]['carga']}"))


SILVER_SCHEMA_WITH_LINEAGE = struct_of(SILVER_COLUMNS + [("pagina", "int"), ("posicao", "int")])


#: Most files that one load writes for a month.
FILES_A_MONTH = 16


def write_months(
    wh: Warehouse,
    table: str,
    camada: str,
    rows: DataFrame,
    months: list[str],
    run_ts: dt.datetime,
    cluster_by: list[str] | None = None,
    raw: DataFrame | None = None,
) -> str:
    """Write rows of the given months under a new carga, then log each month as done (empty months too).

    cluster_by names the month and further, nearly unique keys: rows are gathered by
    month and spread by the keys over at most FILES_A_MONTH files. Cutting ranges
    instead would compute the rows once more, to sample them. Logged row counts
    are read back from the files just written, not recomputed. Given the raw
    records of the months, an audit of them is kept with the load.
    """
    carga = wh.new_carga()
    spark = wh.spark
    if months:
        if cluster_by:
            month, *keys = cluster_by
            rows = rows.repartition(month, *([F.pmod(F.xxhash64(*keys), F.lit(FILES_A_MONTH))] if keys else []))
        tagged = rows.withColumn("carga", F.lit(carga))
        write_parquet(tagged, wh.path(table), ["ano_mes_coleta", "carga"], mode="append")
        written = spark.read.schema(tagged.schema).parquet(wh.path(table)).where(F.col("carga") == carga)
        counts = written.groupBy("ano_mes_coleta").agg(F.count(F.lit(1)).alias("linhas"))
        if raw is not None:
            write_parquet(audit_of_load(raw, counts), wh.path("auditoria", f"carga={carga}"))
        wanted = spark.createDataFrame([(m,) for m in months], "ano_mes_coleta string")
        log = wanted.join(counts, "ano_mes_coleta", "left").select(
            F.lit(camada).alias("camada"),
            "ano_mes_coleta",
            F.lit(carga).alias("carga"),
            wall_time(run_ts).alias("concluido_em"),
            F.coalesce("linhas", F.lit(0)).cast("bigint").alias("linhas"),
        )
        wh.append_log(log)
    return carga


def silver_incremental_build(
    raw: DataFrame, loads: DataFrame, warehouse: Warehouse, run_ts: dt.datetime = DEFAULT_RUN_TS
) -> DataFrame:
    """Clean and write only the months silver does not hold yet; return the rows written.

    Held months are those in the given load log or already logged in the
    warehouse. Only the month list reaches the Spark driver.
    """
    held = loads.where(F.col("camada") == "silver").select("ano_mes_coleta").unionByName(
        warehouse.log().where(F.col("camada") == "silver").select("ano_mes_coleta")
    )
    todo = [r[0] for r in pending_months(raw, held.withColumn("camada", F.lit("silver"))).collect()]
    if todo:
        pending = raw.where(_yyyymm(F.col("mes_coleta")).isin(todo))
        write_months(warehouse, "silver", "silver", silver_with_lineage(pending, run_ts), todo, run_ts, ["ano_mes_coleta", "id"], pending)
    written = warehouse.read_months("silver", "silver", SILVER_SCHEMA_WITH_LINEAGE)
    return written.where(F.col("ano_mes_coleta").isin(todo)).select(*[n for n, _ in SILVER_COLUMNS])


def read_silver(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """Read back a silver folder: the requested columns (NULL where a month file lacks one).

    Unreadable files are skipped. ano_mes_coleta stays text. Only each
    month's current load is read, so what no finished run has logged stays hidden.
    """
    cols = columns or [n for n, _ in SILVER_COLUMNS]
    types = dict(SILVER_COLUMNS)
    wh = Warehouse(spark, root)
    schema = T.StructType([f for f in SILVER_SCHEMA_WITH_LINEAGE.fields if f.name in set(cols) | {"ano_mes_coleta"}])
    rows = wh.read_months("silver", "silver", schema, skip_unreadable=True)
    return rows.select(*[F.col(c).cast(types[c]) for c in cols])


# ---------------------------------------------------------------- gold


def _accepted_months(req: DataFrame, contrib: DataFrame, months: list[str]) -> set[str]:
    """Months whose foreign keys all resolve when months load in order and rejected months add nothing.

    req: (mes, chave, valor) keys a month's facts need that neither the
    stored dimensions nor the month itself provide; contrib: (mes, chave,
    valor) months that add such keys. Both are small and stored; the loop converges in as many rounds as the longest chain of months
    depending on each other, usually one or two.
    """
    accepted = set(months)
    while True:
        acc = req.sparkSession.createDataFrame([(m,) for m in sorted(accepted)] or [("",)], "mes string")
        provided = contrib.join(F.broadcast(acc), "mes", "left_semi").groupBy("chave", "valor").agg(
            F.min("mes").alias("desde")
        )
        bad = (
            req.join(provided, ["chave", "valor"], "left")
            .where(F.col("desde").isNull() | (F.col("desde") >= F.col("mes")))
            .select("mes")
            .distinct()
        )
        rejected = {r[0] for r in bad.collect()}
        new = set(months) - rejected
        if new == accepted:
            return accepted
        accepted = new


def write_dims(warehouse: Warehouse, dims: dict[str, DataFrame], run_ts: dt.datetime = DEFAULT_RUN_TS) -> None:
    """Write new versions of whole dimensions, then log them together."""
    carga = warehouse.new_carga()
    for name, df in dims.items():
        write_parquet(df, warehouse.path("dims", name, f"carga={carga}"), mode="overwrite")
    warehouse.append_log(warehouse.spark.createDataFrame([(f"dim:{n}", "", carga, run_ts, None) for n in dims], LOG_SCHEMA))


def write_facts(warehouse: Warehouse, fact: DataFrame, months: list[str], run_ts: dt.datetime = DEFAULT_RUN_TS) -> None:
    """Write the facts of the given months, replacing earlier ones, and renew the months' summaries from what was written."""
    write_months(warehouse, "fato_contratos", "gold", fact, months, run_ts)
    renew_summaries(warehouse, warehouse.read_months("gold", "fato_contratos", FACT_SCHEMA), months, run_ts)


def renew_summaries(warehouse: Warehouse, fact: DataFrame, months: list[str], run_ts: dt.datetime = DEFAULT_RUN_TS) -> None:
    """Store the summaries of the given months; those of other months stay."""
    chosen = fact.where(F.col("ano_mes_coleta").isin(months))
    write_months(warehouse, "resumos", "resumos", G.contract_summaries(chosen), months, run_ts, ["ano_mes_coleta"])


def read_summaries(warehouse: Warehouse) -> DataFrame:
    return warehouse.read_months("resumos", "resumos", SUMMARY_SCHEMA)


def gold_incremental_load(
    silver_all: DataFrame,
    loads: DataFrame,
    stored_types: DataFrame,
    stored_buyers: DataFrame,
    stored_suppliers: DataFrame,
    warehouse: Warehouse,
    run_ts: dt.datetime = DEFAULT_RUN_TS,
    label: str = G.DEFAULT_LABEL,
) -> DataFrame:
    """Load pending silver months into the star; a month failing integrity is rejected whole.

    silver_all is the silver layer with the page and position of each raw
    row (silver_with_lineage). Months load in order on the star left by
    earlier accepted months. Dimensions and the calendar are written (as
    new versions) before the facts; the load log marks accepted months
    last. Returns the fact rows this run added.
    """
    spark = silver_all.sparkSession
    held = loads.where(F.col("camada") == "gold").select("ano_mes_coleta").unionByName(
        warehouse.log().where(F.col("camada") == "gold").select("ano_mes_coleta")
    )
    months_df = silver_all.select("ano_mes_coleta").distinct().join(held, "ano_mes_coleta", "left_anti")
    months = sorted(r[0] for r in months_df.collect())
    types0 = warehouse.read_dim("dim_modalidades", stored_types)
    buyers0 = warehouse.read_dim("dim_orgaos", stored_buyers)
    suppliers0 = warehouse.read_dim("dim_fornecedores", stored_suppliers)
    statuses0 = warehouse.read_dim("dim_situacoes", None)
    calendar0 = warehouse.read_dim("dim_tempo", None) or G.dim_calendar(spark)
    if not months:
        return spark.createDataFrame([], FACT_SCHEMA)
    sl = silver_all.where(F.col("ano_mes_coleta").isin(months))
    index = warehouse.read_dim("chaves", None) or G.stored_keys(calendar0, types0, buyers0, suppliers0, statuses0)
    keys = checkpointed(G.month_keys(sl))
    req = checkpointed(keys.where("not acrescenta").join(index, ["chave", "valor"], "left_anti"))
    contrib = checkpointed(keys.where("acrescenta").join(req.select("chave", "valor").distinct(), ["chave", "valor"], "left_semi"))
    accepted = sorted(_accepted_months(req, contrib, months))
    if accepted:
        sl_ok = sl.where(F.col("ano_mes_coleta").isin(accepted))
        fact_ok = G.fact_contracts(sl_ok, run_ts, label)
        dims = {
            "dim_modalidades": G.dim_contract_type(sl_ok, types0),
            "dim_situacoes": G.dim_status(sl_ok, statuses0),
            "dim_orgaos": G.dim_buyer(sl_ok, buyers0),
            "dim_fornecedores": G.dim_supplier(sl_ok, suppliers0),
            "dim_tempo": G.dim_calendar_extend(calendar0, G.fact_rows(sl_ok)),
            "chaves": G.first_months(keys.where(F.col("mes").isin(accepted)), index),
        }
        write_dims(warehouse, dims, run_ts)
        write_facts(warehouse, fact_ok, accepted, run_ts)
    return warehouse.read_months("gold", "fato_contratos", FACT_SCHEMA).where(F.col("ano_mes_coleta").isin(accepted))


def late_month_refresh(
    raw: DataFrame,
    stored_types: DataFrame,
    stored_buyers: DataFrame,
    stored_suppliers: DataFrame,
    warehouse: Warehouse,
    months: list[str] | None = None,
    run_ts: dt.datetime = DEFAULT_RUN_TS,
    label: str = G.DEFAULT_LABEL,
) -> DataFrame:
    """Re-process chosen months end to end, replacing their silver and fact rows.

    Default months: the seven most recent present in the raw records. A
    month left with no rows is logged with an empty load, which hides its
    old rows. Dimensions are rebuilt over all silver months and the calendar
    is extended before the new facts become visible. Returns the fact rows of
    the refreshed months.
    """
    spark = raw.sparkSession
    if months is None:
        recent = raw.select(_yyyymm(F.col("mes_coleta")).alias("m")).distinct().orderBy(F.col("m").desc()).limit(7)
        months = sorted(r[0] for r in recent.collect())
    chosen = raw.where(_yyyymm(F.col("mes_coleta")).isin(months))
    write_months(warehouse, "silver", "silver", silver_with_lineage(chosen, run_ts), months, run_ts, ["ano_mes_coleta", "id"], chosen)
    silver_now = warehouse.read_months("silver", "silver", SILVER_SCHEMA_WITH_LINEAGE)
    refreshed = silver_now.where(F.col("ano_mes_coleta").isin(months))
    fact = G.fact_contracts(refreshed, run_ts, label)
    calendar = warehouse.read_dim("dim_tempo", None) or G.dim_calendar(spark)
    dims = {
        "dim_tempo": G.dim_calendar_extend(calendar, G.fact_rows(refreshed)),
        "chaves": G.first_months(G.month_keys(silver_now), G.stored_keys(calendar, stored_types, stored_buyers, stored_suppliers)),
        "dim_modalidades": G.dim_contract_type(silver_now, stored_types),
        "dim_situacoes": G.dim_status(silver_now),
        "dim_orgaos": G.dim_buyer(silver_now, stored_buyers),
        "dim_fornecedores": G.dim_supplier(silver_now, stored_suppliers),
    }
    write_dims(warehouse, dims, run_ts)
    write_facts(warehouse, fact, months, run_ts)
    return warehouse.read_months("gold", "fato_contratos", FACT_SCHEMA).where(F.col("ano_mes_coleta").isin(months))
