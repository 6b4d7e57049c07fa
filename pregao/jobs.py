"""Runnable jobs: one function per query, each taking (spark, data folder).

A data folder holds the input tables as <name>.parquet. Each job reads the
tables it needs, derives silver and the star with Spark, and returns a lazy
DataFrame; the caller runs the action. Jobs that write (incremental loads,
streams) use a fresh folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from pregao.operators import rules
from pregao.plans import analytics as A
from pregao.plans import audits
from pregao.plans import charts as C
from pregao.plans import current as N
from pregao.plans import exploration as X
from pregao.plans import incremental as I
from pregao.plans import name_search as NS
from pregao.plans import nightly
from pregao.plans import profiling as P
from pregao.plans import validation as V
from pregao.plans import raw as R
from pregao.plans import silver as S
from pregao.plans import star as G
from pregao.schemas import FACT_SCHEMA, SILVER_COLUMNS
from pregao.session import new_run_dir
from pregao.sources.store import built_once, snapshot_key, write_parquet
from pregao.sources.tables import Inputs

STAR_INPUTS = ["contratos_bronze", "modalidades_gold", "orgaos_gold", "fornecedores_gold"]


def inputs(spark: SparkSession, folder: str) -> Inputs:
    return Inputs(spark, folder)


def _stored_silver(spark: SparkSession, folder: str) -> str:
    """Build silver once per snapshot of the raw records; returns the folder it is in."""

    def build(out: str) -> None:
        first = S.first_copies_of_stored(R.flatten_records(inputs(spark, folder).contratos_bronze))
        write_parquet(S.clean_first_copies(first), f"{out}/silver")

    return built_once(spark, "silver", snapshot_key(spark, folder, ["contratos_bronze"]), build)


def _stored_facts(spark: SparkSession, folder: str) -> str:
    """Build the fact table once per snapshot of the raw records; returns the folder it is in."""

    def build(out: str) -> None:
        write_parquet(G.fact_contracts(silver_lineage(spark, folder)), f"{out}/fato_contratos", ["ano_mes_coleta"])

    return built_once(spark, "facts", snapshot_key(spark, folder, ["contratos_bronze"]), build)


def _stored_dimensions(spark: SparkSession, folder: str) -> str:
    """Build the star's dimensions once per snapshot of their inputs; returns the folder they are in.

    Later jobs over the same inputs read the stored Parquet tables instead
    of deriving them again, as a deployed pipeline would.
    """

    def build(out: str) -> None:
        t = inputs(spark, folder)
        silver, fact = silver_lineage(spark, folder), fact_contracts(spark, folder)
        # Types and statuses hold one row per id of a small code list, so one file each; buyers and
        # suppliers grow with the data and keep their partitioning (adaptive execution merges small ones).
        # The distinct dates are gathered by parallel tasks; only the calendar itself, a row a day, goes to one file.
        writes = {
            "dim_modalidades": G.dim_contract_type(silver, t.modalidades_gold).coalesce(1),
            "dim_situacoes": G.dim_status(silver).coalesce(1),
            "dim_orgaos": G.dim_buyer(silver, t.orgaos_gold),
            "dim_fornecedores": G.dim_supplier(silver, t.fornecedores_gold),
            "dim_tempo": G.dim_calendar_extend(G.dim_calendar(spark), fact).repartition(1),
        }
        # They don't depend on each other: submit their jobs together.
        with ThreadPoolExecutor(max_workers=len(writes)) as pool:
            for done in [pool.submit(write_parquet, df, f"{out}/{name}") for name, df in writes.items()]:
                done.result()

    return built_once(spark, "dimensions", snapshot_key(spark, folder, STAR_INPUTS), build)


def silver_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rows with the page and position of their raw row (stored once per input snapshot)."""
    return spark.read.parquet(f"{_stored_silver(spark, folder)}/silver")


class StoredStar:
    """The gold star over all months. The facts, and the dimensions together, are built when a query first asks for them."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder

    def _dimension(self, name: str) -> DataFrame:
        return self._spark.read.parquet(f"{_stored_dimensions(self._spark, self._folder)}/{name}")

    fact = cached_property(lambda self: fact_contracts(self._spark, self._folder))
    types = cached_property(lambda self: self._dimension("dim_modalidades"))
    statuses = cached_property(lambda self: self._dimension("dim_situacoes"))
    buyers = cached_property(lambda self: self._dimension("dim_orgaos"))
    suppliers = cached_property(lambda self: self._dimension("dim_fornecedores"))
    calendar = cached_property(lambda self: self._dimension("dim_tempo"))


def star(spark: SparkSession, folder: str) -> StoredStar:
    """The gold star over all months, from the raw records and the stored dimensions."""
    return StoredStar(spark, folder)


def _stored_names(spark: SparkSession, folder: str) -> str:
    """Index the star's names once per snapshot of its inputs; returns the folder the index is in."""
    return built_once(spark, "names", snapshot_key(spark, folder, STAR_INPUTS), lambda out: NS.write_index(star(spark, folder), out))


# raw layer


def raw_page_scan(spark, folder):
    return R.raw_page_scan(inputs(spark, folder).paginas_bronze)


def flatten_records(spark, folder):
    return R.flatten_records(inputs(spark, folder).contratos_bronze)


def validation_view(spark, folder):
    return R.validation_view(inputs(spark, folder).contratos_bronze)


def recent_months_scan(spark, folder):
    return R.recent_months_scan(inputs(spark, folder).contratos_bronze, 3)


# silver layer


def dedup_keep_first(spark, folder):
    return S.dedup_keep_first(R.flatten_records(inputs(spark, folder).contratos_bronze))


def clean_strings(spark, folder):
    return S.clean_strings(S.dedup_keep_first(R.flatten_records(inputs(spark, folder).contratos_bronze)))


def _cleaned(spark, folder):
    return S.clean_strings(S.dedup_keep_first(R.flatten_records(inputs(spark, folder).contratos_bronze)))


def coerce_numbers(spark, folder):
    return S.coerce_numbers(_cleaned(spark, folder))


def parse_dates(spark, folder):
    return S.parse_dates(_cleaned(spark, folder))


def value_cap_filter(spark, folder):
    return S.value_cap_filter(S.coerce_numbers(_cleaned(spark, folder)))


def silver_contracts(spark, folder):
    return silver_lineage(spark, folder).select(*[n for n, _ in SILVER_COLUMNS])


def silver_from_page_files(spark, folder):
    return S.silver_contracts(R.raw_page_scan(inputs(spark, folder).paginas_bronze))


def load_audit(spark, folder):
    return S.load_audit(inputs(spark, folder).contratos_bronze)


def raw_null_profile(spark, folder):
    return S.raw_null_profile(inputs(spark, folder).contratos_bronze)


# star


def fact_contracts(spark, folder):
    return spark.read.schema(FACT_SCHEMA).parquet(f"{_stored_facts(spark, folder)}/fato_contratos").select(*FACT_SCHEMA.fieldNames())


def dim_contract_type(spark, folder):
    return G.dim_contract_type(silver_lineage(spark, folder), inputs(spark, folder).modalidades_gold)


def dim_status(spark, folder):
    return G.dim_status(silver_lineage(spark, folder))


def dim_buyer(spark, folder):
    return G.dim_buyer(silver_lineage(spark, folder), inputs(spark, folder).orgaos_gold)


def dim_supplier(spark, folder):
    return G.dim_supplier(silver_lineage(spark, folder), inputs(spark, folder).fornecedores_gold)


def dim_calendar_extend(spark, folder):
    return star(spark, folder).calendar


def integrity_check(spark, folder):
    t = inputs(spark, folder)
    return G.integrity_check(
        silver_lineage(spark, folder),
        star(spark, folder).fact,
        G.dim_calendar(spark),
        t.modalidades_gold,
        t.orgaos_gold,
        t.fornecedores_gold,
    )


# analytics


def kpi_summary(spark, folder):
    return A.kpi_summary(star(spark, folder))


def yearly_by_type(spark, folder):
    return A.yearly_by_type(star(spark, folder))


def top_buyers(spark, folder):
    return A.top_buyers(star(spark, folder))


def supplier_pareto(spark, folder):
    return A.supplier_pareto(star(spark, folder))


def monthly_seasonality(spark, folder):
    return A.monthly_seasonality(star(spark, folder))


def active_commitments(spark, folder):
    return A.active_commitments(star(spark, folder))


def education_buyers(spark, folder):
    return A.education_buyers(star(spark, folder))


def buyer_top_contracts(spark, folder):
    return A.buyer_top_contracts(star(spark, folder))


def amendments(spark, folder):
    return A.amendments(star(spark, folder))


def publication_delay(spark, folder):
    return A.publication_delay(star(spark, folder))


def median_by_type(spark, folder):
    return A.median_by_type(star(spark, folder))


def approx_median_by_type(spark, folder):
    return A.approx_median_by_type(star(spark, folder))


def approx_distinct_by_year(spark, folder):
    return A.approx_distinct_by_year(star(spark, folder))


def contract_splitting(spark, folder):
    return A.contract_splitting(star(spark, folder))


def ticket_by_category(spark, folder):
    return A.ticket_by_category(star(spark, folder))


def buyer_root_concentration(spark, folder):
    return A.buyer_root_concentration(star(spark, folder))


def search_buyer(spark, folder):
    return A.search_buyer(NS.narrowed(star(spark, folder), _stored_names(spark, folder), "buyers", "saúde"), "saúde")


def search_supplier(spark, folder):
    return A.search_supplier(NS.narrowed(star(spark, folder), _stored_names(spark, folder), "suppliers", "comercio"), "comercio")


def named_metrics(spark, folder):
    return A.named_metrics(star(spark, folder))


def approx_value_percentiles(spark, folder):
    return P.approx_value_percentiles(silver_contracts(spark, folder))


# chart tables


def type_year_pivot(spark, folder):
    return C.type_year_pivot(star(spark, folder))


def top_buyers_by_name(spark, folder):
    return C.top_buyers_by_name(star(spark, folder))


def pareto_by_name(spark, folder):
    return C.pareto_by_name(star(spark, folder))


def seasonality_all_values(spark, folder):
    return C.seasonality_all_values(star(spark, folder))


def boxplot_by_type(spark, folder):
    return C.boxplot_by_type(star(spark, folder))


def delay_distribution(spark, folder):
    return C.delay_distribution(star(spark, folder))


def buyer_top_suppliers(spark, folder):
    return C.buyer_top_suppliers(star(spark, folder))


def ticket_heatmap(spark, folder):
    return C.ticket_heatmap(star(spark, folder))


# exploration over silver


def exploration_base(spark, folder):
    return X.exploration_base(silver_contracts(spark, folder))


def log_boxplot_by_year(spark, folder):
    return X.log_boxplot_by_year(X.exploration_base(silver_contracts(spark, folder)))


def log_histogram(spark, folder):
    return X.log_histogram(X.exploration_base(silver_contracts(spark, folder)))


def top_suppliers_dual(spark, folder):
    return X.top_suppliers_dual(X.exploration_base(silver_contracts(spark, folder)))


def monthly_series(spark, folder):
    return X.monthly_series(X.exploration_base(silver_contracts(spark, folder)))


def correlation_matrix(spark, folder):
    return X.correlation_matrix(X.exploration_base(silver_contracts(spark, folder)))


# quality profile


def profile_overview(spark, folder):
    return P.profile_overview(silver_contracts(spark, folder))


def column_types(spark, folder):
    return P.column_types(silver_contracts(spark, folder))


def missing_profile(spark, folder):
    return P.missing_profile(silver_contracts(spark, folder))


def sentinel_zero_profile(spark, folder):
    return P.sentinel_zero_profile(silver_contracts(spark, folder))


def describe_values(spark, folder):
    return P.describe_values(silver_contracts(spark, folder))


def yearly_profile(spark, folder):
    return P.yearly_profile(silver_contracts(spark, folder))


def top_types(spark, folder):
    return P.top_types(silver_contracts(spark, folder))


def quality_issues(spark, folder):
    return P.quality_issues(silver_contracts(spark, folder))


def silver_quality_report(spark, folder):
    return P.silver_quality_report(silver_contracts(spark, folder))


# validation


def _view(spark, folder):
    return R.validation_view(inputs(spark, folder).contratos_bronze)


def expect_not_null(spark, folder):
    return rules.evaluate(_view(spark, folder), [rules.NotNull("numeroControlePNCP")])


def expect_regex(spark, folder):
    return rules.evaluate(_view(spark, folder), [rules.MatchRegex("orgaoEntidade_cnpj", regex=V.CNPJ_PATTERN)])


def expect_between(spark, folder):
    return rules.evaluate(_view(spark, folder), [rules.Between("valorGlobal", min_value=0, max_value=2e10)])


def expect_in_set(spark, folder):
    return rules.evaluate(_view(spark, folder), [rules.InSet("tipoPessoa", values=V.PERSON_TYPES)])


def expect_unique(spark, folder):
    return rules.evaluate(_view(spark, folder), [rules.Unique("numeroControlePNCP")])


def expect_column_exists(spark, folder):
    return rules.column_exists(_view(spark, folder), "niFornecedor")


def bronze_validation_lenient(spark, folder):
    return V.bronze_validation_lenient(inputs(spark, folder).contratos_bronze)


def bronze_validation_strict(spark, folder):
    return V.bronze_validation_strict(inputs(spark, folder).contratos_bronze)


def bronze_validation_fifteen_rules(spark, folder):
    return V.bronze_validation_fifteen_rules(inputs(spark, folder).contratos_bronze)


def bronze_quarantine(spark, folder):
    return V.bronze_quarantine(inputs(spark, folder).contratos_bronze, new_run_dir(spark, "quarantine"))


def validation_summary(spark, folder):
    raw = inputs(spark, folder).contratos_bronze
    return rules.summary(V.bronze_validation_lenient(raw), V.lenient_rows(raw))


def unexpected_values(spark, folder):
    raw = inputs(spark, folder).contratos_bronze
    rows = V.lenient_rows(raw)
    suite = V.lenient_rules()
    return rules.unexpected_values(rows, suite, rules.evaluate(rows, suite))


# bookkeeping and incremental loads


def ingest_manifest(spark, folder):
    return I.ingest_manifest(inputs(spark, folder).paginas_bronze)


def refresh_plan(spark, folder):
    t = inputs(spark, folder)
    return I.refresh_plan(t.manifestos, t.consultas_api)


def pending_months(spark, folder):
    t = inputs(spark, folder)
    return I.pending_months(t.contratos_bronze, t.carregamentos, "silver")


def _warehouse(spark, label):
    return I.Warehouse(spark, new_run_dir(spark, label))


def silver_incremental_build(spark, folder):
    t = inputs(spark, folder)
    return I.silver_incremental_build(t.contratos_bronze, t.carregamentos, _warehouse(spark, "silver"))


def silver_parquet_scan(spark, folder):
    t = inputs(spark, folder)
    wh = _warehouse(spark, "silver")
    I.silver_incremental_build(t.contratos_bronze, t.carregamentos, wh)
    return I.read_silver(spark, wh.root)


def gold_incremental_load(spark, folder):
    t = inputs(spark, folder)
    return I.gold_incremental_load(
        silver_lineage(spark, folder), t.carregamentos, t.modalidades_gold, t.orgaos_gold, t.fornecedores_gold,
        _warehouse(spark, "gold"),
    )


def contract_summaries(spark, folder):
    """Store the summaries of every collection month and read them back."""
    facts, wh = star(spark, folder).fact, _warehouse(spark, "summaries")
    I.renew_summaries(wh, facts, sorted(r[0] for r in facts.select("ano_mes_coleta").distinct().collect()))
    return I.read_summaries(wh)


def late_month_refresh(spark, folder):
    t = inputs(spark, folder)
    wh = _warehouse(spark, "refresh")
    none = t.carregamentos.where("false")
    I.silver_incremental_build(t.contratos_bronze, none, wh)
    held = wh.read_months("silver", "silver", I.SILVER_SCHEMA_WITH_LINEAGE)
    I.gold_incremental_load(held, none, t.modalidades_gold, t.orgaos_gold, t.fornecedores_gold, wh)
    return I.late_month_refresh(t.contratos_bronze, t.modalidades_gold, t.orgaos_gold, t.fornecedores_gold, wh)


def nightly_update(spark, folder):
    """Load what the log lacks or what was collected again since, into a fresh warehouse beside the logged loads."""
    t = inputs(spark, folder)
    return nightly.nightly_update(
        t.contratos_bronze, t.manifestos, t.carregamentos, t.modalidades_gold, t.orgaos_gold, t.fornecedores_gold,
        _warehouse(spark, "nightly"), held=silver_lineage(spark, folder),
    )


# audits


def star_sql(spark, folder):
    return audits.star_sql(star(spark, folder))


def contract_versions(spark, folder):
    return audits.contract_versions(silver_lineage(spark, folder))


def supplier_groups(spark, folder):
    return N.supplier_groups(silver_lineage(spark, folder))


def commitment_schedule(spark, folder):
    return N.commitment_schedule(silver_lineage(spark, folder))


def object_search(spark, folder):
    return N.object_search(silver_lineage(spark, folder))


def star_snapshot_by_month(spark, folder):
    """Facts and names as they stood after the last month of the load log."""
    t = inputs(spark, folder)
    return audits.facts_with_names(audits.star_as_of(
        star(spark, folder).fact, silver_lineage(spark, folder), t.carregamentos, t.modalidades_gold, t.orgaos_gold, t.fornecedores_gold,
    ))


def abnormal_values(spark, folder):
    return audits.abnormal_values(star(spark, folder))


def page_collection_check(spark, folder):
    t = inputs(spark, folder)
    return audits.page_collection_check(spark.read.parquet(f"{folder}/respostas_api.parquet"), t.contratos_bronze)


# streaming


def streaming_silver_ingest(spark, folder):
    from pregao.streaming import ingest

    root = new_run_dir(spark, "stream-silver")
    q = ingest.start_silver_ingest(ingest.read_raw_stream(spark, ingest.table_pattern(folder, "contratos_bronze")), root)
    q.awaitTermination()
    return ingest.read_ingested(spark, root)


def streaming_monthly_totals(spark, folder):
    from pregao.streaming import ingest

    root = new_run_dir(spark, "stream-totals")
    q = ingest.start_monthly_totals(ingest.read_raw_stream(spark, ingest.table_pattern(folder, "contratos_bronze")), root)
    q.awaitTermination()
    return ingest.read_monthly_totals(spark, root)


def streaming_page_manifest(spark, folder):
    from pregao.streaming import ingest

    root = new_run_dir(spark, "stream-manifest")
    q = ingest.start_page_manifest(ingest.read_page_stream(spark, ingest.table_pattern(folder, "paginas_bronze")), root)
    q.awaitTermination()
    return ingest.read_manifest(spark, root)


def analytics_api_workload(spark, folder):
    from pregao.plans import api

    return api.workload(star(spark, folder))


def bronze_month_collection(spark, folder):
    """Land the pages of the latest collection run by month and write the months' manifests."""
    from pregao.plans import collection

    return collection.land_collected(inputs(spark, folder).paginas_bronze, new_run_dir(spark, "collection"))


def supplier_concentration(spark, folder):
    return A.supplier_concentration(star(spark, folder))


def resumed_collection(spark, folder):
    """Collect only the months that the refresh plan selects, from the logged answers of the source."""
    from pregao.plans import collection

    t = inputs(spark, folder)
    answers = spark.read.parquet(f"{folder}/respostas_api.parquet")
    return collection.resume_collection(refresh_plan(spark, folder), answers, t.contratos_bronze, new_run_dir(spark, "collection"))
