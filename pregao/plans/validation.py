"""Rule suites over the raw validation view."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pregao.operators.rules import Between, ColumnExists, InSet, MatchRegex, NotNull, Rule, Unique, evaluate
from pregao.plans.raw import recent_months_scan, validation_columns, validation_view
from pregao.schemas import RAW_SCHEMA
from pregao.sources.store import write_parquet

CNPJ_PATTERN = r"^\d{14}$"
PERSON_TYPES = ("PJ", "PF")


def lenient_rules() -> list[Rule]:
    """Five rules with tolerances, for a long history of months."""
    return [
        NotNull("numeroControlePNCP"),
        MatchRegex("orgaoEntidade_cnpj", mostly=0.95, regex=CNPJ_PATTERN),
        Between("valorGlobal", mostly=0.99, min_value=0, max_value=2e10),
        InSet("tipoPessoa", values=PERSON_TYPES),
        Between("anoContrato", min_value=2020, max_value=2026),
    ]


def strict_rules() -> list[Rule]:
    """The five rules with tighter tolerances, for the latest months."""
    return [
        NotNull("numeroControlePNCP"),
        MatchRegex("orgaoEntidade_cnpj", mostly=0.98, regex=CNPJ_PATTERN),
        Between("valorGlobal", min_value=0, max_value=1e11),
        InSet("tipoPessoa", values=PERSON_TYPES),
        Between("anoContrato", min_value=2020, max_value=2026),
    ]


def fifteen_rules() -> list[Rule]:
    """Existence, not-null, uniqueness, range, pattern and domain rules over the extended view."""
    return [
        ColumnExists("niFornecedor"),
        NotNull("niFornecedor"),
        NotNull("numeroControlePNCP"),
        Unique("numeroControlePNCP"),
        NotNull("orgaoEntidade_cnpj"),
        NotNull("valorGlobal"),
        Between("valorGlobal", min_value=0, max_value=1e11),
        Between("valorInicial", min_value=0, max_value=1e11),
        NotNull("dataAssinatura"),
        MatchRegex("dataAssinatura", regex=r"^\d{4}-?\d{2}-?\d{2}"),
        NotNull("dataPublicacaoPncp"),
        InSet("tipoPessoa", values=PERSON_TYPES),
        NotNull("tipoContrato_nome"),
        NotNull("categoriaProcesso_nome"),
        Between("anoContrato", min_value=2020, max_value=2026),
    ]


def lenient_rows(raw: DataFrame, months: int = 66) -> DataFrame:
    return validation_view(recent_months_scan(raw, months))


def strict_rows(raw: DataFrame, months: int = 3) -> DataFrame:
    return validation_view(recent_months_scan(raw, months))


def bronze_validation_lenient(raw: DataFrame, months: int = 66) -> DataFrame:
    return evaluate(lenient_rows(raw, months), lenient_rules())


def bronze_validation_strict(raw: DataFrame, months: int = 3) -> DataFrame:
    return evaluate(strict_rows(raw, months), strict_rules())


def bronze_validation_fifteen_rules(raw: DataFrame) -> DataFrame:
    return evaluate(validation_view(raw, extended=True), fifteen_rules())


def broken_rules(raw: DataFrame, rules: list[Rule]) -> DataFrame:
    """Raw records with `regras`, the columns of the rules that each breaks, in the order given."""
    seen = raw.select("*", F.struct(*validation_columns()).alias("_seen"))
    broken = [F.when(r.broken(F.col(f"_seen.{r.column}")), F.lit(r.column)) for r in rules]
    return seen.withColumn("regras", F.array_compact(F.array(*broken))).drop("_seen")


def bronze_quarantine(raw: DataFrame, folder: str) -> DataFrame:
    """Set records aside that break a lenient rule, and pass the others on.

    Writes folder/quarentena, whole records with `regras`, and folder/aceitos,
    the accepted records unchanged. Both keep repeated rows; the result has one
    row per page and position in quarantine.
    """
    checked = broken_rules(raw.select(*RAW_SCHEMA.fieldNames()), lenient_rules())
    write_parquet(checked.where(F.size("regras") > 0), f"{folder}/quarentena")
    write_parquet(checked.where(F.size("regras") == 0).drop("regras"), f"{folder}/aceitos")
    held = raw.sparkSession.read.parquet(f"{folder}/quarentena")
    return held.select("mes_coleta", "pagina", "posicao", F.struct(*validation_columns())["numeroControlePNCP"].alias("numeroControlePNCP"), "regras").distinct()
