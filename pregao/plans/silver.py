"""Silver layer: the cleaning of raw contract records, step by step.

Order matters and follows the contract of the silver table: flatten, keep
the first copy of each raw id within a collection month (by page, then
position), strip text, coerce numbers, drop values over the cap, add
lineage, parse dates. Deduplicating before trimming and before the cap
means an over-cap first copy removes its contract from the month.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pregao.functions.dates import parse_flexible_timestamp, wall_time
from pregao.functions.money import round_ratio
from pregao.functions.numbers import amount_or_zero, id_or_zero
from pregao.functions.text import clean_text, strip_ws
from pregao.operators.picks import keep_first
from pregao.plans.raw import flatten_records
from pregao.schemas import (
    AMOUNT_COLUMNS,
    DATE_COLUMNS,
    FLAT_COLUMNS,
    ID_COLUMNS,
    SILVER_COLUMNS,
    TEXT_COLUMNS,
)
from pregao.session import checkpointed

VALUE_CAP = 1e10
DEFAULT_RUN_TS = dt.datetime(2026, 3, 21, 0, 0, 0)
LINEAGE = ["mes_coleta", "pagina", "posicao"]
#: Hashes of repeated ids that every executor can hold (some 100 MB).
MOST_REPEATED = 2_000_000


def dedup_keep_first(flat: DataFrame) -> DataFrame:
    """First row per (collection month, raw id) by (page, position); NULL ids are one group."""
    return keep_first(flat, ["mes_coleta", "id"], ["pagina", "posicao"])


def first_copies_of_stored(flat: DataFrame, most_repeated: int = MOST_REPEATED) -> DataFrame:
    """dedup_keep_first for the records of a stored table, which is cheap to read again.

    Few ids come twice in a month. Their hashes are found first, so only rows with such
    a hash are shuffled and compared; the others pass on in the task that reads them.
    With more repeated ids than `most_repeated`, all rows are compared.
    """
    rows = flat.withColumn("_hash", F.xxhash64("mes_coleta", "id"))
    repeated = checkpointed(rows.groupBy("_hash").count().where("count > 1").select("_hash"))
    if repeated.count() > most_repeated:
        return dedup_keep_first(flat)
    alone = rows.join(F.broadcast(repeated), "_hash", "left_anti")
    compared = dedup_keep_first(rows.join(F.broadcast(repeated), "_hash", "left_semi"))
    return alone.unionByName(compared).drop("_hash")


def clean_strings(df: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Strip Unicode white space from the 25 fields; NULL, None, nan and NaN become ''. `carry` names columns to pass on."""
    return df.select(*LINEAGE, *carry, *[clean_text(F.col(c)).alias(c) for c in FLAT_COLUMNS])


def coerce_numbers(df: DataFrame) -> DataFrame:
    """Amounts to double and ids to long, 0 for anything missing or unreadable."""
    out = []
    for c in df.columns:
        if c in AMOUNT_COLUMNS:
            out.append(amount_or_zero(F.col(c)).alias(c))
        elif c in ID_COLUMNS:
            out.append(id_or_zero(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def _with_parsed_dates(df: DataFrame) -> DataFrame:
    return df.withColumns({c: parse_flexible_timestamp(F.col(c)) for c in DATE_COLUMNS})


def parse_dates(df: DataFrame) -> DataFrame:
    """The four dates parsed row by row; output is lineage, id and the dates."""
    return _with_parsed_dates(df).select(*LINEAGE, "id", *DATE_COLUMNS)


def _under_cap(df: DataFrame) -> DataFrame:
    return df.where(F.col("valor_global") <= VALUE_CAP)


def value_cap_filter(df: DataFrame) -> DataFrame:
    """Rows with valor_global <= 1e10 (inclusive); output month, id and value."""
    return _under_cap(df).select("mes_coleta", "id", "valor_global")


def _lit_ts(run_ts: dt.datetime):
    return wall_time(run_ts)


def silver_with_lineage(raw: DataFrame, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Silver rows plus the page and position of their raw row.

    Dimension picks need the raw position, so this is the shared base of
    the silver table and of the star schema.
    """
    return clean_first_copies(dedup_keep_first(flatten_records(raw)), run_ts)


def clean_first_copies(first: DataFrame, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Everything after the first-copy rule: strings, numbers, cap, lineage, dates."""
    # The cap is checked on the raw value: a filter behind the cleaning would have it done twice for every row.
    return clean_copies(first.where(amount_or_zero(strip_ws(F.col("valor_global"))) <= VALUE_CAP), run_ts)


def clean_copies(copies: DataFrame, run_ts: dt.datetime = DEFAULT_RUN_TS, carry: Sequence[str] = ()) -> DataFrame:
    """Silver columns of flat records, whatever their value; `carry` names columns to pass on.

    The steps of clean_strings, coerce_numbers and parse_dates in one projection. The dates are
    parsed as an array: written out four times, the code generated for a row is too long to be compiled.
    """
    text = {c: clean_text(F.col(c)) for c in TEXT_COLUMNS}
    amounts = {c: amount_or_zero(strip_ws(F.col(c))) for c in AMOUNT_COLUMNS}
    ids = {c: id_or_zero(strip_ws(F.col(c))) for c in ID_COLUMNS}
    dates = F.transform(F.array(*[strip_ws(F.col(c)) for c in DATE_COLUMNS]), parse_flexible_timestamp).alias("_dates")
    fields = [v.alias(c) for c, v in {**text, **amounts, **ids}.items()]
    cleaned = copies.select(*LINEAGE, *carry, *fields, dates).withColumns(
        {
            **{c: F.col("_dates")[i] for i, c in enumerate(DATE_COLUMNS)},
            "ano_mes_coleta": F.regexp_replace(F.col("mes_coleta"), "_", ""),
            "data_coleta": _lit_ts(run_ts),
        }
    )
    return cleaned.select(*[F.col(n).cast(t).alias(n) for n, t in SILVER_COLUMNS], "pagina", "posicao", *carry)


def silver_contracts(raw: DataFrame, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The 27-column silver table over all collection months."""
    return silver_with_lineage(raw, run_ts).select(*[n for n, _ in SILVER_COLUMNS])


def load_audit(raw: DataFrame) -> DataFrame:
    """Per collection month: rows read, copies removed, rows over the cap, rows written.

    lidos = duplicados + acima_teto + gravados holds by construction. The
    first-copy pick runs once; both counts are partial aggregations.
    """
    flat = flatten_records(raw)
    month = F.regexp_replace(F.col("mes_coleta"), "_", "")
    read = raw.groupBy(month.alias("ano_mes_coleta")).agg(F.count(F.lit(1)).alias("lidos"))
    first = dedup_keep_first(flat).select(
        month.alias("ano_mes_coleta"), amount_or_zero(clean_text(F.col("valor_global"))).alias("v")
    )
    kept = first.groupBy("ano_mes_coleta").agg(
        F.count(F.lit(1)).alias("mantidos"), F.count_if(F.col("v") > VALUE_CAP).alias("acima_teto")
    )
    joined = read.join(kept, "ano_mes_coleta", "left").fillna(0, ["mantidos", "acima_teto"])
    return joined.select(
        "ano_mes_coleta",
        F.col("lidos").cast("bigint"),
        (F.col("lidos") - F.col("mantidos")).cast("bigint").alias("duplicados"),
        F.col("acima_teto").cast("bigint"),
        (F.col("mantidos") - F.col("acima_teto")).cast("bigint").alias("gravados"),
    )


def audit_of_load(raw: DataFrame, written: DataFrame) -> DataFrame:
    """load_audit of months whose silver rows are written already, without picking first copies again.

    `written` has linhas, the rows written, per ano_mes_coleta. Of the raw records only
    the few over the cap are looked at closely: one counts if no copy of it comes before.
    """
    place = F.struct("pagina", "posicao")
    rows = flatten_records(raw).select(
        "mes_coleta", F.struct("id").alias("_id"), place.alias("_place"), (amount_or_zero(clean_text(F.col("valor_global"))) > VALUE_CAP).alias("_over")
    )
    over = rows.where("_over").groupBy("mes_coleta", "_id").agg(F.min("_place").alias("_first_over"))
    beaten = rows.join(over, ["mes_coleta", "_id"]).groupBy("mes_coleta", "_id").agg((F.min("_place") == F.first("_first_over")).alias("_first"))
    capped = beaten.where("_first").groupBy("mes_coleta").agg(F.count(F.lit(1)).alias("acima_teto"))
    read = raw.groupBy("mes_coleta").agg(F.count(F.lit(1)).alias("lidos")).join(capped, "mes_coleta", "left")
    counted = read.withColumn("ano_mes_coleta", F.regexp_replace("mes_coleta", "_", "")).join(written, "ano_mes_coleta", "left")
    counted = counted.fillna(0, ["acima_teto", "linhas"])
    return counted.select("ano_mes_coleta", "lidos", (F.col("lidos") - F.col("acima_teto") - F.col("linhas")).alias("duplicados"), "acima_teto", F.col("linhas").alias("gravados"))


def raw_null_profile(raw: DataFrame) -> DataFrame:
    """Per collection month, the percentage of true NULLs in each renamed field, above zero only."""
    flat = flatten_records(raw)
    month = F.regexp_replace(F.col("mes_coleta"), "_", "").alias("ano_mes_coleta")
    counts = flat.groupBy(month).agg(
        F.count(F.lit(1)).alias("_linhas"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in FLAT_COLUMNS],
    )
    long = counts.unpivot(["ano_mes_coleta", "_linhas"], FLAT_COLUMNS, "coluna", "_nulos")
    return long.where(F.col("_nulos") > 0).select(
        "ano_mes_coleta",
        "coluna",
        round_ratio(F.col("_nulos") * 100, F.col("_linhas"), 2).alias("pct_nulos"),
    )
