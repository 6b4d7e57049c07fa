"""Column expectations evaluated in one pass.

Each rule compiles to aggregate expressions (element, missing and
unexpected counts), so a whole suite is a single aggregation over the
data; only uniqueness needs its own grouping. Semantics: every rule but
not-null skips NULLs; a rule passes when unexpected / non-null <= 1 -
mostly, or when there is nothing to check; bounds are inclusive.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pregao.functions.money import round_ratio
from pregao.functions.numbers import parse_double
from pregao.operators.picks import keep_top

RESULT_COLUMNS = [
    "rule",
    "column",
    "element_count",
    "missing_count",
    "unexpected_count",
    "unexpected_percent",
    "success",
]


@dataclass(frozen=True)
class Rule:
    column: str
    mostly: float = 1.0

    name = ""

    def unexpected(self, c: Column) -> Column:
        """True for a non-null value that breaks the rule."""
        raise NotImplementedError

    def broken(self, c: Column) -> Column:
        """True for any value that breaks the rule; only not-null rules look at nulls."""
        return c.isNotNull() & self.unexpected(c)


@dataclass(frozen=True)
class NotNull(Rule):
    name = "expect_column_values_to_not_be_null"

    def unexpected(self, c: Column) -> Column:
        return c.isNull()

    def broken(self, c: Column) -> Column:
        return self.unexpected(c)


@dataclass(frozen=True)
class MatchRegex(Rule):
    regex: str = ""
    name = "expect_column_values_to_match_regex"

    def unexpected(self, c: Column) -> Column:
        return ~c.rlike(self.regex)


@dataclass(frozen=True)
class Between(Rule):
    """Numbers inside an inclusive range. The whole text must be the number: with white space around it, it is unexpected."""

    min_value: float | None = None
    max_value: float | None = None
    name = "expect_column_values_to_be_between"

    def unexpected(self, c: Column) -> Column:
        x = parse_double(c.cast("string"))
        ok = x.isNotNull()
        if self.min_value is not None:
            ok = ok & (x >= self.min_value)
        if self.max_value is not None:
            ok = ok & (x <= self.max_value)
        return ~F.coalesce(ok, F.lit(False))


@dataclass(frozen=True)
class InSet(Rule):
    values: tuple = field(default_factory=tuple)
    name = "expect_column_values_to_be_in_set"

    def unexpected(self, c: Column) -> Column:
        return ~c.isin(*self.values)


@dataclass(frozen=True)
class Unique(Rule):
    name = "expect_column_values_to_be_unique"


@dataclass(frozen=True)
class ColumnExists(Rule):
    name = "expect_column_to_exist"


def _verdict(rule: Rule, element: Column, missing: Column, unexpected: Column) -> Column:
    nonnull = element - missing
    if isinstance(rule, NotNull):
        pct = F.when(element > 0, unexpected * 100.0 / element).otherwise(F.lit(0.0))
        ok = unexpected == 0
    else:
        pct = F.when(nonnull > 0, unexpected * 100.0 / nonnull).otherwise(F.lit(0.0))
        allowed = (F.lit(Decimal(1)) - F.lit(Decimal(str(rule.mostly)))) * nonnull.cast("decimal(38,0)")
        ok = (nonnull == 0) | (unexpected.cast("decimal(38,0)") <= allowed)
    return F.struct(
        F.lit(rule.name).alias("rule"),
        F.lit(rule.column).alias("column"),
        element.cast("bigint").alias("element_count"),
        missing.cast("bigint").alias("missing_count"),
        unexpected.cast("bigint").alias("unexpected_count"),
        pct.cast("double").alias("unexpected_percent"),
        ok.alias("success"),
    )


def _empty_counts() -> Column:
    return F.lit(None).cast("bigint")


def evaluate(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """One verdict row per rule, in order, from one aggregation (plus one per uniqueness rule)."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, r in enumerate(rules):
        if isinstance(r, ColumnExists):
            continue
        c = F.col(r.column)
        aggs.append(F.count_if(c.isNull()).alias(f"_m{i}"))
        if isinstance(r, Unique):
            continue
        aggs.append(F.count_if(r.broken(c)).alias(f"_u{i}"))
    counts = df.agg(*aggs)
    for i, r in enumerate(rules):
        if isinstance(r, Unique):
            repeated = (
                df.where(F.col(r.column).isNotNull())
                .groupBy(r.column)
                .agg(F.count(F.lit(1)).alias("_c"))
                .where(F.col("_c") > 1)
                .agg(F.coalesce(F.sum("_c"), F.lit(0)).alias(f"_u{i}"))
            )
            counts = counts.withColumn("_k", F.lit(0)).join(repeated.withColumn("_k", F.lit(0)), "_k").drop("_k")
    verdicts = []
    for i, r in enumerate(rules):
        if isinstance(r, ColumnExists):
            present = r.column in df.columns
            verdicts.append(
                F.struct(
                    F.lit(r.name).alias("rule"),
                    F.lit(r.column).alias("column"),
                    _empty_counts().alias("element_count"),
                    _empty_counts().alias("missing_count"),
                    _empty_counts().alias("unexpected_count"),
                    F.lit(None).cast("double").alias("unexpected_percent"),
                    F.lit(present).alias("success"),
                )
            )
        else:
            verdicts.append(_verdict(r, F.col("_n"), F.col(f"_m{i}"), F.col(f"_u{i}")))
    if not verdicts:
        schema = T.StructType(
            [
                T.StructField("rule", T.StringType()),
                T.StructField("column", T.StringType()),
                T.StructField("element_count", T.LongType()),
                T.StructField("missing_count", T.LongType()),
                T.StructField("unexpected_count", T.LongType()),
                T.StructField("unexpected_percent", T.DoubleType()),
                T.StructField("success", T.BooleanType()),
            ]
        )
        return df.sparkSession.createDataFrame([], schema)
    return counts.select(F.inline(F.array(*verdicts)))


def column_exists(df: DataFrame, column: str) -> DataFrame:
    """The existence verdict as a row (rule, column, success)."""
    return evaluate(df, [ColumnExists(column)]).select("rule", "column", "success")


def summary(results: DataFrame, rows_checked: DataFrame) -> DataFrame:
    """Rows validated, rules evaluated and passed, percentage passed, overall success.

    rows_checked is the frame the suite ran on; an empty suite succeeds
    with a NULL percentage.
    """
    n = rows_checked.agg(F.count(F.lit(1)).alias("linhas_validadas")).withColumn("_k", F.lit(0))
    s = results.agg(
        F.count(F.lit(1)).alias("regras_avaliadas"),
        F.count_if(F.col("success")).alias("regras_ok"),
        F.bool_and("success").alias("_all"),
    ).withColumn("_k", F.lit(0))
    return n.join(s, "_k").select(
        F.col("linhas_validadas").cast("bigint"),
        F.col("regras_avaliadas").cast("bigint"),
        F.col("regras_ok").cast("bigint"),
        F.when(F.col("regras_avaliadas") > 0, round_ratio(F.col("regras_ok") * 100, F.col("regras_avaliadas"), 2)).alias(
            "pct_ok"
        ),
        F.coalesce(F.col("_all"), F.lit(True)).alias("sucesso"),
    )


def unexpected_values(df: DataFrame, rules: list[Rule], results: DataFrame, top: int = 20) -> DataFrame:
    """For each failed rule, its most frequent offending values with counts (top per rule)."""
    parts = []
    for r in rules:
        if isinstance(r, (NotNull, ColumnExists)):
            continue
        c = F.col(r.column)
        if isinstance(r, Unique):
            vals = (
                df.where(c.isNotNull())
                .groupBy(c.cast("string").alias("valor"))
                .agg(F.count(F.lit(1)).alias("qtd"))
                .where(F.col("qtd") > 1)
            )
        else:
            vals = (
                df.where(c.isNotNull() & r.unexpected(c))
                .groupBy(c.cast("string").alias("valor"))
                .agg(F.count(F.lit(1)).alias("qtd"))
            )
        parts.append(vals.select(F.lit(r.name).alias("rule"), F.lit(r.column).alias("column"), "valor", "qtd"))
    if not parts:
        schema = "rule string, column string, valor string, qtd bigint"
        return df.sparkSession.createDataFrame([], schema)
    allv = parts[0]
    for p in parts[1:]:
        allv = allv.unionByName(p)
    failed = results.where(~F.col("success")).select("rule", "column").distinct()
    kept = allv.join(failed, ["rule", "column"], "left_semi")
    ranked = keep_top(kept, ["rule", "column"], [F.col("qtd").desc(), F.col("valor")], top)
    return ranked.select("rule", "column", "valor", F.col("qtd").cast("bigint")).orderBy(
        "rule", "column", F.col("qtd").desc(), "valor"
    )
