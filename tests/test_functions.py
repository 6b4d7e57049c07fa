import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from pregao.functions.dates import bounded_date, parse_flexible_timestamp
from pregao.functions.money import round_ratio
from pregao.functions.numbers import amount_or_zero, id_or_zero
from pregao.functions.text import bounded_text, clean_text


def one_col(spark, values, ddl="s string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_clean_text_strips_unicode_space_and_tokens(spark):
    vals = ["  a b\t", " x　", "None", "nan", "NaN", "NAN", " none ", None, "\n"]
    out = [r[0] for r in one_col(spark, vals).select(clean_text(F.col("s"))).collect()]
    assert out == ["a b", "x", "", "", "", "NAN", "none", "", ""]


def test_bounded_text_nulls_blanks_and_cuts(spark):
    vals = ["  abcdef ", "", " NaN", None, "xy"]
    out = [r[0] for r in one_col(spark, vals).select(bounded_text(F.col("s"), 3)).collect()]
    assert out == ["abc", None, None, None, "xy"]


def test_amounts_and_ids(spark):
    vals = ["3226.21", "-12", "1.0E10", "abc", "1.234,56", "NaN", "", "-", "Infinity", "1e999", ".5", "3.7", None]
    df = one_col(spark, vals).select(amount_or_zero(F.col("s")).alias("a"), id_or_zero(F.col("s")).alias("i"))
    got = [(r.a, r.i) for r in df.collect()]
    assert got == [
        (3226.21, 3226), (-12.0, -12), (1e10, 10000000000), (0.0, 0), (0.0, 0), (0.0, 0), (0.0, 0),
        (0.0, 0), (0.0, 0), (0.0, 0), (0.5, 0), (3.7, 3), (0.0, 0),
    ]


def test_dates_choose_format_per_row(spark):
    vals = ["20240115", "2024-01-15", "2024-01-15T10:20:30", "2024-01-15T10:20:30.1234567", "00000000",
            "2024-02-30", "31/12/2023", "", "8406-05-01", "2024-01-15 10:20:30", None]
    out = [r[0] for r in one_col(spark, vals).select(parse_flexible_timestamp(F.col("s"))).collect()]
    assert out == [
        dt.datetime(2024, 1, 15), dt.datetime(2024, 1, 15), dt.datetime(2024, 1, 15, 10, 20, 30),
        dt.datetime(2024, 1, 15, 10, 20, 30, 123456), None, None, None, None, dt.datetime(8406, 5, 1), None, None,
    ]


def test_bounded_date(spark):
    df = spark.createDataFrame([(dt.datetime(1999, 12, 31),), (dt.datetime(2000, 1, 1, 5),), (dt.datetime(2102, 1, 1),)], "t timestamp_ntz")
    out = [r[0] for r in df.select(bounded_date(F.col("t"))).collect()]
    assert out == [None, dt.date(2000, 1, 1), None]


def test_round_ratio_is_exact_half_away_from_zero(spark):
    rows = [(Decimal("1.005"), 1), (Decimal("2.675"), 1), (Decimal("-2.675"), 1), (Decimal("10.00"), 3), (Decimal("0.01"), 2)]
    df = spark.createDataFrame(rows, "s decimal(18,2), n bigint")
    out = [r[0] for r in df.select(round_ratio(F.col("s"), F.col("n"), 2)).collect()]
    assert out == [1.01, 2.68, -2.68, 3.33, 0.01]
    out1 = [r[0] for r in df.select(round_ratio(F.col("s") * 10, F.col("n"), 1)).collect()]
    assert out1 == [10.1, 26.8, -26.8, 33.3, 0.1]
