"""Column expressions on small rows built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from linefold.functions import labels, text, values
from linefold.operators import words


def one_col(spark, values_, name="v"):
    return spark.createDataFrame([(v,) for v in values_], f"{name} string")


def test_tokens_keep_case_punctuation_and_unicode_spaces(spark):
    lines = one_col(spark, ["  b a", "", "a A a.", "x y\tz", "café café"], "value")
    got = dict((r["word"], r["n"]) for r in words.word_count(lines).collect())
    assert got == {"a": 2, "b": 1, "A": 1, "a.": 1, "x y": 1, "z": 1, "café": 1, "café": 1}
    top = [tuple(r) for r in words.top_k_words(one_col(spark, ["  b a", "", "a A a."], "value"), 2).collect()]
    assert top == [("a", 2, 1), ("A", 1, 2)]


def test_quote_aware_split_and_unquote(spark):
    df = one_col(spark, ['1,"Chair, Heavy Duty",3', '1,"12"" x 18""",2', "a,,b,", 'x,"open'])
    got = [
        r["f"]
        for r in df.select(
            F.transform(text.split_outside_quotes(F.col("v")), lambda x: text.unquote(x)).alias("f")
        ).collect()
    ]
    assert got[0] == ["1", "Chair, Heavy Duty", "3"]
    assert got[1] == ["1", '12" x 18"', "2"]
    assert got[2] == ["a", "", "b", ""]
    assert [r[0] for r in df.select(text.has_unclosed_quote(F.col("v"))).collect()] == [False, False, False, True]


def test_trailing_separators_and_positions(spark):
    df = one_col(spark, ["a;b;c;;", "a;b"])
    got = [r[0] for r in df.select(text.split_dropping_trailing_empty(F.col("v"), ";")).collect()]
    assert got == [["a", "b", "c"], ["a", "b"]]
    assert [r[0] for r in df.select(text.field(F.split("v", ";"), -2)).collect()] == ["", "a"]
    assert [r[0] for r in df.select(text.field(F.split("v", ";"), 7)).collect()] == [None, None]


def test_bands(spark):
    df = spark.createDataFrame([(n,) for n in (8, 9, 18, 19, None)], "n int")
    assert [r[0] for r in df.select(labels.band_label(F.col("n"))).collect()] == ["faible", "moyen", "moyen", "fort", None]
    df = spark.createDataFrame([(n,) for n in (17, 18, 37, 38)], "n int")
    halves = [r[0] for r in df.select(labels.band_label(F.floor(F.col("n") / 2))).collect()]
    assert halves == ["faible", "moyen", "moyen", "fort"]


def test_hours_modes_and_ship_date_keys(spark):
    df = one_col(spark, ["06:05:00", "25:10:00", "6:05:00"])
    assert [r[0] for r in df.select(labels.departure_hour(F.col("v"))).collect()] == ["06", "25", "6"]
    lines = spark.createDataFrame([(4,), (5,), (10,)], "line int")
    assert [r[0] for r in lines.select(labels.transport_mode(F.col("line"))).collect()] == ["tram", "bus", "bus"]
    dates = one_col(spark, ["9/1/2020", "12/1/2020"])
    keys = [r[0] for r in dates.select(labels.ship_date_text_key(F.col("v"))).collect()]
    assert keys == ["2020/9/1", "2020/12/1"] and sorted(keys) == ["2020/12/1", "2020/9/1"]


def test_strict_numbers_and_dates(spark):
    df = one_col(spark, [" 12.5000 ", "#N/A", "", "1.23456", "-3", "1e3", "2.5\r"])
    got = [r[0] for r in df.select(values.parse_decimal(values.without_blanks(F.col("v")), 18, 4, 4)).collect()]
    assert got == [Decimal("12.5000"), None, None, None, Decimal("-3.0000"), None, None]
    ints = [r[0] for r in df.select(values.parse_integer(values.without_blanks(F.col("v")))).collect()]
    assert ints == [None, None, None, None, -3, None, None]
    d = one_col(spark, ["2/29/2023", "2/29/2024", "4/3/202", "1/8/2023", "001/2/2024", "1/2/+12024", "1/2/2024\r"])
    assert [r[0] for r in d.select(values.parse_month_day_year(F.col("v"))).collect()] == [
        None, dt.date(2024, 2, 29), None, dt.date(2023, 1, 8), None, None, None]


def test_double_text_has_no_exponent_for_amounts(spark):
    values = {12345678.5: "12345678.5", 1e7: "10000000.0", 0.0004: "0.0004", -23456789.12: "-23456789.12", 14.0: "14.0",
              123456789012345.67: "123456789012345.67", 1e300: "1.0E300"}
    df = spark.createDataFrame([(v,) for v in values], "v double")
    assert {r["v"]: r["t"] for r in df.select("v", labels.double_text(F.col("v")).alias("t")).collect()} == values
