import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from starmart.functions import clean


def _apply(spark, rule, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(rule(F.col("v"))).collect()]


def test_text_trims_and_nulls_tokens(spark):
    assert _apply(spark, clean.text, [" a ", "", " NULL ", "null", None]) == ["a", None, None, "null", None]


def test_integer_reads_three_decimals_and_rounds_half_away(spark):
    got = _apply(spark, clean.integer, ["12.000", "12.5", "-12.5", "x", "3000000000", "12 pcs", "1e3", " 7 "])
    assert got == [12, 13, -13, None, None, None, None, 7]


def test_money_and_rate(spark):
    assert _apply(spark, clean.money, ["12.50", "12,50", " 10.705", "NULL"]) == \
        [Decimal("12.50"), None, Decimal("10.71"), None]
    assert _apply(spark, clean.rate, ["15.000", "0.0005"]) == [Decimal("15.000"), Decimal("0.001")]


def test_double_reads_decimal_comma(spark):
    assert _apply(spark, clean.double, ["12,50", "-0,010056", "1.5", "x"]) == [12.5, -0.010056, 1.5, None]


def test_date_day_first_then_iso(spark):
    got = _apply(spark, clean.date, ["01/02/2013", "1/2/2013", "2013-02-01", "31/02/2013", "2021-07", "2021",
                                     " 7/3/2020 "])
    feb = dt.date(2013, 2, 1)
    assert got == [feb, feb, feb, None, None, None, dt.date(2020, 3, 7)]


def test_timestamp_cuts_seventh_digit(spark):
    got = _apply(spark, clean.timestamp, ["2013-01-02 07:05:00.1234567", "NULL", "2013"])
    assert got == [dt.datetime(2013, 1, 2, 7, 5, 0, 123456), None, None]


def test_boolean_words(spark):
    assert _apply(spark, clean.boolean, ["T", "0", "yes", "2", "FALSE", None]) == [True, False, None, None, False, None]


def test_conform_keeps_every_row(spark):
    df = spark.createDataFrame([("1", "x"), ("2", None), ("bad", "3")], "a string, b string")
    out = clean.conform(df, [("a_int", "int", "a"), ("b", "text")])
    assert out.count() == 3
    assert out.columns == ["a_int", "b"]
