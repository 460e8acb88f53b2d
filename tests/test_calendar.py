import datetime as dt

from pyspark.sql import functions as F

from starmart.functions.calendar import date_key, dim_date, with_calendar


def test_fiscal_year_starts_in_november(spark):
    cal = dim_date(spark, dt.date(2012, 10, 30), dt.date(2013, 1, 7)).where("date_key > 0")
    rows = {r["full_date"]: r for r in cal.collect()}
    oct31, nov1, jan6 = rows[dt.date(2012, 10, 31)], rows[dt.date(2012, 11, 1)], rows[dt.date(2013, 1, 6)]
    assert (oct31["fiscal_year"], oct31["fiscal_month_number"], oct31["fiscal_quarter"]) == (2012, 12, 4)
    assert (nov1["fiscal_year"], nov1["fiscal_month_number"], nov1["fiscal_quarter"]) == (2013, 1, 1)
    assert nov1["fiscal_year_label"] == "FY2013"
    assert jan6["day_of_week"] == 0 and jan6["is_weekend"] and jan6["day_name"] == "Sunday"
    assert oct31["date_key"] == 20121031 and oct31["year_month"] == "2012-10"


def test_full_calendar_has_unknown_member(spark):
    cal = dim_date(spark)
    assert cal.count() == 6940 + 1
    unknown = cal.where("date_key = -1").first()
    assert unknown["fiscal_year_label"] == "Unknown" and unknown["full_date"] is None


def test_date_key_outside_calendar_is_unknown(spark):
    df = spark.createDataFrame([(dt.date(2011, 12, 31),), (None,), (dt.date(2020, 2, 29),)], "d date")
    assert [r[0] for r in df.select(date_key(F.col("d"))).collect()] == [-1, -1, 20200229]


def test_labels_from_keys_match_the_calendar(spark):
    cal = dim_date(spark)
    derived = with_calendar(cal.select("date_key"), "date_key",
                            {"fiscal_year_label": "l", "year_month": "ym", "fiscal_month_number": "fm"})
    joined = derived.join(cal, "date_key")
    bad = joined.where("l != fiscal_year_label or ym != year_month or not (fm <=> fiscal_month_number)")
    assert bad.count() == 0
