"""Calendar attributes, fiscal periods and ``yyyymmdd`` date keys.

Facts carry integer date keys.  Because a key is a pure function of the date, the
attributes of the calendar dimension can be derived from a key by expression, so reports
never need to shuffle or broadcast the calendar to label their rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNKNOWN_KEY = -1
DEFAULT_START = dt.date(2012, 1, 1)
DEFAULT_END = dt.date(2030, 12, 31)
# The fiscal year starts on 1 November and is named for the calendar year it ends in.
DEFAULT_FISCAL_START_MONTH = 11

DIM_DATE_COLUMNS = (
    "date_key", "full_date", "year", "quarter", "month", "month_name", "year_month",
    "day_of_month", "day_of_week", "day_name", "is_weekend", "fiscal_year",
    "fiscal_year_label", "fiscal_quarter", "fiscal_month_number",
)


def _d(value: dt.date | str) -> Column:
    return F.lit(value if isinstance(value, str) else value.isoformat()).cast("date")


def date_key(d: Column, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END) -> Column:
    """``yyyymmdd`` key of a date inside the calendar; null or outside gives ``-1``."""
    key = F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)
    return F.when(d.between(_d(start), _d(end)), key).otherwise(F.lit(UNKNOWN_KEY)).cast("int")


def key_to_date(key: Column) -> Column:
    """Inverse of :func:`date_key`; ``-1`` gives null."""
    return F.when(key != UNKNOWN_KEY, F.to_date(key.cast("string"), "yyyyMMdd"))


def fiscal_year(d: Column, fiscal_start_month: int = DEFAULT_FISCAL_START_MONTH) -> Column:
    if fiscal_start_month == 1:
        return F.year(d)
    return (F.year(d) + F.when(F.month(d) >= fiscal_start_month, 1).otherwise(0)).cast("int")


def fiscal_year_label(d: Column, fiscal_start_month: int = DEFAULT_FISCAL_START_MONTH) -> Column:
    """``'FY2021'`` for a date, ``'Unknown'`` for a null date."""
    return F.coalesce(F.concat(F.lit("FY"), fiscal_year(d, fiscal_start_month).cast("string")), F.lit("Unknown"))


def fiscal_month(d: Column, fiscal_start_month: int = DEFAULT_FISCAL_START_MONTH) -> Column:
    return (F.pmod(F.month(d) - fiscal_start_month, F.lit(12)) + 1).cast("int")


def calendar_columns(d: Column, fiscal_start_month: int = DEFAULT_FISCAL_START_MONTH) -> dict[str, Column]:
    """The attributes of the calendar dimension for a date column, Unknown for null."""
    unknown = F.lit("Unknown")
    dow = (F.dayofweek(d) - 1).cast("int")  # Sunday is day 0
    fm = fiscal_month(d, fiscal_start_month)
    return {
        "full_date": d,
        "year": F.year(d).cast("int"),
        "quarter": F.quarter(d).cast("int"),
        "month": F.month(d).cast("int"),
        "month_name": F.coalesce(F.date_format(d, "MMMM"), unknown),
        "year_month": F.coalesce(F.date_format(d, "yyyy-MM"), unknown),
        "day_of_month": F.dayofmonth(d).cast("int"),
        "day_of_week": dow,
        "day_name": F.coalesce(F.date_format(d, "EEEE"), unknown),
        "is_weekend": dow.isin(0, 6),
        "fiscal_year": fiscal_year(d, fiscal_start_month).cast("int"),
        "fiscal_year_label": fiscal_year_label(d, fiscal_start_month),
        "fiscal_quarter": F.ceil(fm / F.lit(3)).cast("int"),
        "fiscal_month_number": fm,
    }


def with_calendar(df: DataFrame, key_col: str, columns: dict[str, str],
                  fiscal_start_month: int = DEFAULT_FISCAL_START_MONTH) -> DataFrame:
    """Adds calendar attributes of a date-key column, as a join to the calendar would.

    ``columns`` maps an attribute of the calendar to the output name, for example
    ``{"fiscal_year_label": "fiscal_year"}``.  Key ``-1`` gives the Unknown member's values.
    """
    attrs = calendar_columns(key_to_date(F.col(key_col)), fiscal_start_month)
    return df.withColumns({out: attrs[attr] for attr, out in columns.items()})


def dim_date(spark: SparkSession, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END,
             fiscal_start_month: int = DEFAULT_FISCAL_START_MONTH) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, plus the Unknown member ``-1``."""
    days = (end - start).days + 1
    d = F.date_add(_d(start), F.col("id").cast("int"))
    calendar = spark.range(0, days).select(d.alias("full_date"))
    attrs = calendar_columns(F.col("full_date"), fiscal_start_month)
    calendar = calendar.select(
        date_key(F.col("full_date"), start, end).alias("date_key"),
        *[attrs[c].alias(c) for c in DIM_DATE_COLUMNS[1:]],
    )
    unknown = spark.range(1).select(
        F.lit(UNKNOWN_KEY).cast("int").alias("date_key"),
        *[_unknown_value(c).alias(c) for c in DIM_DATE_COLUMNS[1:]],
    )
    return calendar.unionByName(unknown.select(*[F.col(c).cast(calendar.schema[c].dataType) for c in DIM_DATE_COLUMNS]))


def _unknown_value(column: str) -> Column:
    if column in ("month_name", "year_month", "day_name", "fiscal_year_label"):
        return F.lit("Unknown")
    return F.lit(None)
