"""Profiles of raw columns: what is missing, how many values differ, and which types could read them."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.clean import boolean, date, money, text, timestamp

WHOLE_NUMBER = r"^[+-]?([0-9]+([.]0*)?|[.]0+)$"


def _readable() -> dict[str, Column]:
    """For each type, whether it could read ``value``."""
    value = F.col("value")
    return {
        "integer": F.when(value.rlike(WHOLE_NUMBER), value).try_cast("decimal(38,0)").try_cast("bigint").isNotNull(),
        "money": money(value).isNotNull(),
        "date": date(value).isNotNull(),
        # The cleaning rule also reads a date alone, as midnight.
        "timestamp": timestamp(value).isNotNull() & value.rlike("^[^ T]+[ T]"),
        "boolean": boolean(value).isNotNull(),
    }


def _comparable(field: T.StructField) -> Column:
    """A column as text that is equal exactly where the values are; null where a value is missing."""
    column = F.col(f"`{field.name}`")
    if isinstance(field.dataType, T.StringType):
        return text(column)
    if isinstance(field.dataType, T.TimestampType):  # local times repeat when clocks go back
        return F.unix_micros(column).cast("string")
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):  # 0.0 equals -0.0
        return (column + F.lit(0.0)).cast("string")
    return column.cast("string")


def column_profiles(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per column of the tables, those of empty tables included.

    Equal values of a column are counted together before anything else, so one shuffle serves all
    columns and the typing rules run once per different value.
    """
    columns = [(name, field.name, isinstance(field.dataType, T.StringType)) for name, df in tables.items() for field in df.schema]
    if not columns:
        raise ValueError("there are no columns to profile")
    values = reduce(DataFrame.unionByName, (
        df.select(F.inline(F.array(*(F.struct(F.lit(field.name).alias("column_name"), _comparable(field).alias("value"))
                                     for field in df.schema)))).select(F.lit(name).alias("table_name"), "column_name", "value")
        for name, df in tables.items() if df.columns))
    counted = values.groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    found = counted.groupBy("table_name", "column_name").agg(
        F.sum("n").alias("row_count"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("missing_count"),
        F.count("value").alias("distinct_values"),
        *(F.sum(F.when(can_read, F.col("n"))).alias(f"readable_{kind}") for kind, can_read in _readable().items()))
    known = values.sparkSession.createDataFrame(columns, "table_name string, column_name string, is_text boolean")
    number = lambda c: F.coalesce(F.col(c), F.lit(0).cast("bigint"))
    return known.join(found, ["table_name", "column_name"], "left").select(
        "table_name", "column_name", *(number(c).alias(c) for c in ("row_count", "missing_count", "distinct_values")),
        *(F.when(F.col("is_text"), number(f"readable_{kind}")).alias(f"readable_{kind}") for kind in _readable()))
