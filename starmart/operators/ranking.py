"""Ranking and top-k helpers for reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.keys import number_in_order


def competition_rank(df: DataFrame, value: str, out: str, descending: bool = True) -> DataFrame:
    """Standard competition rank (ties share a rank, then a gap) over the whole frame.

    Nulls rank last.  Runs over range partitions, so any number of groups can be ranked.
    """
    order = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    return number_in_order(df, [order], out, method="rank")


def top_n(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows in a total order; planned as a distributed take-ordered."""
    return df.orderBy(*order).limit(n)


def share_of_total(df: DataFrame, part: str, out: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Adds the sum of ``part`` over the partition (or all rows) as ``out``.

    Meant for report rows whose count is bounded by a code list or a calendar, where a
    window over all rows is one small task.
    """
    return df.withColumn(out, F.sum(part).over(Window.partitionBy(*partition_by)))
