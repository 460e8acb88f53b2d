"""Running totals and look-ahead within groups of any size.

A window over a whole group runs in one task, however large the group.  Here rows are cut into
ranges of the order first; each range is a window of its own, and a small table with one row for each
group and range carries totals and values from one range to the next.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.sources.sinks import materialize

RANGE = "_range"


def _ranges(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``df`` stored with the number of the range that each row falls in."""
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return materialize(df.repartitionByRange(n, *columns).withColumn(RANGE, F.spark_partition_id()), "ranges")


def running_total(df: DataFrame, group: Sequence[str], order: Sequence[str], value: str, out: str) -> DataFrame:
    """Adds ``out``, the sum of ``value`` up to and including each row of its group.

    Group columns must not be null, and ``order`` must tell the rows of a group apart.
    """
    stored = _ranges(df, [*group, *order])
    within = F.sum(value).over(Window.partitionBy(*group, RANGE).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    before = Window.partitionBy(*group).orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    sums = (stored.groupBy(*group, RANGE).agg(F.sum(value).alias("_sum"))
            .select(*group, RANGE, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before")))
    return (stored.withColumn(out, within).join(sums, [*group, RANGE])
            .withColumn(out, F.col(out) + F.col("_before")).drop(RANGE, "_before"))


def next_values(df: DataFrame, group: Sequence[str], order: str, columns: Sequence[str]) -> DataFrame:
    """Replaces each null in ``columns`` by the next value that follows in the row's group, if any does.

    Group columns must not be null, and ``order`` must tell the rows of a group apart.
    """
    stored = _ranges(df, [*group, order])
    # Backwards, so that each row extends the frame of the one before.
    ahead = Window.partitionBy(*group, RANGE).orderBy(F.desc(order)).rowsBetween(Window.unboundedPreceding, 0)
    later = Window.partitionBy(*group).orderBy(F.desc(RANGE)).rowsBetween(Window.unboundedPreceding, -1)
    firsts = (stored.groupBy(*group, RANGE)
              .agg(*(F.min_by(c, F.when(F.col(c).isNotNull(), F.col(order))).alias(c) for c in columns))
              .select(*group, RANGE, *(F.last(c, ignorenulls=True).over(later).alias(f"_{c}") for c in columns)))
    near = stored.withColumns({c: F.last(c, ignorenulls=True).over(ahead) for c in columns})
    return (near.join(firsts, [*group, RANGE]).withColumns({c: F.coalesce(c, f"_{c}") for c in columns})
            .select(*df.columns))
