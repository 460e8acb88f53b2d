"""Surrogate keys, Unknown members and key lookups.

Dense, repeatable surrogate keys are numbered without a single-partition window: rows are
range-partitioned on the ordering columns, numbered inside each range, and shifted by the
sizes of the ranges before them.  The table of range sizes has one row per partition, so
it is small by construction and safe to broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.sources.sinks import materialize

UNKNOWN_KEY = -1


def _key_partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def number_in_order(df: DataFrame, order_by: Sequence[Column | str], out: str, method: str = "row_number",
                    offset: int | Column = 0, partitions: int | None = None) -> DataFrame:
    """Numbers rows across the whole frame in ``order_by`` order without one big task.

    Rows are range-partitioned on the ordering, numbered inside each range with
    ``row_number`` (dense keys) or ``rank`` (competition ranks), and shifted by the row
    counts of the ranges before them.  Equal ordering values land in the same range, so
    ranks are exact across ranges.  The table of range sizes has one row per partition.

    The numbered rows are written once to shared storage, so the positions and the range
    sizes are read from the same stored rows: range boundaries come from sampling and
    could differ if the partitioning were computed twice.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    n = _key_partitions(df, partitions)
    ranged = df.repartitionByRange(n, *cols).withColumn("_nr_range", F.spark_partition_id())
    if method == "rank":
        numbered = ranged.withColumn("_nr_pos", F.rank().over(Window.partitionBy("_nr_range").orderBy(*cols)))
    else:
        # Sorted inside its range, a row's position is the low bits of its increasing id.
        within = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) + 1
        numbered = ranged.sortWithinPartitions(*cols).withColumn("_nr_pos", within)
    numbered = materialize(numbered, "numbered")
    sizes = numbered.groupBy("_nr_range").agg(F.count(F.lit(1)).alias("_nr_size"))
    # One row per range partition: a bounded table, ordered in a single task on purpose.
    before = Window.orderBy("_nr_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_nr_range", F.coalesce(F.sum("_nr_size").over(before), F.lit(0)).alias("_nr_start"))
    off = offset if isinstance(offset, Column) else F.lit(offset)
    result = numbered.join(F.broadcast(starts), "_nr_range")
    value = off + F.col("_nr_start") + F.col("_nr_pos")
    result = result.withColumn(out, value.cast("bigint") if method == "row_number" else value.cast("int"))
    return result.drop("_nr_range", "_nr_pos", "_nr_start")


def assign_keys(df: DataFrame, order_by: Sequence[str], key: str, offset: int | Column = 0,
                partitions: int | None = None) -> DataFrame:
    """Adds ``key`` numbering the rows ``offset + 1, offset + 2, ...`` in ``order_by`` order.

    The ordering columns should identify a row, so that the numbering is the same whatever
    the input partitioning.  ``offset`` may be a number or a column of the input.
    """
    return number_in_order(df, order_by, key, "row_number", offset, partitions)


def add_unknown_member(dim: DataFrame, key: str, values: Mapping[str, object] | None = None) -> DataFrame:
    """Appends the ``-1`` member once; columns not in ``values`` are null.

    The Unknown member's business key is null, so an equality lookup never matches it.
    """
    values = dict(values or {})
    spark = dim.sparkSession
    row = spark.range(1).select(*[
        (F.lit(UNKNOWN_KEY) if c == key else F.lit(values.get(c))).cast(dim.schema[c].dataType).alias(c)
        for c in dim.columns
    ])
    return dim.unionByName(row)


def lookup_key(fact: DataFrame, dim: DataFrame, on: str, business_key: str, key: str, out: str) -> DataFrame:
    """Replaces business id ``on`` by the dimension's surrogate key in ``out``.

    A null or unmatched id gives ``-1``.  The dimension must hold each business key once.
    Small dimensions are broadcast by the planner from their measured size; large ones
    are joined by shuffle, so no size is assumed here.
    """
    probe = dim.where(F.col(business_key).isNotNull()).select(
        F.col(business_key).alias(f"_lk_{out}"), F.col(key).alias(f"_lv_{out}"))
    joined = fact.join(probe, fact[on] == probe[f"_lk_{out}"], "left")
    return joined.withColumn(out, F.coalesce(F.col(f"_lv_{out}"), F.lit(UNKNOWN_KEY)).cast("bigint")) \
                 .drop(f"_lk_{out}", f"_lv_{out}")


def lookup_as_of(fact: DataFrame, versions: DataFrame, on: str, at: str, business_key: str, key: str,
                 start: str, end: str, out: str, carry: Mapping[str, str] | None = None) -> DataFrame:
    """Point-in-time lookup: the version of ``fact[on]`` whose inclusive range holds ``fact[at]``.

    Runs as an equi-join on the business key with a residual range condition, so no
    nested-loop join is needed.  Null or unmatched gives ``-1``; ``carry`` maps version
    columns to output columns copied along (null when unmatched).
    """
    carry = dict(carry or {})
    p = f"_ao_{out}"
    probe = versions.where(F.col(business_key).isNotNull()).select(
        F.col(business_key).alias(f"{p}_bk"), F.col(start).alias(f"{p}_s"), F.col(end).alias(f"{p}_e"),
        F.col(key).alias(f"{p}_k"), *[F.col(c).alias(f"{p}_c_{c}") for c in carry])
    cond = (fact[on] == probe[f"{p}_bk"]) & fact[at].between(probe[f"{p}_s"], probe[f"{p}_e"])
    joined = fact.join(probe, cond, "left")
    joined = joined.withColumn(out, F.coalesce(F.col(f"{p}_k"), F.lit(UNKNOWN_KEY)).cast("bigint"))
    joined = joined.withColumns({o: F.col(f"{p}_c_{c}") for c, o in carry.items()})
    return joined.drop(f"{p}_bk", f"{p}_s", f"{p}_e", f"{p}_k", *[f"{p}_c_{c}" for c in carry])
