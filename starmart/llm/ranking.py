"""Numbering rows within groups of any size, without a task that holds a whole group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.sources.sinks import materialize


def ranked(df: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Adds ``rank``: 0, 1, 2, ... within each ``group`` (not null), sorted by ``order``.

    Rows are written in global order, so a row's place in its file plus the rows that its group
    has in earlier files is its rank.  Equal rows are numbered in any order, once and for all.
    """
    stored = materialize(df.repartitionByRange(group, *order).sortWithinPartitions(group, *order), "ordered")
    placed = stored.select("*", F.col("_metadata.row_index").alias("at"),
                           F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("long").alias("file"))
    runs = placed.groupBy(group, "file").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    earlier = F.sum("n").over(Window.partitionBy(group).orderBy("file")) - F.col("n")
    runs = runs.select(group, "file", (earlier - F.col("first")).alias("shift"))
    return placed.join(runs, [group, "file"]).withColumn("rank", F.col("at") + F.col("shift")).drop("at", "file", "shift")
