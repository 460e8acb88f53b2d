"""Mixing sources to target weights by systematic sampling."""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.ranking import ranked
from starmart.sources.sinks import materialize


def n_words(text: str) -> Column:
    """How many runs of anything but ASCII white space a text column has; null has none."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")).cast("long")


def source_targets(sized: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """Per source: its place in code-point order (null last), size and target.

    Targets split ``share`` times all sizes by weight (``weights`` repeat along the order); none
    exceeds ``most`` times its source's size, and what a source can't take goes to the others.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = ranked(totals.withColumn("all", F.lit(0)).withColumn("unnamed", F.col("source").isNull()), "all",
                   ["unnamed", "source"])
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("rank") % len(weights) + 1).cast("int"))
    sources = materialize(order.select("source", "source_size", F.col("rank").alias("place"), weight.alias("weight"),
                                       (F.col("source_size") * most).alias("limit")), "sources")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, None
    while True:  # raise the level until those below their limits share what the full ones leave
        capped = F.col("limit") <= F.col("weight") * level
        left, free, count = sources.agg(
            F.lit(float(share * total)) - F.sum(F.when(capped, F.col("limit")).otherwise(0.0)),
            F.sum(F.when(capped, 0.0).otherwise(F.col("weight"))), F.count(F.when(capped, 1))).first()
        if count == full or not free:
            break
        level, full = left / free, count
    return sources.select("source", "source_size", "place",
                          F.least(F.col("limit"), F.col("weight") * level).alias("target"))


def _copies(rate: Column) -> Column:
    """How many whole numbers the running sum of expected copies crosses at a row."""
    up_to = lambda n: F.floor(n * rate + F.col("offset") + 1e-9)
    return up_to(F.col("rank") + 1) - up_to(F.col("rank"))


def _rates(placed: DataFrame, targets: DataFrame, most: float) -> DataFrame:
    """Expected copies of a document, by source (``place``) and size ``class``.

    From the largest class to the smallest, each takes its share of what the target still lacks, so
    every class makes up for what whole copies of the larger documents brought or left out.
    """
    left = targets.select("place", F.col("target").alias("lacks"), F.col("source_size").alias("of"))
    rates = []
    # At most 22 classes, as sizes are 64-bit numbers.
    for (size_class,) in placed.select("class").distinct().orderBy(F.desc("class")).collect():
        rate = F.when(F.col("of") > 0, F.least(F.lit(most), F.greatest(F.lit(0.0), F.col("lacks") / F.col("of")))).otherwise(0.0)
        rated = left.withColumn("rate", rate)
        drawn = (placed.where(F.col("class") == size_class).join(rated.select("place", "rate"), "place").groupBy("place")
                 .agg(F.sum(F.col("size") * _copies(F.col("rate"))).alias("drawn"), F.sum("size").alias("held")))
        left = materialize(rated.join(drawn, "place", "left").select(
            "place", (F.col("lacks") - F.coalesce("drawn", F.lit(0))).alias("lacks"),
            (F.col("of") - F.coalesce("held", F.lit(0))).alias("of"), "rate", F.lit(size_class).alias("class")), "rates")
        rates.append(left.select("place", "class", "rate"))
        left = left.select("place", "lacks", "of")
    return functools.reduce(DataFrame.unionByName, rates) if rates else placed.select("place", "class", F.lit(0.0).alias("rate"))


def mixed(sized: DataFrame, weights: list[float], share: float = 1.5, most: float = 2.0, seed: int = 17) -> DataFrame:
    """``sized`` with ``copies``, how often the mix holds each row, and its source's size and target.

    ``sized`` needs ``source``, ``size`` and ``key``; other columns pass through, but for those named
    copies, source_size or target, which are replaced.  Documents of a source are sorted by size, and
    each adds its expected copies to a running sum, shifted by one random offset per source; a
    document is taken once for each whole number the sum crosses there.  The result depends on the
    rows and the seed alone.  Empty documents count 0 and may be taken or not.
    """
    targets = source_targets(sized, weights, share, most)
    given = sized.select(F.struct(*(c for c in sized.columns if c not in ("copies", "source_size", "target"))).alias("row"),
                         F.col("source").alias("named"), "size", "key")
    named = (given.join(F.broadcast(targets) if targets.count() <= 10_000 else targets, F.col("named").eqNullSafe(F.col("source")))
             .select("row", "size", "key", "place", "source_size", "target"))
    # Sizes of one class differ by less than a factor of eight.
    size_class = F.floor(F.length(F.bin("size")) / 3)
    offset = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("place")), 11) / float(1 << 53)
    placed = ranked(named.withColumn("class", size_class), "place", ["size", "key"]).withColumn("offset", offset)
    return (placed.join(_rates(placed, targets, most), ["place", "class"])
            .select("row.*", "source_size", "target", _copies(F.col("rate")).alias("copies")))
