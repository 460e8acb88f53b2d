"""Weekly demand of each product and its forecast for the next weeks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.sources.sinks import materialize
from starmart.streaming.upsert import latest_per_key

HORIZON = 12
# How much a week counts against the week after it, from a short memory to a long one.
DECAYS = (0.7, 0.85, 0.93, 0.97, 0.99)
WEEK = dt.timedelta(weeks=1)


def weekly_demand(order_lines: DataFrame, sales_orders: DataFrame) -> DataFrame:
    """Quantity per stock_item_id and week_start (a Monday), with the last order date of the week.

    Both tables are typed.  The last version of a line counts; lines without quantity or date don't.
    """
    lines = latest_per_key(order_lines.select("order_line_id", "order_id", "stock_item_id", "quantity", "last_edited_when"),
                           "order_line_id", "last_edited_when", ["quantity"])
    dated = lines.where("quantity is not null").join(
        sales_orders.where("order_date is not null").select("order_id", "order_date"), "order_id")
    return dated.groupBy("stock_item_id", F.trunc("order_date", "week").alias("week_start")).agg(
        F.sum("quantity").alias("quantity"), F.max("order_date").alias("last_date"))


def _level(cut: dt.date, decay: float) -> Column:
    """Mean weekly demand of an item up to the week ``cut``, in which recent weeks count more."""
    age = lambda week: F.datediff(F.lit(cut), week) / 7
    known = F.col("week_start") <= F.lit(cut)
    weeks = age(F.min("week_start")) + 1
    total = F.sum(F.when(known, F.col("quantity") * F.pow(F.lit(decay), age(F.col("week_start")))))
    weight = (1 - F.pow(F.lit(decay), weeks)) / (1 - decay)
    return F.greatest(F.coalesce(F.when(weeks > 0, total / weight), F.lit(0.0)), F.lit(0.0))


def forecast(weekly: DataFrame) -> DataFrame:
    """Demand of the last 12 full weeks beside what would have been forecast, and the next 12 weeks.

    An item's forecast is its mean weekly demand with fading weights.  How fast they fade is chosen for
    all items together, by which choice would have had the least squared error over the 12 weeks before
    the forecast begins; so no forecast knows anything of the weeks that it is for.
    """
    weekly = materialize(weekly, "weekly")
    last_date = weekly.agg(F.max("last_date")).first()[0]
    columns = ["stock_item_id", "week_start", F.col("quantity").alias("actual_quantity")]
    if last_date is None:
        return weekly.select(*columns, F.lit(0.0).alias("forecast_quantity"))
    # The last week that is over, which the day after its Sunday shows.
    after = last_date + dt.timedelta(days=1)
    end = after - dt.timedelta(days=after.weekday()) - WEEK
    cuts = [end - n * HORIZON * WEEK for n in (2, 1, 0)]

    levels = [_level(cut, decay).alias(f"level_{c}_{d}") for c, cut in enumerate(cuts) for d, decay in enumerate(DECAYS)]
    in_span = lambda c: (F.col("week_start") > F.lit(cuts[c - 1])) & (F.col("week_start") <= F.lit(cuts[c]))
    spans = [F.coalesce(F.sum(F.when(in_span(c), F.col("quantity").cast("double") ** power)), F.lit(0.0)).alias(f"sum_{c}_{power}")
             for c in (1, 2) for power in (1, 2)]
    items = materialize(weekly.where(F.col("week_start") <= F.lit(end)).groupBy("stock_item_id").agg(*levels, *spans), "levels")
    # Squared error of a constant forecast over a span, from the span's sums.
    error = lambda c, d: F.sum(F.col(f"sum_{c}_2") - 2 * F.col(f"level_{c - 1}_{d}") * F.col(f"sum_{c}_1")
                               + HORIZON * F.col(f"level_{c - 1}_{d}") ** 2)
    errors = items.agg(*(error(c, d).alias(f"{c}_{d}") for c in (1, 2) for d in range(len(DECAYS)))).first()
    tested, coming = (min(range(len(DECAYS)), key=lambda d: errors[f"{c}_{d}"] or 0.0) for c in (1, 2))

    ahead = F.explode(F.sequence(F.lit(1 - HORIZON), F.lit(HORIZON))).alias("ahead")
    weeks = items.select("stock_item_id", F.col(f"level_1_{tested}").alias("tested"), F.col(f"level_2_{coming}").alias("coming"), ahead) \
                 .withColumn("week_start", F.date_add(F.lit(end), F.col("ahead") * 7))
    known = F.col("ahead") <= 0
    return weeks.join(weekly, ["stock_item_id", "week_start"], "left").select(
        "stock_item_id", "week_start", F.when(known, F.coalesce("quantity", F.lit(0).cast("bigint"))).alias("actual_quantity"),
        F.when(known, F.col("tested")).otherwise(F.col("coming")).alias("forecast_quantity"))
