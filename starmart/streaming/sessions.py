"""User sessions kept current from a stream of events in any order.

Events of a user belong together as long as no pause between them is longer than 30 minutes.  A batch
finds the stored sessions that its events touch, and builds those anew from their events and its own,
so a late event extends a session or joins two into one.  Sessions that were taken up by another are
struck out.  Sessions and events are stored by batch; a batch that is retried replaces its own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.sources.sinks import materialize, read_if_exists
from starmart.streaming.upsert import BATCH, latest_per_key

PAUSE = dt.timedelta(minutes=30)


def _pieces(events: DataFrame) -> DataFrame:
    """First and last event of each user's half hours, with the start of the session they belong to.

    Events of one half hour are always one session, so the window runs over half hours, of which even
    the busiest user has few.
    """
    pieces = events.groupBy("user_id", _half_hour(F.col("ts")).alias("slot")).agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    order = Window.partitionBy("user_id").orderBy("slot")
    before = F.lag("last").over(order)
    starts = F.when(before.isNull() | (F.col("first") > before + PAUSE), F.col("first"))
    return pieces.withColumn("starts", starts).withColumn("session_start", F.last("starts", ignorenulls=True).over(order)).drop("starts")


def _half_hour(ts: Column) -> Column:
    return F.unix_date(F.to_date(ts)) * 48 + F.hour(ts) * 2 + F.floor(F.minute(ts) / 30)


def sessions(events: DataFrame) -> DataFrame:
    """The sessions of all given events: user_id, ts, event_id and event_type."""
    placed = events.withColumn("slot", _half_hour(F.col("ts"))).join(_pieces(events).select("user_id", "slot", "session_start"), ["user_id", "slot"])
    # Each event once, so that counting needs no task to hold a session's ids.
    once = placed.groupBy("user_id", "session_start", "event_id").agg(F.max("ts").alias("last"), F.max(F.coalesce(
        F.col("event_type") == "purchase", F.lit(False))).alias("purchase"))
    return once.groupBy("user_id", "session_start").agg(
        F.max("last").alias("session_end"), F.count(F.lit(1)).alias("events"), F.count_if("purchase").alias("purchases"))


def _by_day(spans: DataFrame, start: str, end: str) -> DataFrame:
    """Each span once for every day on which an event could touch it."""
    return spans.withColumn("day", F.explode(F.sequence(F.to_date(F.col(start) - PAUSE), F.to_date(F.col(end) + PAUSE))))


def stored_sessions(spark: SparkSession, sink: str, before: int | None = None) -> DataFrame | None:
    """The sessions after all batches, or after those before one; None before the first."""
    rows = read_if_exists(spark, f"{sink}/sessions")
    if rows is None:
        return None
    if before is not None:
        rows = rows.where(F.col(BATCH) < before)
    return latest_per_key(rows, ("user_id", "session_start"), BATCH).where("events > 0").drop(BATCH)


def finished(found: DataFrame, complete_until: dt.datetime) -> DataFrame:
    """The sessions that no event can join any more, once all events up to a time have arrived."""
    return found.where(F.col("session_end") + PAUSE < F.lit(complete_until))


def merge_events(batch: DataFrame, sink: str, batch_id: int) -> None:
    """Brings the stored sessions up to date with a batch of events; those without user or time belong to none."""
    spark, path = batch.sparkSession, f"{sink}/events/{BATCH}={batch_id}"
    batch.where("user_id is not null and ts is not null").select("user_id", "ts", "event_id", "event_type").distinct() \
         .write.mode("overwrite").parquet(path)
    new = spark.read.parquet(path)
    old = stored_sessions(spark, sink, batch_id)
    if old is None:
        result = sessions(new)
    else:
        spans = _pieces(new).groupBy("user_id", F.col("session_start").alias("first")).agg(F.max("last").alias("last"))
        near = _by_day(old, "session_start", "session_end").join(_by_day(spans, "first", "last"), ["user_id", "day"]).where(
            (F.col("session_start") <= F.col("last") + PAUSE) & (F.col("session_end") >= F.col("first") - PAUSE))
        touched = materialize(near.select(*old.columns).distinct(), "touched")
        earlier = spark.read.parquet(f"{sink}/events").where(F.col(BATCH) < batch_id).withColumn("day", F.to_date("ts")).join(
            _by_day(touched.select("user_id", "session_start", "session_end"), "session_start", "session_end"), ["user_id", "day"]).where(
            F.col("ts").between(F.col("session_start"), F.col("session_end"))).select(*new.columns)
        fresh = materialize(sessions(earlier.unionByName(new).distinct()), "fresh")
        struck = touched.join(fresh, ["user_id", "session_start"], "left_anti").withColumn("events", F.lit(0).cast("bigint"))
        result = fresh.unionByName(struck)
    result.write.mode("overwrite").parquet(f"{sink}/sessions/{BATCH}={batch_id}")


def event_sessions(stream: DataFrame, sink: str, checkpoint: str):
    """Keeps the sessions under ``sink`` current from a stream of events."""
    query = (stream.writeStream.foreachBatch(lambda batch, batch_id: merge_events(batch, sink, batch_id))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return query
