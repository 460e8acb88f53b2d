"""Order lines and invoice lines matched as both arrive, in any order.

Two lines match if they name the same order and product and were edited at most 30 days apart.  A batch
matches anew only the orders that its lines belong to, or belonged to before they were corrected.  Lines
and matches are stored by batch; a batch that is retried replaces its own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.clean import integer
from starmart.sources.sinks import materialize, read_if_exists
from starmart.streaming.upsert import BATCH, VersionedTable

WAIT = dt.timedelta(days=30)
ORDERED, INVOICED = "ordered", "invoiced"


def line_table(sink: str) -> VersionedTable:
    """The order lines and invoice lines that have arrived."""
    return VersionedTable(f"{sink}/lines", ("side", "line_id"), ("last_edited_when", "quantity"))


def arriving_lines(order_lines: DataFrame, invoice_lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """Raw lines of both kinds in one form; an invoice line belongs to the order of its invoice.

    ``place`` is what can be matched on its own: an order, or a line whose order isn't known.
    """
    billed = invoice_lines.join(invoices.select("invoice_id", "order_id"), "invoice_id", "left")
    sides = [lines.select(F.lit(side).alias("side"), F.col(line_id).alias("line_id"), "order_id", "stock_item_id",
                          integer("quantity").alias("quantity"), "last_edited_when")
             for side, line_id, lines in ((ORDERED, "order_line_id", order_lines), (INVOICED, "invoice_line_id", billed))]
    return sides[0].unionByName(sides[1]).withColumn(
        "place", F.coalesce(F.col("order_id").cast("string"), F.concat_ws(" ", "side", "line_id")))


def matched(lines: DataFrame) -> DataFrame:
    """One row per matching pair, and one per line without a match; ``waits_from`` is when that was edited."""
    def side(name: str) -> DataFrame:
        return lines.where(F.col("side") == name).select(
            *(F.col(c).alias(f"{name}_{c}") for c in ("line_id", "place", "order_id", "stock_item_id", "quantity", "last_edited_when")))

    either = lambda c: F.coalesce(f"{ORDERED}_{c}", f"{INVOICED}_{c}")
    ordered_when = F.col("ordered_last_edited_when")
    pairs = side(ORDERED).join(side(INVOICED), (
        (F.col("ordered_place") == F.col("invoiced_place")) & (F.col("ordered_stock_item_id") == F.col("invoiced_stock_item_id"))
        & F.col("invoiced_last_edited_when").between(ordered_when - WAIT, ordered_when + WAIT)), "full")
    alone = F.col("ordered_line_id").isNull() | F.col("invoiced_line_id").isNull()
    return pairs.select(
        either("place").alias("place"), F.col("ordered_line_id").alias("order_line_id"),
        F.col("invoiced_line_id").alias("invoice_line_id"), either("order_id").alias("order_id"),
        either("stock_item_id").alias("stock_item_id"), "ordered_quantity", "invoiced_quantity",
        F.when(alone, either("last_edited_when")).alias("waits_from"))


def merge_lines(batch: DataFrame, sink: str, batch_id: int) -> None:
    """Stores a batch of :func:`arriving_lines` and matches the orders that it touches."""
    spark, table = batch.sparkSession, line_table(sink)
    table.append(batch, batch_id)
    stored = spark.read.parquet(table.path)
    new = stored.where(F.col(BATCH) == batch_id).select(*table.key).distinct()
    # Every version counts here: a corrected line leaves the order that it named before.
    touched = materialize(stored.join(new, list(table.key), "left_semi").select("place").distinct(), "touched")
    lines = table.read_touched(touched, "place").join(touched, "place", "left_semi")
    # An order that all lines have left keeps one row without lines, which strikes out its earlier matches.
    touched.join(matched(lines), "place", "left").write.mode("overwrite").parquet(f"{sink}/matches/{BATCH}={batch_id}")


def matches(spark: SparkSession, sink: str, complete_until: dt.datetime | None = None) -> DataFrame | None:
    """The matches after all batches, or None before the first.

    While lines still arrive, ``complete_until`` says up to which edit time all have: a line without a
    match is then left out for as long as a partner could still come.  Without it, the input has ended.
    """
    rows = read_if_exists(spark, f"{sink}/matches")
    if rows is None:
        return None
    newest = rows.groupBy("place").agg(F.max(BATCH).alias(BATCH))
    found = rows.join(newest, ["place", BATCH]).where("order_line_id is not null or invoice_line_id is not null")
    if complete_until is not None:
        found = found.where(F.col("waits_from").isNull() | (F.col("waits_from") + WAIT < F.lit(complete_until)))
    return found.drop("place", BATCH, "waits_from")


def match_lines(order_lines: DataFrame, invoice_lines: DataFrame, invoices: DataFrame, sink: str, checkpoint: str):
    """Keeps the matches under ``sink`` current from streams of raw order lines and invoice lines."""
    query = (arriving_lines(order_lines, invoice_lines, invoices).writeStream
             .foreachBatch(lambda batch, batch_id: merge_lines(batch, sink, batch_id))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return query
