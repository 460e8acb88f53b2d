"""Stock valued first in, first out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.clean import conform
from starmart.functions.ratios import rounded_quotient
from starmart.operators.running import next_values, running_total


def matched_units(movements: DataFrame) -> DataFrame:
    """Which incoming movement every outgoing unit came from.

    ``movements`` has item, id, occurred (null: last) and quantity, positive for units that come in.
    The nth unit out of an item is the nth unit in.  Each movement covers a stretch of its item's
    units; every end of a stretch closes a piece that belongs to one movement on each side.  Returns
    item, incoming_id, outgoing_id and quantity, with a null id where the other side has no units.
    """
    moved = movements.where("item is not null and quantity <> 0").select(
        "item", "id", (F.col("quantity") > 0).alias("comes_in"), F.col("occurred").isNull().alias("undated"), "occurred",
        F.abs("quantity").cast("decimal(28,3)").alias("units"))
    placed = running_total(moved, ["item", "comes_in"], ["undated", "occurred", "id"], "units", "upto").withColumn(
        "upto", F.col("upto").cast("decimal(28,3)"))
    stretch = F.struct("id", (F.col("upto") - F.col("units")).cast("decimal(28,3)").alias("start"))
    ends = placed.groupBy("item", "upto").agg(F.max(F.when(F.col("comes_in"), stretch)).alias("incoming"),
                                              F.max(F.when(~F.col("comes_in"), stretch)).alias("outgoing"))
    pieces = next_values(ends, ["item"], "upto", ["incoming", "outgoing"])
    # Beyond the last unit of one side, the other side's pieces start there.
    totals = placed.groupBy("item").agg(F.max(F.when(F.col("comes_in"), F.col("upto"))).alias("all_in"),
                                        F.max(F.when(~F.col("comes_in"), F.col("upto"))).alias("all_out"))
    start = F.greatest(F.coalesce("incoming.start", "all_in"), F.coalesce("outgoing.start", "all_out"))
    return pieces.join(totals, "item").select(
        "item", F.col("incoming.id").alias("incoming_id"), F.col("outgoing.id").alias("outgoing_id"),
        (F.col("upto") - F.coalesce(start, F.lit(0))).cast("decimal(28,3)").alias("quantity"))


def fifo_valuation(movements: DataFrame, purchase_lines: DataFrame, stock_items: DataFrame) -> DataFrame:
    """Matched units of every item with what they cost.

    ``movements`` and ``purchase_lines`` hold the last version of each record.  A unit costs the price
    per outer of the purchase line that its incoming movement names, shared out over the outer's units.
    """
    matched = matched_units(movements.select(
        F.col("stock_item_id").alias("item"), F.col("stock_item_transaction_id").alias("id"),
        F.col("transaction_occurred_when").alias("occurred"), "quantity"))
    prices = purchase_lines.groupBy("purchase_order_id", F.col("stock_item_id").alias("item")).agg(
        F.max_by("expected_unit_price_per_outer", "purchase_order_line_id").alias("price"))
    outers = conform(stock_items, [("item", "id", "stock_item_id"), ("per_outer", "int", "quantity_per_outer")]).dropDuplicates(["item"])
    receipts = movements.where("quantity > 0").select(F.col("stock_item_transaction_id").alias("incoming_id"), "purchase_order_id")
    priced = (matched.join(receipts, "incoming_id", "left").join(prices, ["purchase_order_id", "item"], "left")
              .join(outers, "item", "left"))
    return priced.select(F.col("item").alias("stock_item_id"), "incoming_id", "outgoing_id", "quantity",
                         rounded_quotient(F.col("quantity") * F.col("price"), F.col("per_outer")).alias("cost"))
