"""Jobs over ledgers delivered as text files: receivables, stock movements and purchases.

``files`` holds the delivered files (:mod:`starmart.sources.delimited`).  A record is often sent
again once it has changed; the version in the greatest file, and the last one there, counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.calendar import date_key
from starmart.functions.clean import conform
from starmart.operators.keys import UNKNOWN_KEY
from starmart.sources.delimited import read_files
from starmart.sources.sinks import materialize

TRANSACTION = (("customer_transaction_id", "long"), ("customer_id", "long"), ("transaction_type_id", "long"),
               ("invoice_id", "long"), ("payment_method_id", "long"), ("transaction_date", "date"),
               ("amount_excluding_tax", "money"), ("tax_amount", "money"), ("transaction_amount", "money"),
               ("outstanding_balance", "money"), ("finalization_date", "date"), ("is_finalized", "bool"))
MOVEMENT = (("stock_item_transaction_id", "long"), ("stock_item_id", "long"), ("transaction_type_id", "long"),
            ("transaction_occurred_when", "timestamp"), ("quantity", "rate"))
PURCHASED_MOVEMENT = (*MOVEMENT, ("purchase_order_id", "long"))
PURCHASE_ORDER = (("purchase_order_id", "long"), ("supplier_id", "long"), ("order_date", "date"),
                  ("expected_delivery_date", "date"))
PURCHASE_LINE = (("purchase_order_line_id", "long"), ("purchase_order_id", "long"), ("stock_item_id", "long"),
                 ("ordered_outers", "int"), ("received_outers", "int"), ("expected_unit_price_per_outer", "money"),
                 ("last_receipt_date", "date"), ("is_order_line_finalized", "bool"))
# Transaction types of stock movements.
ISSUE, RECEIPT = 10, 11


def versions(files: DataFrame, extract: str, spec: tuple) -> DataFrame:
    """Typed records of one extract with file_id and record_no; those without an id are left out."""
    parsed = read_files(files.where(F.col("extract_name") == extract))
    typed = conform(parsed, [*((name, rule, f"fields.{name}") for name, rule in spec), ("file_id", "raw"),
                             ("record_no", "raw")])
    return typed.where(F.col(spec[0][0]).isNotNull())


def latest(files: DataFrame, extract: str, spec: tuple) -> DataFrame:
    """The last version of each record of an extract."""
    key, *others = (name for name, _ in spec)
    last = versions(files, extract, spec).groupBy(key).agg(
        F.max_by(F.struct(*others), F.struct("file_id", "record_no")).alias("last"))
    return last.select(key, "last.*")


def receivables_by_age(files: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Unpaid balance per customer by days since the transaction, at ``as_of`` (default: the latest date).

    ``unreadable`` counts transactions whose balance can't be read; ``undated`` sums those without a date.
    """
    ledger = materialize(latest(files, "customer_transactions", TRANSACTION)
                         .select("customer_id", "transaction_date", "outstanding_balance"), "ledger")
    as_of = as_of or ledger.agg(F.max("transaction_date")).first()[0]
    age = F.datediff(F.lit(as_of).cast("date"), "transaction_date")

    def total(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("outstanding_balance"))), F.lit(0)).cast("decimal(28,2)")

    return (ledger.where("outstanding_balance is null or outstanding_balance <> 0").groupBy("customer_id")
            .agg(total(F.lit(True)).alias("balance"), total(age <= 30).alias("days_0_30"),
                 total(age.between(31, 60)).alias("days_31_60"), total(age.between(61, 90)).alias("days_61_90"),
                 total(age > 90).alias("days_over_90"), total(age.isNull()).alias("undated"),
                 F.count_if(F.col("outstanding_balance").isNull()).alias("unreadable")))


def reconcile_invoices(files: DataFrame, invoices: DataFrame, invoice_lines: DataFrame) -> DataFrame:
    """Invoices whose lines disagree with the customer ledger, or that only one of the two knows.

    ``invoices`` and ``invoice_lines`` are typed; a line that was sent again counts once.
    """
    lines = (invoice_lines.select("invoice_line_id", "invoice_id", "extended_price").dropDuplicates(["invoice_line_id"])
             .groupBy("invoice_id").agg(F.sum("extended_price").alias("invoiced_amount")))
    sales = (invoices.select("invoice_id").where("invoice_id is not null").distinct().join(lines, "invoice_id", "left")
             .withColumn("sold", F.lit(True)))
    ledger = (latest(files, "customer_transactions", TRANSACTION).where("invoice_id is not null").groupBy("invoice_id")
              .agg(F.sum("transaction_amount").alias("ledger_amount")).withColumn("booked", F.lit(True)))
    problem = (F.when(F.col("booked").isNull(), "missing_in_ledger").when(F.col("sold").isNull(), "missing_in_sales")
               .when(~F.col("invoiced_amount").eqNullSafe(F.col("ledger_amount")), "amount_differs"))
    amounts = [F.col(c).cast("decimal(28,2)").alias(c) for c in ("invoiced_amount", "ledger_amount")]
    return (sales.join(ledger, "invoice_id", "full").select("invoice_id", problem.alias("problem"), *amounts)
            .where("problem is not null")
            .withColumn("difference", (F.col("ledger_amount") - F.col("invoiced_amount")).cast("decimal(28,2)")))


def stock_by_month(files: DataFrame) -> DataFrame:
    """Opening, received, issued, adjusted and closing quantity per item and calendar month.

    Months run from an item's first movement to the latest month of any item.  Movements without a
    readable time enter no balance and form a row of their own, without month, opening and closing.
    """
    kind, quantity = F.col("transaction_type_id"), F.coalesce("quantity", F.lit(0))
    sums = {"received": kind.eqNullSafe(F.lit(RECEIPT)), "issued": kind.eqNullSafe(F.lit(ISSUE)),
            "adjusted": F.coalesce(~kind.isin(ISSUE, RECEIPT), F.lit(True))}
    moved = materialize(
        latest(files, "stock_item_transactions", MOVEMENT)
        .groupBy("stock_item_id", F.trunc("transaction_occurred_when", "month").alias("month"))
        .agg(*(F.sum(F.when(c, quantity).otherwise(0)).cast("decimal(28,3)").alias(n) for n, c in sums.items())), "moved")
    last = moved.agg(F.max("month")).first()[0]
    months = (moved.where("month is not null").groupBy("stock_item_id").agg(F.min("month").alias("first"))
              .select("stock_item_id", F.explode(F.sequence("first", F.lit(last).cast("date"), F.expr("interval 1 month")))
                      .alias("month"), *(F.lit(0).cast("decimal(28,3)").alias(n) for n in sums)))
    full = (moved.unionByName(months).groupBy("stock_item_id", "month")
            .agg(*(F.sum(n).cast("decimal(28,3)").alias(n) for n in sums)))
    change = F.col("received") + F.col("issued") + F.col("adjusted")
    so_far = F.sum(F.when(F.col("month").isNotNull(), change)).over(Window.partitionBy("stock_item_id").orderBy("month"))
    return full.withColumn("closing", so_far).select(
        "stock_item_id", F.date_format("month", "yyyy-MM").alias("calendar_month"),
        F.when(F.col("month").isNotNull(), F.col("closing") - change).cast("decimal(28,3)").alias("opening"), *sums,
        F.when(F.col("month").isNotNull(), F.col("closing")).cast("decimal(28,3)").alias("closing"))


def fact_purchase(files: DataFrame, dim_stock_item: DataFrame) -> DataFrame:
    """One row per purchase order line: what was ordered, what arrived and how late."""
    orders = latest(files, "purchase_orders", PURCHASE_ORDER)
    items = (dim_stock_item.where("stock_item_id is not null").groupBy("stock_item_id")
             .agg(F.min(F.struct("stock_item_key", "quantity_per_outer")).alias("item")))
    lines = (latest(files, "purchase_order_lines", PURCHASE_LINE).join(orders, "purchase_order_id", "left")
             .join(items, "stock_item_id", "left"))
    ordered, received = F.col("ordered_outers"), F.coalesce("received_outers", F.lit(0))
    return lines.select(
        "purchase_order_line_id", "purchase_order_id", "supplier_id",
        F.coalesce("item.stock_item_key", F.lit(UNKNOWN_KEY)).cast("bigint").alias("stock_item_key"),
        *(date_key(F.col(d)).alias(f"{d}_key") for d in ("order_date", "expected_delivery_date", "last_receipt_date")),
        "ordered_outers", "received_outers",
        F.when(ordered > received, ordered - received).when(ordered.isNotNull(), 0).cast("int").alias("open_outers"),
        (ordered.cast("bigint") * F.col("item.quantity_per_outer")).alias("ordered_quantity"),
        (ordered * F.col("expected_unit_price_per_outer")).cast("decimal(28,2)").alias("expected_amount"),
        F.datediff("last_receipt_date", "expected_delivery_date").alias("days_late"),
        F.col("is_order_line_finalized").alias("is_finalized"))


def items_bought_together(order_lines: DataFrame) -> DataFrame:
    """Pairs of products that orders hold together, and how much more often than by chance (lift)."""
    held = materialize(order_lines.select("order_id", "stock_item_id").distinct(), "held")
    orders = held.select("order_id").distinct().count()
    alone = held.groupBy("stock_item_id").agg(F.count("*").alias("n"))
    a, b = (held.select("order_id", F.col("stock_item_id").alias(f"item_{s}")) for s in "ab")
    pairs = (a.join(b, "order_id").where("item_a < item_b").groupBy("item_a", "item_b")
             .agg(F.count("*").alias("orders_together")))
    for s in "ab":
        pairs = pairs.join(alone.select(F.col("stock_item_id").alias(f"item_{s}"), F.col("n").alias(f"n_{s}")), f"item_{s}")
    together = F.col("orders_together").cast("double")
    return pairs.select("item_a", "item_b", "orders_together", (together / F.col("n_a")).alias("share_of_a"),
                        (together / F.col("n_b")).alias("share_of_b"),
                        (together * orders / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift"))
