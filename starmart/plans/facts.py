"""Facts of the sales mart: one row per order line and one row per invoice line.

Both facts keep every source line, repeats included, and resolve each business id to a
surrogate key; a null or unknown id gives the Unknown member ``-1``.  The customer is
resolved as of the transaction date with an equi-join on the customer id plus a range
condition.  What belongs to an order or invoice is resolved on its header, so the lines, which
are many more, are joined with a finished header once.  Customer ids are heavily skewed (one
national account carries a large share of all orders); adaptive execution splits skewed join
partitions at run time, and the small dimensions are broadcast from their measured size.  Date
keys are computed by expression, so the calendar is never joined.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.calendar import DEFAULT_END, DEFAULT_START, date_key
from starmart.operators.keys import UNKNOWN_KEY, lookup_as_of, lookup_key

FACT_ORDER_COLUMNS = (
    "order_line_id", "order_id", "backorder_order_id", "customer_key", "city_key", "stock_item_key",
    "salesperson_key", "picker_key", "order_date_key", "expected_delivery_date_key", "picked_date_key",
    "invoice_date_key", "ordered_quantity", "picked_quantity", "backordered_quantity", "is_backordered",
    "invoiced_quantity", "unit_price", "tax_rate", "total_excluding_tax", "tax_amount", "total_including_tax",
    "backordered_amount_excluding_tax", "days_order_to_invoice",
)
# What the facts read of cleaned lines and invoices.
ORDER_LINE_INPUT = ("order_line_id", "order_id", "stock_item_id", "quantity", "unit_price", "tax_rate", "picked_quantity")
INVOICE_LINE_INPUT = ("invoice_line_id", "invoice_id", "stock_item_id", "quantity", "unit_price", "tax_rate", "tax_amount",
                      "line_profit", "extended_price")
INVOICE_INPUT = ("invoice_id", "customer_id", "bill_to_customer_id", "order_id", "salesperson_person_id", "invoice_date",
                 "confirmed_delivery_time")
FACT_SALE_COLUMNS = (
    "invoice_line_id", "invoice_id", "order_id", "customer_key", "bill_to_customer_key", "city_key",
    "stock_item_key", "salesperson_key", "invoice_date_key", "delivery_date_key", "quantity", "unit_price",
    "tax_rate", "tax_amount", "total_excluding_tax", "total_including_tax", "profit", "days_order_to_invoice",
    "days_invoice_to_delivery",
)


def customer_versions_with_city(dim_customer: DataFrame, dim_city: DataFrame) -> DataFrame:
    """Customer versions with the surrogate key of their delivery city resolved once.

    Resolving the city on the versions, not on the facts, saves a join per fact row.
    """
    versions = dim_customer.where(F.col("customer_id").isNotNull()).select(
        "customer_id", "customer_key", "effective_start_date", "effective_end_date", "delivery_city_id")
    return lookup_key(versions, dim_city, "delivery_city_id", "city_id", "city_key", "city_key")


def with_invoiced(order_lines: DataFrame, invoice_lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """Order lines with the invoiced quantity and earliest invoice date of their (order, item).

    Every invoice line counts, and the order-line grain stays even when an order lists the same item
    on several of them.  Both kinds of lines are dealt out by order together, which is also how order
    lines meet their header, so each is moved once.
    """
    heads = invoices.select("invoice_id", "order_id", "invoice_date")
    invoiced = invoice_lines.select("invoice_id", "stock_item_id", F.col("quantity").alias("_invoiced")).join(heads, "invoice_id")
    invoiced = invoiced.where("order_id is not null and stock_item_id is not null").drop("invoice_id")
    both = order_lines.withColumn("_is_line", F.lit(True)).unionByName(invoiced, allowMissingColumns=True)
    pair = Window.partitionBy("order_id", "stock_item_id")
    both = both.repartition("order_id").withColumns({"invoiced_quantity": F.sum("_invoiced").over(pair),
                                                     "invoice_date": F.min("invoice_date").over(pair)})
    return both.where("_is_line").drop("_is_line", "_invoiced")


def order_measures(lines: DataFrame) -> DataFrame:
    """Backorder, value and tax measures of order lines.

    Backordered quantity is ``max(quantity - picked, 0)`` with a null pick counting as
    fully picked.  Tax is net x rate / 100 rounded half up to cents per line.
    """
    q, p, price, rate = F.col("quantity"), F.col("picked_quantity"), F.col("unit_price"), F.col("tax_rate")
    backordered = F.greatest(q - F.coalesce(p, q), F.lit(0))
    net = (q * price).cast("decimal(18,2)")
    tax = F.round((net * rate).cast("decimal(30,5)") * F.lit(0.01).cast("decimal(3,2)"), 2).cast("decimal(18,2)")
    return lines.withColumns({
        "backordered_quantity": backordered.cast("int"),
        "total_excluding_tax": net,
        "tax_amount": tax,
    }).withColumns({
        "is_backordered": F.col("backordered_quantity") > 0,
        "total_including_tax": (F.col("total_excluding_tax") + F.col("tax_amount")).cast("decimal(18,2)"),
        "backordered_amount_excluding_tax": (F.col("backordered_quantity") * price).cast("decimal(18,2)"),
    })


def _with_headers(lines: DataFrame, headers: DataFrame, on: str) -> DataFrame:
    """Lines with the columns of their header; without a header, surrogate keys are Unknown."""
    keys = [c for c in headers.columns if c.endswith("_key")]
    return lines.join(headers, on, "left").withColumns(
        {k: F.coalesce(F.col(k), F.lit(UNKNOWN_KEY)).cast("bigint") for k in keys})


def fact_order(order_lines: DataFrame, sales_orders: DataFrame, invoice_lines: DataFrame, invoices: DataFrame,
               dim_customer: DataFrame, dim_city: DataFrame, dim_stock_item: DataFrame, dim_employee: DataFrame,
               calendar_start: dt.date = DEFAULT_START, calendar_end: dt.date = DEFAULT_END) -> DataFrame:
    """The order-line fact from cleaned order lines, headers and invoice lines."""
    header = sales_orders.select(
        "order_id", "customer_id", "salesperson_person_id", "picked_by_person_id", "backorder_order_id",
        "order_date", "expected_delivery_date", F.to_date("picking_completed_when").alias("picked_date"))
    header = lookup_as_of(header, customer_versions_with_city(dim_customer, dim_city), on="customer_id",
                          at="order_date", business_key="customer_id", key="customer_key",
                          start="effective_start_date", end="effective_end_date", out="customer_key",
                          carry={"city_key": "city_key"})
    header = lookup_key(header, dim_employee, "salesperson_person_id", "person_id", "employee_key", "salesperson_key")
    header = lookup_key(header, dim_employee, "picked_by_person_id", "person_id", "employee_key", "picker_key")
    lines = order_lines.select(*ORDER_LINE_INPUT)
    f = with_invoiced(lines, invoice_lines, invoices)
    f = _with_headers(f, header.drop("customer_id", "salesperson_person_id", "picked_by_person_id"), "order_id")
    f = order_measures(f).withColumns({
        "invoiced_quantity": F.coalesce(F.col("invoiced_quantity"), F.lit(0)).cast("bigint"),
        "days_order_to_invoice": F.datediff("invoice_date", "order_date").cast("int"),
    })
    f = lookup_key(f, dim_stock_item, "stock_item_id", "stock_item_id", "stock_item_key", "stock_item_key")

    def dk(column: str):
        return date_key(F.col(column), calendar_start, calendar_end)

    return f.select(
        "order_line_id", "order_id", "backorder_order_id", "customer_key", "city_key", "stock_item_key",
        "salesperson_key", "picker_key",
        dk("order_date").alias("order_date_key"), dk("expected_delivery_date").alias("expected_delivery_date_key"),
        dk("picked_date").alias("picked_date_key"), dk("invoice_date").alias("invoice_date_key"),
        F.col("quantity").alias("ordered_quantity"), "picked_quantity", "backordered_quantity", "is_backordered",
        "invoiced_quantity", "unit_price", "tax_rate", "total_excluding_tax", "tax_amount", "total_including_tax",
        "backordered_amount_excluding_tax", "days_order_to_invoice")


def fact_sale(invoice_lines: DataFrame, invoices: DataFrame, sales_orders: DataFrame, dim_customer: DataFrame,
              dim_city: DataFrame, dim_stock_item: DataFrame, dim_employee: DataFrame,
              calendar_start: dt.date = DEFAULT_START, calendar_end: dt.date = DEFAULT_END) -> DataFrame:
    """The invoice-line fact; customer and bill-to versions are those valid on the invoice date."""
    header = invoices.select("invoice_id", "customer_id", "bill_to_customer_id", "order_id", "salesperson_person_id",
                             "invoice_date", F.to_date("confirmed_delivery_time").alias("delivery_date"))
    orders = sales_orders.select(F.col("order_id").alias("_o_id"), F.col("order_date"))
    header = header.join(orders, header["order_id"] == orders["_o_id"], "left").drop("_o_id")
    versions = customer_versions_with_city(dim_customer, dim_city)
    header = lookup_as_of(header, versions, on="customer_id", at="invoice_date", business_key="customer_id",
                          key="customer_key", start="effective_start_date", end="effective_end_date",
                          out="customer_key", carry={"city_key": "city_key"})
    # Most customers pay for themselves; only the invoices of others are moved for a second lookup.
    is_payer = F.coalesce(F.col("bill_to_customer_id") == F.col("customer_id"), F.lit(False))
    others = lookup_as_of(header.where(~is_payer), versions, on="bill_to_customer_id", at="invoice_date",
                          business_key="customer_id", key="customer_key", start="effective_start_date",
                          end="effective_end_date", out="bill_to_customer_key")
    header = header.where(is_payer).withColumn("bill_to_customer_key", F.col("customer_key")).unionByName(others)
    header = lookup_key(header, dim_employee, "salesperson_person_id", "person_id", "employee_key", "salesperson_key")
    lines = invoice_lines.select(*INVOICE_LINE_INPUT)
    f = _with_headers(lines, header.drop("customer_id", "bill_to_customer_id", "salesperson_person_id"), "invoice_id")
    f = lookup_key(f, dim_stock_item, "stock_item_id", "stock_item_id", "stock_item_key", "stock_item_key")
    return f.select(
        "invoice_line_id", "invoice_id", "order_id", "customer_key", "bill_to_customer_key", "city_key",
        "stock_item_key", "salesperson_key",
        date_key(F.col("invoice_date"), calendar_start, calendar_end).alias("invoice_date_key"),
        date_key(F.col("delivery_date"), calendar_start, calendar_end).alias("delivery_date_key"),
        "quantity", "unit_price", "tax_rate", "tax_amount",
        (F.col("extended_price") - F.col("tax_amount")).cast("decimal(18,2)").alias("total_excluding_tax"),
        F.col("extended_price").alias("total_including_tax"),
        F.col("line_profit").alias("profit"),
        F.datediff("invoice_date", "order_date").cast("int").alias("days_order_to_invoice"),
        F.datediff("delivery_date", "invoice_date").cast("int").alias("days_invoice_to_delivery"))
