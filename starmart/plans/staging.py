"""Typed views of the raw sales extracts.

Each function conforms one raw table with the cleaning rules of
:mod:`starmart.functions.clean`.  No row is dropped or de-duplicated, except that a
customer extract keeps one row per customer because its repeats are exact copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.clean import conform, text

ORDER_LINES = (
    ("order_line_id", "id"), ("order_id", "id"), ("stock_item_id", "id"), ("description", "raw"),
    ("package_type_id", "id"), ("quantity", "int"), ("unit_price", "money"), ("tax_rate", "rate"),
    ("picked_quantity", "int"), ("picking_completed_when", "timestamp"), ("last_edited_when", "raw"),
)
SALES_ORDERS = (
    ("order_id", "id"), ("customer_id", "id"), ("salesperson_person_id", "id"), ("picked_by_person_id", "id"),
    ("contact_person_id", "id"), ("backorder_order_id", "id"), ("order_date", "date"),
    ("expected_delivery_date", "date"), ("customer_purchase_order_number", "raw"),
    ("is_undersupply_backordered", "raw"), ("picking_completed_when", "timestamp"), ("last_edited_when", "raw"),
)
INVOICES = (
    ("invoice_id", "id"), ("customer_id", "id"), ("bill_to_customer_id", "id"), ("order_id", "id"),
    ("delivery_method_id", "id"), ("contact_person_id", "id"), ("accounts_person_id", "id"),
    ("salesperson_person_id", "id"), ("packed_by_person_id", "id"), ("invoice_date", "date"),
    ("customer_purchase_order_number", "raw"), ("delivery_instructions", "raw"), ("total_dry_items", "raw"),
    ("total_chiller_items", "raw"), ("confirmed_delivery_time", "timestamp"), ("confirmed_received_by", "raw"),
    ("last_edited_when", "raw"),
)
INVOICE_LINES = (
    ("invoice_line_id", "id"), ("invoice_id", "id"), ("stock_item_id", "id"), ("description", "raw"),
    ("package_type_id", "id"), ("quantity", "int"), ("unit_price", "money"), ("tax_rate", "rate"),
    ("tax_amount", "money"), ("line_profit", "money"), ("extended_price", "money"), ("last_edited_when", "raw"),
)
CUSTOMERS = (
    ("customer_id", "id"), ("extract_no", "raw"), ("extracted_at", "raw"), ("customer_name", "text"),
    ("bill_to_customer_id", "id"), ("customer_category_id", "id"), ("buying_group_id", "id"),
    ("primary_contact_person_id", "id"), ("alternate_contact_person_id", "id"), ("delivery_method_id", "id"),
    ("delivery_city_id", "id"), ("credit_limit", "money"), ("account_opened_date", "date"),
    ("standard_discount_percentage", "rate"), ("is_statement_sent", "raw"), ("is_on_credit_hold", "bool"),
    ("payment_days", "int"), ("phone_number", "text"), ("website_url", "text"), ("delivery_address_line", "text"),
)


def clean_order_lines(order_lines: DataFrame) -> DataFrame:
    """Typed order lines; repeated and corrected rows stay."""
    return conform(order_lines, ORDER_LINES)


def clean_sales_orders(sales_orders: DataFrame) -> DataFrame:
    """Typed order headers."""
    return conform(sales_orders, SALES_ORDERS)


def clean_invoices(invoices: DataFrame) -> DataFrame:
    """Typed invoice headers."""
    return conform(invoices, INVOICES)


def clean_invoice_lines(invoice_lines: DataFrame) -> DataFrame:
    """Typed invoice lines; re-sent copies stay."""
    return conform(invoice_lines, INVOICE_LINES)


def clean_customers(customers: DataFrame, extract_no: int | None = None) -> DataFrame:
    """Typed customer extracts, one row per (customer, extract).

    A customer sent twice within one extract is an exact copy, so one row per key is kept.
    With ``extract_no`` only that extract is returned.
    """
    if extract_no is not None:
        customers = customers.where(F.col("extract_no") == extract_no)
    # Dealt out by customer, all extracts of one meet here, and history needs no second shuffle.
    typed = conform(customers.repartition("customer_id"), CUSTOMERS).withColumn("extract_no", F.col("extract_no").cast("int"))
    return typed.dropDuplicates(["customer_id", "extract_no"])


def codes(code_lists: DataFrame, list_name: str) -> DataFrame:
    """``(code_id, code_name)`` of one code list; a repeated code row counts once."""
    rows = code_lists.where(F.trim(F.col("list_name")) == list_name)
    return rows.select(F.col("code_id").cast("bigint").alias("code_id"), text("code_name").alias("code_name")) \
               .dropDuplicates(["code_id"])
