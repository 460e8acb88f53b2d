"""Operational analyses of the raw sales tables: chains, cohorts, lateness, keys, freshness.

All inputs are the typed tables of :mod:`starmart.plans.staging` unless stated.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.ratios import percent
from starmart.operators.graph import END, LOOP, resolve_chains, walk_until_revisit
from starmart.operators.quality import orphan_references
from starmart.plans.checks import LINKS, parent_table


def backorder_chains(orders: DataFrame) -> DataFrame:
    """For each order that starts a backorder chain: links followed and the order reached last.

    A chain starts at an order with a backorder link that no order links to.  It ends at
    an order without a link, at an id that is not an order (counted as the last order), or
    just before an order it already visited.
    """
    links = orders.select(F.col("order_id").cast("bigint").alias("order_id"),
                          F.col("backorder_order_id").cast("bigint").alias("next_id")) \
                  .where(F.col("order_id").isNotNull()).dropDuplicates(["order_id"])
    targets = links.where(F.col("next_id").isNotNull()).select(F.col("next_id").alias("order_id")).distinct()
    roots = links.where(F.col("next_id").isNotNull()).join(targets, "order_id", "left_anti").select("order_id")
    ends = resolve_chains(links, "order_id", "next_id", stop_on_self=False).join(roots, "order_id", "left_semi")
    plain = ends.where(F.col("outcome") != LOOP).select(
        F.col("order_id").alias("root_order_id"), F.col("steps").cast("int").alias("chain_length"),
        F.col("end_node").alias("final_order_id"))
    looped = ends.where(F.col("outcome") == LOOP).select("order_id")
    walked = walk_until_revisit(links, "order_id", "next_id", looped).select(
        F.col("start").alias("root_order_id"), F.col("steps").cast("int").alias("chain_length"),
        F.col("end_node").alias("final_order_id"))
    return plain.unionByName(walked)


def bill_to_account_rollup(customers: DataFrame) -> DataFrame:
    """Each customer's ultimate paying account through chains of bill-to customers.

    ``customers`` holds one extract, one row per customer.  A chain reaching an unknown
    customer or a billing loop gives null payer and levels.
    """
    links = customers.select(F.col("customer_id").cast("bigint"), F.col("bill_to_customer_id").cast("bigint"))
    ends = resolve_chains(links, "customer_id", "bill_to_customer_id", stop_on_self=True)
    ok = F.col("outcome") == END
    return ends.select("customer_id", F.when(ok, F.col("end_node")).alias("ultimate_payer_id"),
                       F.when(ok, F.col("steps")).cast("int").alias("levels"))


def delivery_lateness_by_month(invoices: DataFrame, orders: DataFrame) -> DataFrame:
    """Invoiced orders per order month: delivered, delivered late, and the late share."""
    o = orders.select(F.col("order_id").alias("_oid"), "order_date", "expected_delivery_date")
    j = invoices.select("order_id", F.to_date("confirmed_delivery_time").alias("_delivered"),
                        F.col("confirmed_delivery_time").isNotNull().alias("_has")) \
                .join(o, F.col("order_id") == F.col("_oid"))
    late = F.col("_has") & F.coalesce(F.col("_delivered") > F.col("expected_delivery_date"), F.lit(False))
    g = j.groupBy(F.date_format("order_date", "yyyy-MM").alias("year_month")).agg(
        F.count(F.lit(1)).alias("invoices"), F.count_if(F.col("_has")).alias("delivered"),
        F.count_if(late).alias("late"))
    return g.withColumn("pct_late", percent(F.col("late"), F.col("delivered"))).orderBy("year_month")


def customer_cohort_retention(orders: DataFrame) -> DataFrame:
    """Customers active per month since their first order, by month of first order."""
    o = orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()) \
              .select("customer_id", F.trunc("order_date", "month").alias("m")).distinct()
    first = o.groupBy("customer_id").agg(F.min("m").alias("cohort"))
    sizes = first.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = o.join(first, "customer_id").withColumn(
        "months_since", F.months_between("m", "cohort").cast("int")) \
        .groupBy("cohort", "months_since").agg(F.count(F.lit(1)).alias("active_customers"))
    return active.join(sizes, "cohort").select(
        F.date_format("cohort", "yyyy-MM").alias("cohort_month"), "months_since",
        F.col("active_customers").cast("bigint"), F.col("cohort_size").cast("bigint")) \
        .orderBy("cohort_month", "months_since")


def customers_active_across_cutoff(orders: DataFrame, cutoff: dt.date = dt.date(2020, 7, 1),
                                   n: int | None = None) -> DataFrame:
    """Customers with an order before the cutoff and one on or after it; optionally the n lowest ids."""
    c = F.lit(cutoff.isoformat()).cast("date")
    o = orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    g = o.groupBy("customer_id").agg(F.min("order_date").alias("_first"), F.max("order_date").alias("_last"))
    out = g.where((F.col("_first") < c) & (F.col("_last") >= c)).select("customer_id")
    return out.orderBy("customer_id").limit(n) if n is not None else out.orderBy("customer_id")


def inferred_customer_members(orders: DataFrame, invoices: DataFrame, customers: DataFrame) -> DataFrame:
    """Customer ids named by orders or invoices that no customer extract holds."""
    refs = orders.select(F.col("customer_id"), F.col("order_date").alias("d"), F.lit(1).alias("o"),
                         F.lit(0).alias("i")) \
        .unionByName(invoices.select(F.explode(F.array_distinct(F.array("customer_id", "bill_to_customer_id"))).alias("customer_id"),
                                     F.col("invoice_date").alias("d"), F.lit(0).alias("o"), F.lit(1).alias("i")))
    known = customers.select(F.col("customer_id").cast("bigint").alias("customer_id")).distinct()
    unknown = refs.where(F.col("customer_id").isNotNull()).join(known, "customer_id", "left_anti")
    return unknown.groupBy("customer_id").agg(
        F.min("d").alias("first_referenced_date"), F.sum("o").cast("bigint").alias("order_rows"),
        F.sum("i").cast("bigint").alias("invoice_rows")).orderBy("customer_id")


def load_freshness_report(raw: Mapping[str, DataFrame], load_time: dt.datetime) -> DataFrame:
    """Rows, newest event time and whole minutes of lag behind the load time, per raw sales table."""
    lt = F.lit(load_time).cast("timestamp_ntz")
    parts = []
    for table, col in (("sales_orders", "last_edited_when"), ("order_lines", "last_edited_when"),
                       ("invoices", "last_edited_when"), ("invoice_lines", "last_edited_when"),
                       ("customers", "extracted_at")):
        parts.append(raw[table].agg(F.count(F.lit(1)).alias("rows"), F.max(col).cast("timestamp_ntz").alias("max_event_time"))
                     .select(F.lit(table).alias("table_name"), "rows", "max_event_time"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    seconds = F.unix_micros(lt.cast("timestamp")) - F.unix_micros(F.col("max_event_time").cast("timestamp"))
    return out.withColumn("lag_minutes", F.floor(seconds / F.lit(60_000_000)).cast("bigint"))


MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def duplicate_key_report(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Every non-null key value held by more than one raw row, with the number of distinct row contents."""
    keyed = [("sales_orders", "order_id"), ("order_lines", "order_line_id"), ("invoices", "invoice_id"),
             ("invoice_lines", "invoice_line_id"), ("stock_items", "stock_item_id"), ("people", "person_id"),
             ("cities", "city_id"), ("state_provinces", "state_province_id"), ("countries", "country_id"),
             ("stock_item_groups", "stock_item_stock_group_id")]
    parts = [_duplicates(raw[t], F.lit(t), key) for t, key in keyed]
    cust = raw["customers"]
    parts.append(_duplicates(cust, F.concat(F.lit("customers#"), F.col("extract_no").cast("string")), "customer_id",
                             extra=["extract_no"]))
    codes = raw["code_lists"]
    parts.append(_duplicates(codes, F.concat(F.lit("code_lists."), F.trim(F.col("list_name"))), "code_id",
                             extra=["list_name"]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("table_name", "key_value")


def _duplicates(df: DataFrame, table, key: str, extra: list[str] | None = None) -> DataFrame:
    """Key values held by several rows of one table; whole rows are compared as JSON text,
    so nulls compare equal to nulls."""
    groups = df.where(F.col(key).isNotNull()).select(table.alias("table_name"), F.col(key).cast("bigint").alias("key_value"),
                                                     F.to_json(F.struct(*[F.col(c) for c in df.columns]),
                                                               {"ignoreNullFields": "false", "timestampFormat": MICROS,
                                                                "timestampNTZFormat": MICROS}).alias("_row"))
    g = groups.groupBy("table_name", "key_value").agg(F.count(F.lit(1)).alias("rows"),
                                                      F.count_distinct("_row").alias("distinct_rows"))
    return g.where(F.col("rows") > 1).select("table_name", "key_value", F.col("rows").cast("bigint"),
                                             F.col("distinct_rows").cast("bigint"))


def orphan_key_report(raw: Mapping[str, DataFrame]) -> DataFrame:
    """For each checked link: every missing parent id and how many child rows use it."""
    links = [(raw[child], column, parent_table(raw, parent), key, child) for child, column, parent, key in LINKS]
    return orphan_references(links).orderBy("child_table", "child_column", "missing_id")


def customer_sales_last_90_days(invoices: DataFrame, invoice_lines: DataFrame) -> DataFrame:
    """Sales of the last 90 days and of the 90 days before, for every day a customer was invoiced.

    Takes typed invoices and invoice lines; a line that was sent again counts once.  Windows run over
    one row for each customer and day, so a customer with many invoices is no larger than the calendar.
    """
    lines = invoice_lines.dropDuplicates(["invoice_line_id"]).groupBy("invoice_id").agg(
        F.sum(F.col("extended_price") - F.col("tax_amount")).alias("net"))
    days = (invoices.select("invoice_id", "customer_id", "invoice_date").where("invoice_date is not null").join(lines, "invoice_id", "left")
            .groupBy("customer_id", "invoice_date").agg(F.count(F.lit(1)).alias("invoices"), F.sum("net").alias("net")))
    by_day = Window.partitionBy("customer_id").orderBy(F.unix_date("invoice_date"))
    last, previous = by_day.rangeBetween(-89, 0), by_day.rangeBetween(-179, -90)
    net = lambda span: F.coalesce(F.sum("net").over(span), F.lit(0)).cast("decimal(28,2)")
    return days.select("customer_id", "invoice_date", F.sum("invoices").over(last).alias("invoices_90_days"),
                       net(last).alias("sales_90_days"), net(previous).alias("sales_previous_90_days"))
