"""Business reports over the sales mart.

Each report takes warehouse tables and returns a small DataFrame.  Sales are net of tax
unless called gross; percentages are rounded half away from zero to 2 places from the
exact ratio.  Calendar labels are derived from date keys by expression instead of a
join.  Top-k reports aggregate first and look names up for the kept rows only, and
ranks are computed over range partitions, so no report funnels all groups into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.calendar import key_to_date, with_calendar
from starmart.functions.ratios import percent, round_ratio
from starmart.operators.ranking import competition_rank, share_of_total, top_n
from starmart.sources.sinks import materialize

ALL_YEARS = "All years"


def _sums(*pairs: tuple[str, str]):
    return [F.sum(src).alias(out) for src, out in pairs]


def _label_order(col: str):
    return [F.when(F.col(col) == ALL_YEARS, 1).otherwise(0), F.col(col).asc_nulls_last()]


def invoice_totals(fact_sale: DataFrame) -> DataFrame:
    """Sales totalled per invoice, stored once for all reports that count invoices.

    These reports return the same from it as from the lines.  ``is_whole`` marks rows that hold a whole
    invoice: they are counted as they are, while distinct ids would have to be brought together again.
    """
    amounts = ("quantity", "total_excluding_tax", "total_including_tax", "profit")
    totals = materialize(fact_sale.groupBy("invoice_id", "invoice_date_key", "customer_key", "salesperson_key").agg(
        *_sums(*((c, c) for c in amounts))), "invoice_totals")
    split = materialize(totals.groupBy("invoice_id").agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1"), "split_invoices")
    return totals.join(split, "invoice_id", "left").withColumn(
        "is_whole", F.col("_rows").isNull() & F.col("invoice_id").isNotNull()).drop("_rows")


def _count_invoices(sales: DataFrame):
    """The number of distinct invoices among lines or :func:`invoice_totals`."""
    if "is_whole" not in sales.columns:
        return F.countDistinct("invoice_id").alias("invoices")
    others = F.countDistinct(F.when(~F.col("is_whole"), F.col("invoice_id")))
    return (F.count_if("is_whole") + others).alias("invoices")


def sales_by_fiscal_month(fact_sale: DataFrame) -> DataFrame:
    """Invoices, quantity, net and gross sales and profit per fiscal year and month."""
    f = with_calendar(fact_sale, "invoice_date_key", {
        "fiscal_year_label": "fiscal_year_label", "fiscal_month_number": "fiscal_month_number",
        "year_month": "calendar_month"})
    return f.groupBy("fiscal_year_label", "fiscal_month_number", "calendar_month").agg(
        _count_invoices(fact_sale),
        F.sum("quantity").cast("bigint").alias("quantity_sold"),
        *_sums(("total_excluding_tax", "sales_excluding_tax"), ("total_including_tax", "sales_including_tax"),
               ("profit", "profit")),
    ).orderBy(F.col("fiscal_year_label").asc_nulls_last(), F.col("fiscal_month_number").asc_nulls_last(),
              F.col("calendar_month").asc_nulls_last())


def top_products(fact_sale: DataFrame, dim_stock_item: DataFrame, n: int = 20) -> DataFrame:
    """Top products by net sales, grouped by name, brand and colour, with both ranks."""
    items = dim_stock_item.select("stock_item_key", "stock_item_name", "brand", "color_name")
    groups = fact_sale.join(items, "stock_item_key").groupBy("stock_item_name", "brand", "color_name").agg(
        F.sum("quantity").cast("bigint").alias("quantity_sold"),
        *_sums(("total_excluding_tax", "sales_excluding_tax"), ("profit", "profit")))
    ranked = competition_rank(competition_rank(groups, "sales_excluding_tax", "sales_rank"), "profit", "profit_rank")
    return top_n(ranked, [F.col("sales_rank"), F.col("stock_item_name").asc_nulls_last(),
                          F.col("brand").asc_nulls_last(), F.col("color_name").asc_nulls_last()], n)


def top_categories(fact_sale: DataFrame, bridge: DataFrame) -> DataFrame:
    """Quantity, net sales, profit and ranks per stock group; an item counts in each group."""
    links = bridge.select("stock_item_key", F.col("stock_group_name").alias("product_category"))
    groups = fact_sale.join(links, "stock_item_key").groupBy("product_category").agg(
        F.sum("quantity").cast("bigint").alias("quantity_sold"),
        *_sums(("total_excluding_tax", "sales_excluding_tax"), ("profit", "profit")))
    ranked = competition_rank(competition_rank(groups, "sales_excluding_tax", "sales_rank"), "profit", "profit_rank")
    return ranked.orderBy("sales_rank", F.col("product_category").asc_nulls_last())


def top_customers(fact_sale: DataFrame, dim_customer: DataFrame, n: int = 20) -> DataFrame:
    """Top customers by net sales, all versions of a customer combined."""
    names = dim_customer.select("customer_key", "customer_id", "customer_name")
    groups = fact_sale.join(names, "customer_key").groupBy("customer_id", "customer_name").agg(
        _count_invoices(fact_sale),
        *_sums(("total_excluding_tax", "sales_excluding_tax"), ("profit", "profit")))
    ranked = competition_rank(groups, "sales_excluding_tax", "sales_rank")
    return top_n(ranked, [F.col("sales_rank"), F.col("customer_id").asc_nulls_last(),
                          F.col("customer_name").asc_nulls_last()], n)


def sales_by_customer_category(fact_sale: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Net sales, profit and share of total per customer category valid at invoice time."""
    cats = dim_customer.select("customer_key", "customer_category_name")
    groups = fact_sale.join(cats, "customer_key").groupBy("customer_category_name").agg(
        _count_invoices(fact_sale),
        *_sums(("total_excluding_tax", "sales_excluding_tax"), ("profit", "profit")))
    # One row per customer category, a bounded code list.
    groups = share_of_total(groups, "sales_excluding_tax", "_total")
    return groups.select("customer_category_name", "invoices", "sales_excluding_tax", "profit",
                         percent(F.col("sales_excluding_tax"), F.col("_total")).alias("pct_of_sales")) \
                 .orderBy(F.col("sales_excluding_tax").desc_nulls_last(), F.col("customer_category_name").asc_nulls_last())


def _sales_by_place(fact_sale: DataFrame, dim_city: DataFrame, keys: list[str]) -> DataFrame:
    places = dim_city.select("city_key", *keys)
    return fact_sale.join(places, "city_key").groupBy(*keys).agg(
        *_sums(("total_excluding_tax", "sales_excluding_tax"), ("profit", "profit")))


def sales_by_territory(fact_sale: DataFrame, dim_city: DataFrame) -> DataFrame:
    """Net sales, profit and margin per sales territory of the delivery city."""
    g = _sales_by_place(fact_sale, dim_city, ["sales_territory"])
    return g.withColumn("profit_margin_pct", percent(F.col("profit"), F.col("sales_excluding_tax"))) \
            .orderBy(F.col("sales_excluding_tax").desc_nulls_last(), F.col("sales_territory").asc_nulls_last())


def sales_by_state(fact_sale: DataFrame, dim_city: DataFrame) -> DataFrame:
    """Net sales, profit and margin per state or province and territory."""
    g = _sales_by_place(fact_sale, dim_city, ["state_province_name", "sales_territory"])
    return g.withColumn("profit_margin_pct", percent(F.col("profit"), F.col("sales_excluding_tax"))) \
            .orderBy(F.col("sales_excluding_tax").desc_nulls_last(), F.col("state_province_name").asc_nulls_last(),
                     F.col("sales_territory").asc_nulls_last())


def top_cities(fact_sale: DataFrame, dim_city: DataFrame, n: int = 25) -> DataFrame:
    """Top delivery cities by net sales, with state and territory."""
    g = _sales_by_place(fact_sale, dim_city, ["city_name", "state_province_name", "sales_territory"])
    return top_n(g, [F.col("sales_excluding_tax").desc_nulls_last(), F.col("city_name").asc_nulls_last(),
                     F.col("state_province_name").asc_nulls_last(), F.col("sales_territory").asc_nulls_last()], n)


def salespeople_ranking(fact_sale: DataFrame, fact_order: DataFrame, dim_employee: DataFrame) -> DataFrame:
    """Drill-across: each fact aggregated alone by salesperson, then combined and ranked."""
    orders = fact_order.groupBy("salesperson_key").agg(
        F.countDistinct("order_id").alias("orders"),
        F.sum("total_including_tax").alias("ordered_value_including_tax"))
    sales = fact_sale.groupBy("salesperson_key").agg(
        _count_invoices(fact_sale),
        *_sums(("total_including_tax", "sales_including_tax"), ("profit", "profit")))
    people = dim_employee.select(F.col("employee_key").alias("salesperson_key"), F.col("full_name").alias("salesperson"))
    both = people.join(orders, "salesperson_key", "left").join(sales, "salesperson_key", "left") \
                 .where(F.col("orders").isNotNull() | F.col("invoices").isNotNull())
    ranked = competition_rank(both, "sales_including_tax", "sales_rank")
    return ranked.orderBy("sales_rank", "salesperson_key").select(
        "salesperson", "orders", "ordered_value_including_tax", "invoices", "sales_including_tax", "profit",
        "sales_rank")


def top_orders(fact_order: DataFrame, dim_employee: DataFrame, dim_customer: DataFrame, n: int = 20) -> DataFrame:
    """The highest-value orders with date, salesperson, customer and quantity.

    Lines of one order share their header, so the order's keys are constant and the order
    can be totalled before the names of the kept orders are looked up.
    """
    per_order = fact_order.groupBy("order_id", "order_date_key", "salesperson_key", "customer_key").agg(
        F.sum("ordered_quantity").cast("bigint").alias("ordered_quantity"),
        F.sum("total_including_tax").alias("order_value_including_tax"))
    kept = top_n(per_order, [F.col("order_value_including_tax").desc_nulls_last(), F.col("order_id").asc_nulls_last(),
                             F.col("salesperson_key"), F.col("customer_key"), F.col("order_date_key")], n)
    people = dim_employee.select(F.col("employee_key").alias("salesperson_key"), F.col("full_name").alias("salesperson"))
    names = dim_customer.select("customer_key", "customer_name")
    out = kept.join(people, "salesperson_key", "left").join(names, "customer_key", "left") \
              .withColumn("order_date", key_to_date(F.col("order_date_key")))
    return out.select("order_id", "order_date", "salesperson", "customer_name", "ordered_quantity",
                      "order_value_including_tax") \
              .orderBy(F.col("order_value_including_tax").desc_nulls_last(), F.col("order_id").asc_nulls_last())


def ordered_vs_invoiced(fact_order: DataFrame) -> DataFrame:
    """Share of ordered quantity later invoiced per fiscal year of the order, with a total."""
    f = with_calendar(fact_order, "order_date_key", {"fiscal_year_label": "fiscal_year"})
    g = f.rollup("fiscal_year").agg(F.sum("ordered_quantity").cast("bigint").alias("ordered_quantity"),
                                    F.sum("invoiced_quantity").cast("bigint").alias("invoiced_quantity"),
                                    F.grouping("fiscal_year").alias("_total"))
    g = g.withColumn("fiscal_year", F.when(F.col("_total") == 1, F.lit(ALL_YEARS)).otherwise(F.col("fiscal_year")))
    return g.select("fiscal_year", "ordered_quantity", "invoiced_quantity",
                    percent(F.col("invoiced_quantity"), F.col("ordered_quantity")).alias("pct_invoiced")) \
            .orderBy(*_label_order("fiscal_year"))


def days_to_invoice(fact_sale: DataFrame) -> DataFrame:
    """Days from order to invoice and invoice to delivery per invoice, by fiscal year and in total."""
    inv = fact_sale.groupBy("invoice_id", "invoice_date_key").agg(
        F.min("days_order_to_invoice").alias("d_inv"), F.min("days_invoice_to_delivery").alias("d_del"))
    inv = with_calendar(inv, "invoice_date_key", {"fiscal_year_label": "fiscal_year"})
    g = inv.rollup("fiscal_year").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.sum("d_inv").alias("_s_inv"), F.count("d_inv").alias("_n_inv"),
        F.min("d_inv").cast("int").alias("min_days"), F.max("d_inv").cast("int").alias("max_days"),
        F.sum("d_del").alias("_s_del"), F.count("d_del").alias("_n_del"),
        F.grouping("fiscal_year").alias("_total"))
    g = g.withColumn("fiscal_year", F.when(F.col("_total") == 1, F.lit(ALL_YEARS)).otherwise(F.col("fiscal_year")))
    return g.select(
        "fiscal_year", "invoices",
        round_ratio(F.col("_s_inv"), F.col("_n_inv")).alias("avg_days_order_to_invoice"),
        "min_days", "max_days",
        round_ratio(F.col("_s_del"), F.col("_n_del")).alias("avg_days_invoice_to_delivery"),
    ).orderBy(*_label_order("fiscal_year"))


def backordered_orders(fact_order: DataFrame, dim_customer: DataFrame, n: int = 50) -> DataFrame:
    """Orders with the largest value of short-picked, never-invoiced goods.

    Totalled per order on keys first (constant within an order), then names are looked up
    for the kept orders only.
    """
    per_order = fact_order.groupBy("order_id", "order_date_key", "customer_key").agg(
        F.max("backorder_order_id").alias("backorder_order_id"),
        F.count_if(F.col("is_backordered")).alias("backordered_lines"),
        F.sum("backordered_quantity").cast("bigint").alias("backordered_quantity"),
        F.sum("backordered_amount_excluding_tax").alias("unfulfilled_value_excluding_tax"),
        F.sum("total_excluding_tax").alias("order_value_excluding_tax"),
    ).where(F.col("backordered_quantity") > 0)
    kept = top_n(per_order, [F.col("unfulfilled_value_excluding_tax").desc_nulls_last(),
                             F.col("order_id").asc_nulls_last(), F.col("customer_key"), F.col("order_date_key")], n)
    names = dim_customer.select("customer_key", "customer_name")
    out = kept.join(names, "customer_key", "left").withColumn("order_date", key_to_date(F.col("order_date_key")))
    return out.select(
        "order_id", "order_date", "customer_name", "backorder_order_id", "backordered_lines", "backordered_quantity",
        "unfulfilled_value_excluding_tax", "order_value_excluding_tax",
        percent(F.col("unfulfilled_value_excluding_tax"), F.col("order_value_excluding_tax")).alias("pct_of_order_value"),
    ).orderBy(F.col("unfulfilled_value_excluding_tax").desc_nulls_last(), F.col("order_id").asc_nulls_last())


def backorder_impact_by_year(fact_order: DataFrame) -> DataFrame:
    """Orders, backordered orders, lines, quantity, value and share per fiscal year and in total.

    Lines are first totalled per order; an order's date key comes from its header, so
    each order falls in one fiscal year and counting order rows counts distinct orders.
    """
    f = with_calendar(fact_order, "order_date_key", {"fiscal_year_label": "fiscal_year"})
    per_order = f.groupBy("fiscal_year", "order_id").agg(
        F.max(F.col("is_backordered").cast("int")).alias("_has_bo"),
        F.count_if(F.col("is_backordered")).alias("_bo_lines"),
        F.sum("backordered_quantity").alias("_bo_qty"),
        F.sum("backordered_amount_excluding_tax").alias("_bo_value"),
        F.sum("total_excluding_tax").alias("_value"))
    g = per_order.rollup("fiscal_year").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("_has_bo") == 1).alias("orders_with_backorders"),
        F.sum("_bo_lines").cast("bigint").alias("backordered_lines"),
        F.sum("_bo_qty").cast("bigint").alias("backordered_quantity"),
        F.sum("_bo_value").cast("decimal(28,2)").alias("unfulfilled_value_excluding_tax"),
        F.sum("_value").alias("_ordered_value"),
        F.grouping("fiscal_year").alias("_total"))
    g = g.withColumn("fiscal_year", F.when(F.col("_total") == 1, F.lit(ALL_YEARS)).otherwise(F.col("fiscal_year")))
    return g.select(
        "fiscal_year", "orders", "orders_with_backorders", "backordered_lines", "backordered_quantity",
        "unfulfilled_value_excluding_tax",
        percent(F.col("unfulfilled_value_excluding_tax"), F.col("_ordered_value")).alias("pct_of_ordered_value"),
    ).orderBy(*_label_order("fiscal_year"))


def _multi_version(dim_customer: DataFrame) -> DataFrame:
    known = dim_customer.where(F.col("customer_key") != -1)
    # A window per customer holds that customer's versions only.
    return known.withColumn("_versions", F.count(F.lit(1)).over(Window.partitionBy("customer_id"))) \
                .where(F.col("_versions") > 1)


def customer_version_history(dim_customer: DataFrame) -> DataFrame:
    """Numbered versions of every customer that has more than one."""
    multi = _multi_version(dim_customer)
    num = F.row_number().over(Window.partitionBy("customer_id").orderBy("effective_start_date", "customer_key"))
    return multi.select(
        "customer_id", "customer_name", num.cast("int").alias("version_number"), "customer_category_name",
        "buying_group_name", "delivery_city_name", "effective_start_date", "effective_end_date", "is_current",
    ).orderBy("customer_id", "version_number")


def sales_by_customer_version(fact_sale: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Per version of multi-version customers: invoices, first and last date, gross sales, range check."""
    versions = _multi_version(dim_customer).select(
        "customer_key", "customer_id", "customer_name", "customer_category_name", "buying_group_name",
        "delivery_city_name", "effective_start_date", "effective_end_date")
    keys = ["customer_id", "customer_name", "customer_category_name", "buying_group_name", "delivery_city_name",
            "effective_start_date", "effective_end_date"]
    f = fact_sale.withColumn("_d", key_to_date(F.col("invoice_date_key")))
    g = f.join(versions, "customer_key").groupBy(*keys).agg(
        _count_invoices(fact_sale),
        F.min("_d").alias("first_invoice_date"), F.max("_d").alias("last_invoice_date"),
        F.sum("total_including_tax").alias("sales_including_tax"))
    inside = (F.col("first_invoice_date") >= F.col("effective_start_date")) & \
             (F.col("last_invoice_date") <= F.col("effective_end_date"))
    return g.withColumn("all_invoices_inside_version_range", inside) \
            .orderBy("customer_id", "effective_start_date")


def monthly_sales_by_category_as_of(fact_sale: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Net sales per calendar month and customer category valid at invoice time, with shares."""
    cats = dim_customer.select("customer_key", "customer_category_name")
    f = with_calendar(fact_sale, "invoice_date_key", {"year_month": "year_month"})
    g = f.join(cats, "customer_key").groupBy("year_month", "customer_category_name").agg(
        _count_invoices(fact_sale), F.sum("total_excluding_tax").alias("sales_excluding_tax"))
    # One window per month over its categories, a bounded code list.
    g = share_of_total(g, "sales_excluding_tax", "_month", ["year_month"])
    return g.select("year_month", "customer_category_name", "invoices", "sales_excluding_tax",
                    percent(F.col("sales_excluding_tax"), F.col("_month")).alias("pct_of_month")) \
            .orderBy("year_month", F.col("sales_excluding_tax").desc_nulls_last(), "customer_category_name")


def stock_item_backorder_rate(fact_order: DataFrame) -> DataFrame:
    """Per product: lines, backordered lines, ordered and backordered quantity and share."""
    g = fact_order.groupBy("stock_item_key").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("is_backordered")).alias("backordered_lines"),
        F.sum("ordered_quantity").cast("bigint").alias("ordered_quantity"),
        F.sum("backordered_quantity").cast("bigint").alias("backordered_quantity"))
    return g.withColumn("pct_quantity_backordered", percent(F.col("backordered_quantity"), F.col("ordered_quantity"))) \
            .orderBy("stock_item_key")


# The sixteen reports exported after every successful load, in export order.
EXPORTED_REPORTS = (
    "sales_by_fiscal_month", "top_products", "top_categories", "top_customers", "sales_by_customer_category",
    "sales_by_territory", "sales_by_state", "top_cities", "salespeople_ranking", "top_orders",
    "ordered_vs_invoiced", "days_to_invoice", "backordered_orders", "backorder_impact_by_year",
    "customer_version_history", "sales_by_customer_version",
)


def build_report(name: str, tables, totals: DataFrame | None = None) -> DataFrame:
    """Builds a report by name from an object exposing the warehouse tables as attributes.

    With ``totals``, the :func:`invoice_totals` of its sales, invoices are counted from these.
    """
    t = tables

    def sales() -> DataFrame:
        return t.fact_sale if totals is None else totals

    builders = {
        "sales_by_fiscal_month": lambda: sales_by_fiscal_month(sales()),
        "top_products": lambda: top_products(t.fact_sale, t.dim_stock_item),
        "top_categories": lambda: top_categories(t.fact_sale, t.bridge_stock_item_group),
        "top_customers": lambda: top_customers(sales(), t.dim_customer),
        "sales_by_customer_category": lambda: sales_by_customer_category(sales(), t.dim_customer),
        "sales_by_territory": lambda: sales_by_territory(t.fact_sale, t.dim_city),
        "sales_by_state": lambda: sales_by_state(t.fact_sale, t.dim_city),
        "top_cities": lambda: top_cities(t.fact_sale, t.dim_city),
        "salespeople_ranking": lambda: salespeople_ranking(sales(), t.fact_order, t.dim_employee),
        "top_orders": lambda: top_orders(t.fact_order, t.dim_employee, t.dim_customer),
        "ordered_vs_invoiced": lambda: ordered_vs_invoiced(t.fact_order),
        "days_to_invoice": lambda: days_to_invoice(t.fact_sale),
        "backordered_orders": lambda: backordered_orders(t.fact_order, t.dim_customer),
        "backorder_impact_by_year": lambda: backorder_impact_by_year(t.fact_order),
        "customer_version_history": lambda: customer_version_history(t.dim_customer),
        "sales_by_customer_version": lambda: sales_by_customer_version(sales(), t.dim_customer),
        "monthly_sales_by_category_as_of": lambda: monthly_sales_by_category_as_of(sales(), t.dim_customer),
        "stock_item_backorder_rate": lambda: stock_item_backorder_rate(t.fact_order),
    }
    return builders[name]()
