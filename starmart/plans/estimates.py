"""Approximate aggregates and sampling for dashboards and audits over large volumes.

The estimators are Spark's mergeable sketches (HyperLogLog++ for distinct counts, a
quantile summary for percentiles), so partial results combine map-side and the error
bounds hold whatever the data order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.calendar import fiscal_year_label, key_to_date


def approx_distinct_customers_by_month(invoices: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Invoices and an estimate of distinct invoiced customers per invoice month.

    With a relative standard deviation of 1% the estimate stays well within 5%.
    """
    i = invoices.where(F.col("customer_id").isNotNull())
    return i.groupBy(F.date_format("invoice_date", "yyyy-MM").alias("year_month")).agg(
        F.count(F.lit(1)).alias("invoices"),
        F.approx_count_distinct("customer_id", relative_sd).cast("double").alias("approx_customers"),
    ).orderBy("year_month")


def approx_invoice_value_quantiles(fact_sale: DataFrame, dim_city: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of invoice gross value per sales territory.

    An invoice's value is the sum of its lines; it belongs to the territory of its first
    line's city.  ``accuracy`` bounds the rank error to count / accuracy.
    """
    per_invoice = fact_sale.groupBy("invoice_id").agg(
        F.sum("total_including_tax").alias("value"), F.min_by("city_key", "invoice_line_id").alias("city_key"))
    places = dim_city.select("city_key", "sales_territory")
    v = per_invoice.where(F.col("value").isNotNull()).join(places, "city_key", "left")
    q = F.percentile_approx(F.col("value").cast("double"), [0.5, 0.9, 0.99], accuracy)
    g = v.groupBy("sales_territory").agg(F.count(F.lit(1)).alias("invoices"), q.alias("_q"))
    return g.select("sales_territory", "invoices", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")).orderBy("sales_territory")


def approx_top_items_by_quantity(order_lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products holding at least ``min_share`` of all ordered quantity.

    Quantities are summed exactly with map-side partial aggregation, which is as cheap
    as a sketch here and makes the estimates exact.
    """
    lines = order_lines.where(F.col("quantity").isNotNull() & F.col("stock_item_id").isNotNull())
    per_item = lines.groupBy("stock_item_id").agg(F.sum("quantity").cast("double").alias("est_quantity"))
    total = per_item.agg(F.sum("est_quantity").alias("_total"), F.lit(1).alias("_j"))
    with_total = per_item.withColumn("_j", F.lit(1)).join(F.broadcast(total), "_j")
    out = with_total.withColumn("share", F.col("est_quantity") / F.col("_total")) \
                    .where(F.col("share") >= min_share)
    return out.select("stock_item_id", "est_quantity", "share").orderBy(F.col("est_quantity").desc(), "stock_item_id")


def stratified_order_sample(orders: DataFrame, n: int = 100, seed: int = 42, buckets: int | None = None) -> DataFrame:
    """Exactly min(n, stratum size) orders drawn uniformly per fiscal year of the order date.

    Each order gets a pseudo-random key from the seed and its id, and a stratum keeps its
    n smallest keys.  That is done in two rounds - n per (stratum, bucket), then n per
    stratum among those candidates - so no stratum is ever gathered into one task.  The
    number of buckets follows the shuffle parallelism (4 per shuffle partition, at least
    64), so a bucket's share of a stratum shrinks as the cluster grows.  The same seed on
    the same input draws the same sample.
    """
    if buckets is None:
        buckets = max(64, 4 * int(orders.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    o = orders.where(F.col("order_id").isNotNull()).dropDuplicates(["order_id"]).select(
        "order_id", fiscal_year_label(F.col("order_date")).alias("fiscal_year_label"), "customer_id", "order_date")
    keyed = o.withColumn("_r", F.xxhash64(F.lit(seed), F.col("order_id"))) \
             .withColumn("_b", F.pmod(F.xxhash64(F.lit(seed + 1), F.col("order_id")), F.lit(buckets)))
    first = keyed.withColumn("_rank", F.row_number().over(
        Window.partitionBy("fiscal_year_label", "_b").orderBy("_r", "order_id"))).where(F.col("_rank") <= n)
    final = first.withColumn("_rank", F.row_number().over(
        Window.partitionBy("fiscal_year_label").orderBy("_r", "order_id"))).where(F.col("_rank") <= n)
    return final.select("order_id", "fiscal_year_label", "customer_id", "order_date").orderBy(
        "fiscal_year_label", "order_id")


SALES_DIMENSIONS = ("year_month", "sales_territory", "customer_category_name")


def customer_summaries(fact_sale: DataFrame, dim_customer: DataFrame, dim_city: DataFrame) -> DataFrame:
    """One row per month, territory and category with its sales and a sketch of its customers.

    Sketches of two rows can be merged, so every coarser count follows from these rows, and summaries
    of further sales can be appended.  A missing dimension value is 'Unknown'.
    """
    month = F.date_format(key_to_date(F.col("invoice_date_key")), "yyyy-MM").alias("year_month")
    named = (fact_sale.select("customer_key", "city_key", month, "total_excluding_tax")
             .join(dim_customer.select("customer_key", "customer_id", "customer_category_name"), "customer_key", "left")
             .join(dim_city.select("city_key", "sales_territory"), "city_key", "left").na.fill("Unknown", list(SALES_DIMENSIONS)))
    return named.groupBy(*SALES_DIMENSIONS).agg(F.sum("total_excluding_tax").alias("sales"),
                                                F.hll_sketch_agg("customer_id", 14).alias("customers"))


def distinct_customers(summaries: DataFrame) -> DataFrame:
    """Sales and estimated distinct customers for every mix of the dimensions; null: not part of the mix.

    The standard error of a count is below 1%.
    """
    return summaries.cube(*SALES_DIMENSIONS).agg(
        F.sum("sales").cast("decimal(28,2)").alias("sales_excluding_tax"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).cast("double").alias("approx_customers"))
