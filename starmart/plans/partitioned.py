"""The sale fact stored partitioned by invoice month.

Date-filtered reads prune to their months.  A rebuild overwrites only the months present
in the new data (dynamic partition overwrite), so reloading one month leaves the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.calendar import key_to_date


def invoice_month(date_key: str = "invoice_date_key"):
    """``'yyyy-MM'`` of a date key, ``'unknown'`` for ``-1``."""
    return F.coalesce(F.date_format(key_to_date(F.col(date_key)), "yyyy-MM"), F.lit("unknown"))


def write_fact_sale_by_month(fact_sale: DataFrame, path: str) -> DataFrame:
    """Writes the fact partitioned by invoice month; returns rows and gross sales per written month."""
    out = fact_sale.withColumn("invoice_month", invoice_month())
    # Rebalancing splits a large month over several tasks and keeps small ones together.
    out.hint("rebalance", "invoice_month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
       .partitionBy("invoice_month").parquet(path)
    stored = fact_sale.sparkSession.read.parquet(path)
    written = out.select("invoice_month").distinct()
    return stored.join(written, "invoice_month", "left_semi").groupBy("invoice_month").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("total_including_tax").cast("decimal(28,2)").alias("sales_including_tax"))
