"""Streaming loads of arriving order and invoice lines.

Sources are folders of Parquet files read as streams in file (arrival) order.  Every
query keeps its progress and state in a checkpoint folder, so it can be stopped and
started again with neither loss nor duplicates.  Rows are never dropped for lateness:
de-duplication state is kept per key (use the RocksDB state store for large key counts).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.clean import integer, money
from starmart.plans import facts as X
from starmart.plans.ledgers import TRANSACTION, versions
from starmart.plans.staging import clean_invoice_lines
from starmart.sources.sinks import read_if_exists
from starmart.streaming.upsert import VersionedTable


def read_stream(spark: SparkSession, folder: str, schema: T.StructType, pattern: str | None = None,
                files_per_batch: int | None = None) -> DataFrame:
    """A stream of the Parquet files in ``folder`` (optionally matching ``pattern``)."""
    reader = spark.readStream.schema(schema)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _run(query_builder, checkpoint: str, available_now: bool = True, batches: int | None = None):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    q = writer.start()
    q.awaitTermination()
    return q


def order_line_table(sink: str) -> VersionedTable:
    """The raw order lines kept by :func:`latest_order_lines`."""
    return VersionedTable(sink, ("order_line_id",), ("last_edited_when", "quantity", "picked_quantity", "unit_price"))


def latest_order_lines(stream: DataFrame, sink: str, checkpoint: str):
    """Keeps the latest version of each order line in ``sink`` (raw values, not cleaned).

    A row that arrives days after later-stamped rows still counts.
    """
    return _run(stream.writeStream.foreachBatch(order_line_table(sink).append), checkpoint)


def fact_sale_stream(stream: DataFrame, tables: Mapping[str, DataFrame], sink: str, checkpoint: str):
    """Appends one fact row per distinct invoice line, exactly once.

    Re-sent copies are dropped by streaming de-duplication on the line id.  Each
    micro-batch is written to a folder named after its batch id, which is the progress
    mark: a retried batch overwrites its own folder instead of appending twice.
    """
    lines = clean_invoice_lines(stream).dropDuplicates(["invoice_line_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        fact = X.fact_sale(batch, tables["invoices"], tables["sales_orders"], tables["dim_customer"],
                           tables["dim_city"], tables["dim_stock_item"], tables["dim_employee"])
        fact.write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")

    return _run(lines.writeStream.foreachBatch(write), checkpoint)


def hourly_table(sink: str) -> VersionedTable:
    """The hours kept by :func:`hourly_order_intake`."""
    return VersionedTable(sink, ("window_start",))


def hourly_order_intake(stream: DataFrame, sink: str, checkpoint: str):
    """Order-line rows and value per event-time hour, every late row included.

    Exact re-sends are counted once (de-duplicated on line id and edit time); each
    micro-batch's updated windows replace their stored values.
    """
    rows = stream.dropDuplicates(["order_line_id", "last_edited_when"]).select(
        "last_edited_when", (integer("quantity") * money("unit_price")).alias("_value"))
    per_hour = rows.groupBy(F.window("last_edited_when", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("_value").cast("decimal(38,2)").alias("order_value"))
    out = per_hour.select(F.col("w.start").alias("window_start"), "lines", "order_value")

    return _run(out.writeStream.outputMode("update").foreachBatch(hourly_table(sink).append), checkpoint)


def territory_table(sink: str) -> VersionedTable:
    """The days kept by :func:`daily_sales_by_territory`."""
    return VersionedTable(sink, ("invoice_date", "sales_territory"))


def daily_sales_by_territory(stream: DataFrame, tables: Mapping[str, DataFrame], sink: str, checkpoint: str):
    """Net sales, profit and lines per invoice date and sales territory of arriving invoice lines."""
    lines = clean_invoice_lines(stream).dropDuplicates(["invoice_line_id"])
    fact = X.fact_sale(lines, tables["invoices"], tables["sales_orders"], tables["dim_customer"], tables["dim_city"],
                       tables["dim_stock_item"], tables["dim_employee"])
    places = tables["dim_city"].select("city_key", "sales_territory")
    dates = tables["invoices"].select(F.col("invoice_id").alias("_iid"), "invoice_date")
    f = fact.join(places, "city_key", "left").join(dates, F.col("invoice_id") == F.col("_iid"), "left")
    agg = f.groupBy("invoice_date", "sales_territory").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("total_excluding_tax").alias("sales_excluding_tax"),
        F.sum("profit").alias("profit"))

    return _run(agg.writeStream.outputMode("update").foreachBatch(territory_table(sink).append), checkpoint)


def customer_ledger_table(sink: str) -> VersionedTable:
    """The transactions kept by :func:`customer_ledger`."""
    return VersionedTable(sink, ("customer_transaction_id",), ("file_id", "record_no"))


def customer_ledger(files: DataFrame, sink: str, checkpoint: str):
    """Keeps the last version of each customer transaction from a stream of delivered text files.

    The greatest file counts, not the last to arrive, so files may come in any order.
    """
    ledger = versions(files, "customer_transactions", TRANSACTION)
    return _run(ledger.writeStream.foreachBatch(customer_ledger_table(sink).append), checkpoint)


def read_fact_batches(spark: SparkSession, sink: str) -> DataFrame | None:
    """All rows written by :func:`fact_sale_stream`, without the batch column."""
    df = read_if_exists(spark, sink)
    return df.drop("batch") if df is not None else None
