import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.plans.mart import SalesMart
from starmart.streaming import sales as S


def _write_arrivals(df, folder, parts, start=0):
    """Writes rows as numbered files in arrival order, one file per delivery."""
    rows = df.withColumn("_n", F.monotonically_increasing_id())
    n = rows.count()
    for i in range(parts):
        lo, hi = i * n // parts, (i + 1) * n // parts
        chunk = rows.orderBy("_n").limit(hi).subtract(rows.orderBy("_n").limit(lo)).drop("_n")
        chunk.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"tmp{start + i:03d}"))
        src = [f for f in os.listdir(os.path.join(folder, f"tmp{start + i:03d}")) if f.endswith(".parquet")][0]
        os.rename(os.path.join(folder, f"tmp{start + i:03d}", src), os.path.join(folder, f"part-{start + i:03d}.parquet"))


def _tables(spark, small):
    m = SalesMart(spark, small)
    return m, {"invoices": m.invoices, "sales_orders": m.sales_orders, "dim_customer": m.dim_customer,
               "dim_city": m.dim_city, "dim_stock_item": m.dim_stock_item, "dim_employee": m.dim_employee}


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_hourly_intake_matches_a_batch_count(spark, small, scratch):
    raw = spark.read.parquet(f"{small}/order_lines.parquet")
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    _write_arrivals(raw, src, 3)
    sink = os.path.join(scratch, "sink")
    S.hourly_order_intake(S.read_stream(spark, src, raw.schema, files_per_batch=1), sink, os.path.join(scratch, "c"))
    got = S.hourly_table(sink).read(spark)
    from starmart.functions.clean import integer, money
    rows = raw.dropDuplicates(["order_line_id", "last_edited_when"])
    want = rows.groupBy(F.window("last_edited_when", "1 hour").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(integer("quantity") * money("unit_price")).cast("decimal(38,2)").alias("order_value"))
    assert _same(got.select(*want.columns), want)


def test_fact_sale_stream_appends_each_line_once(spark, small, scratch):
    _, tables = _tables(spark, small)
    raw = spark.read.parquet(f"{small}/invoice_lines.parquet")
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    _write_arrivals(raw, src, 3)
    sink, ckpt = os.path.join(scratch, "sink"), os.path.join(scratch, "ckpt")
    S.fact_sale_stream(S.read_stream(spark, src, raw.schema, files_per_batch=1), tables, sink, ckpt)
    S.fact_sale_stream(S.read_stream(spark, src, raw.schema, files_per_batch=1), tables, sink, ckpt)
    got = S.read_fact_batches(spark, sink)
    assert got.count() == raw.select("invoice_line_id").distinct().count()
    assert got.select("invoice_line_id").distinct().count() == got.count()


def test_schema_of_stream_reader(spark, scratch):
    schema = T.StructType([T.StructField("a", T.LongType())])
    spark.createDataFrame([(1,)], schema).write.parquet(os.path.join(scratch, "x", "one.parquet"))
    df = S.read_stream(spark, os.path.join(scratch, "x"), schema, pattern="*.parquet")
    assert df.isStreaming


def test_streams_read_every_part_file_of_a_table(spark, small, scratch):
    from starmart import jobs

    lines = spark.read.parquet(f"{small}/order_lines.parquet")
    lines.repartition(3).write.parquet(f"{scratch}/order_lines.parquet")
    got, want = (jobs.stream_latest_order_lines(spark, folder) for folder in (scratch, small))
    assert got.count() == want.count() == lines.select("order_line_id").distinct().count()
    assert got.select("order_line_id", "quantity").exceptAll(want.select("order_line_id", "quantity")).isEmpty()
