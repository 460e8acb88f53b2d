"""Inferred members, audited replays and hourly runs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from starmart.plans import hourly, history
from starmart.plans.mart import SalesMart
from tests.plan_text import plan_text

TABLES = ("sales_orders", "order_lines", "invoices", "invoice_lines")


@pytest.fixture(scope="module")
def mart(spark, odd):
    return SalesMart(spark, odd)


def staged(spark, rows):
    """Made-up staged extracts: customer, extract, category, city and phone number."""
    frame = spark.createDataFrame(rows, "customer_id long, extract_no int, customer_category_name string, delivery_city_id long, phone_number string")
    columns = [c for c in history.D.CUSTOMER_SPEC.version_columns + list(history.D.CUSTOMER_TYPE1) if c not in (*frame.columns, "scd_hash")]
    return (frame.select("*", *(F.lit(None).cast("string").alias(c) for c in columns))
            .withColumn("buying_group_name", F.lit("N/A")).withColumn("scd_hash", F.md5(F.concat_ws("|", "customer_category_name", "delivery_city_id"))))


def extracts(spark):
    return spark.createDataFrame([(n, dt.datetime(2020, n, 9)) for n in (1, 2, 3)], "extract_no int, extracted_at timestamp_ntz")


def test_members_named_early_keep_their_key_when_they_arrive(spark, scratch):
    # Customer 1 is known from the start, 2 is named before it arrives, 3 only afterwards, 4 never arrives.
    rows = staged(spark, [(1, n, "a", 5, "x") for n in (1, 2, 3)] + [(2, 2, "b", 6, "x"), (2, 3, "c", 6, "x"), (3, 3, "a", 5, "x")])
    orders = spark.createDataFrame([(2, dt.date(2020, 1, 1)), (3, dt.date(2020, 3, 10)), (None, None)], "customer_id long, order_date date")
    invoices = spark.createDataFrame([(1, 4, None)], "customer_id long, bill_to_customer_id long, invoice_date date")
    dim = history.history_with_inferred_members(extracts(spark), rows, orders, invoices, scratch)
    low, high = dt.date(1900, 1, 1), dt.date(9999, 12, 31)
    got = {tuple(r) for r in dim.select("customer_id", "customer_category_name", "effective_start_date", "effective_end_date", "is_current", "is_inferred").collect()}
    assert got == {(None, "Unknown", low, high, True, False), (1, "a", low, high, True, False), (2, "b", low, dt.date(2020, 3, 9), False, False),
                   (2, "c", dt.date(2020, 3, 10), high, True, False), (3, "a", dt.date(2020, 3, 10), high, True, False), (4, "Unknown", low, high, True, True)}
    first = spark.read.parquet(f"{scratch}/dim_customer/extract-2").where("customer_id = 2").first()
    assert dim.where("customer_id = 2 and not is_current").first().customer_key == first.customer_key
    assert dim.select("customer_key").distinct().count() == dim.count()


def test_replays_report_what_each_run_changed(spark, scratch):
    rows = staged(spark, [(1, 1, "a", 5, "x"), (2, 1, "a", 5, "x"), (3, 1, "a", 5, "x"), (1, 2, "b", 5, "x"), (2, 2, "a", 5, "x"), (4, 2, "a", 5, "x"),
                          (1, 3, "b", 5, "y"), (3, 3, "a", 5, "x")])
    padded = rows.withColumn("is_statement_sent", F.when(F.col("extract_no") == 2, " 1 ").otherwise("1"))
    assert {r.customer_id for r in history.D.changed_customers(padded, 2).collect()} == {1, 4}
    got = {tuple(r) for r in history.replay_history(extracts(spark), rows, scratch).collect()}
    assert got == {(1, False, 3, 0, 0, 3, 0, 3, True), (1, True, 0, 0, 0, 0, 0, 3, True), (2, False, 1, 1, 0, 2, 1, 5, True),
                   (2, True, 0, 0, 0, 0, 0, 5, True), (3, False, 0, 0, 1, 0, 0, 5, True), (3, True, 0, 0, 0, 0, 0, 5, True)}


def same(a, b):
    return history.fingerprint(a) == history.fingerprint(b)


def test_a_run_that_was_cut_off_starts_again(spark, mart, scratch, monkeypatch):
    dims = {d: mart.table(d) for d in ("dim_city", "dim_stock_item", "dim_employee")}
    warehouse = hourly.HourlyWarehouse(spark, scratch, dims)
    arrived = {t: mart.raw(t).limit(200) for t in TABLES}
    with monkeypatch.context() as m:
        m.setattr(hourly.Q, "gate_failed", lambda results: True)
        with pytest.raises(hourly.ChecksFailed):
            warehouse.update(0, arrived)
    assert warehouse.update(0, arrived) and not warehouse.update(0, arrived)
    assert warehouse.fact("fact_order").count() == arrived["order_lines"].select("order_line_id").distinct().count()


def test_arrivals_are_picked_where_they_are_stored(spark, scratch):
    spark.range(10).repartition(2).write.parquet(f"{scratch}/rows")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        parts = [hourly.arrivals(spark.read.parquet(f"{scratch}/rows"), n, 3) for n in range(3)]
        assert "SortMergeJoin" not in plan_text(parts[0])
        assert sorted(r.id for part in parts for r in part.collect()) == list(range(10))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_fingerprints_tell_where_a_null_stands(spark):
    def table(*rows):
        return spark.createDataFrame(rows, "a long, b long")

    assert same(table((1, None), (2, 3)), table((2, 3), (1, None)))
    assert not same(table((1, None)), table((None, 1)))
    assert not same(table((1, 2)), table((1, 2), (1, 2)))
