"""Ledger jobs over text files that are made up here."""
import datetime as dt
import os
from decimal import Decimal

import pytest

from starmart.plans import ledgers as L
from starmart.sources.delimited import land_files, records
from starmart.streaming.sales import customer_ledger, customer_ledger_table

FILES = "file_id long, extract_name string, content string"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_records_with_quotes_line_breaks_and_odd_ends():
    text = '﻿a;b\r\n"x;""y""\r\nz";2\r\n\r\n;\r\n12" pipe;"open\n""'
    assert list(records(text)) == [["a", "b"], ['x;"y"\r\nz', "2"], ["", ""], ['12" pipe', '"open'], [""]]
    assert list(records("")) == [] and list(records("a")) == [["a"]] and list(records("a;\n")) == [["a", ""]]
    assert list(records('n\n"' + '""' * 50000 + '"\n'))[1] == ['"' * 50000]


def test_landing_keeps_every_field_and_logs_each_file(spark, scratch):
    files = spark.createDataFrame([
        (1, "customer_transactions", "a;b\nNULL;1;surplus\n x "), (2, "notes", "b;a\r\nNULL;\r\n"), (3, "notes", "a")], FILES)
    got = land_files(files, scratch)
    assert _rows(got) == sorted([
        ("customer_transactions", 1, 1, "a", None), ("customer_transactions", 1, 1, "b", "1"),
        ("customer_transactions", 1, 2, "a", " x "), ("customer_transactions", 1, 2, "b", None),
        ("notes", 2, 1, "b", "NULL"), ("notes", 2, 1, "a", None)], key=repr)
    assert _rows(spark.read.parquet(f"{scratch}/notes")) == [(2, 1, None, "NULL")]
    assert _rows(spark.read.parquet(f"{scratch}/_file_log")) == [("customer_transactions", 1, 2, 2), ("notes", 2, 1, 1)]


HEAD = "customer_transaction_id;customer_id;invoice_id;transaction_date;transaction_amount;outstanding_balance\n"


@pytest.fixture()
def ledger(spark):
    return spark.createDataFrame([
        (1, "customer_transactions", HEAD + "1;7;70;2020-01-01;10.00;10.00\n2;7;71;1/3/2020;5.00;5.00\n;7;;;9;9"),
        (2, "customer_transactions", HEAD + "1;7;70;2020-01-01;10.00;0.00\n3;8;72;;4,5;4,5\n4;8;;;4;-4\n5;9;73;2020-03-31;1;1"),
    ], FILES)


def test_receivables_use_the_last_version(ledger):
    zero = Decimal("0.00")
    assert _rows(L.receivables_by_age(ledger)) == [
        (7, Decimal("5.00"), Decimal("5.00"), zero, zero, zero, zero, 0),
        (8, Decimal("-4.00"), zero, zero, zero, zero, Decimal("-4.00"), 1),
        (9, Decimal("1.00"), Decimal("1.00"), zero, zero, zero, zero, 0)]


def test_reconciliation_names_each_kind_of_problem(spark, ledger):
    invoices = spark.createDataFrame([(70,), (71,), (72,), (74,)], "invoice_id long")
    lines = spark.createDataFrame([(1, 70, "4.00"), (2, 70, "6.00"), (2, 70, "6.00"), (3, 71, "4.00"), (4, 74, "1.00")],
                                  "invoice_line_id long, invoice_id long, p string")
    lines = lines.selectExpr("invoice_line_id", "invoice_id", "cast(p as decimal(18,2)) extended_price")
    assert _rows(L.reconcile_invoices(ledger, invoices, lines)) == [
        (71, "amount_differs", Decimal("4.00"), Decimal("5.00"), Decimal("1.00")),
        (73, "missing_in_sales", None, Decimal("1.00"), None),
        (74, "missing_in_ledger", Decimal("1.00"), None, None)]


def test_stock_is_carried_over_months_without_movements(spark):
    head = "stock_item_transaction_id;stock_item_id;transaction_type_id;transaction_occurred_when;quantity\n"
    files = spark.createDataFrame([(1, "stock_item_transactions", head + (
        "1;5;11;2020-01-31 10:00:00.0000000;10.000\n2;5;10;2020-03-01 00:00:00;-12.500\n3;5;;soon;1\n4;6;12;2020-03-02;2\n"
        "1;5;11;2020-01-31 10:00:00.0000000;10.000"))], FILES)
    got = [(i, m, *(None if v is None else float(v) for v in rest)) for i, m, *rest in _rows(L.stock_by_month(files))]
    assert got == [(5, "2020-01", 0, 10, 0, 0, 10), (5, "2020-02", 10, 0, 0, 0, 10), (5, "2020-03", 10, 0, -12.5, 0, -2.5),
                   (5, None, None, 0, 0, 1, None), (6, "2020-03", 0, 0, 0, 2, 2)]


def test_purchase_lines_follow_their_last_version(spark):
    files = spark.createDataFrame([
        (1, "purchase_orders", "purchase_order_id;supplier_id;order_date;expected_delivery_date\n1;4;2020-01-01;2020-01-10"),
        (1, "purchase_order_lines", "purchase_order_line_id;purchase_order_id;stock_item_id;ordered_outers;received_outers;"
         "expected_unit_price_per_outer;last_receipt_date;is_order_line_finalized\n1;1;5;3;;2.50;;0\n2;9;6;;1;1;;x\n"
         "1;1;5;3;2;2.50;8/1/2020;1")], FILES)
    items = spark.createDataFrame([(1, 5, 12), (-1, None, None)], "stock_item_key long, stock_item_id long, quantity_per_outer int")
    assert _rows(L.fact_purchase(files, items)) == [
        (1, 1, 4, 1, 20200101, 20200110, 20200108, 3, 2, 1, 36, Decimal("7.50"), -2, True),
        (2, 9, None, -1, -1, -1, -1, None, 1, None, None, None, None, None)]


def test_pairs_count_orders_not_lines(spark):
    lines = spark.createDataFrame([(1, 5), (1, 6), (1, 6), (2, 5), (3, 6), (3, 5), (4, 7)], "order_id long, stock_item_id long")
    assert _rows(L.items_bought_together(lines)) == [(5, 6, 2, 2 / 3, 1.0, 2 * 4 / 6)]


def test_ledger_stream_takes_files_in_any_order_and_restarts(spark, ledger, scratch):
    source = os.path.join(scratch, "files")
    for file_id in (2, 1):
        ledger.where(f"file_id = {file_id}").write.mode("append").parquet(source)
        customer_ledger(spark.readStream.schema(ledger.schema).parquet(source), f"{scratch}/sink", f"{scratch}/progress")
    got = customer_ledger_table(f"{scratch}/sink").read(spark)
    assert _rows(got.select("customer_transaction_id", "file_id", "transaction_date")) == [
        (1, 2, dt.date(2020, 1, 1)), (2, 1, dt.date(2020, 3, 1)), (3, 2, None), (4, 2, None), (5, 2, dt.date(2020, 3, 31))]
