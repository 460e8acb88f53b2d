import os

import pytest
from pyspark.sql import functions as F

from starmart.jobs import ingest_raw_extracts
from starmart.sources.extracts import SourcesIncomplete, check_sources, load_text_folder, read_extract
from starmart.sources.tables import REQUIRED_COLUMNS, SOURCE_TABLES, raw_type


def clean_source(spark, folder):
    """Made-up tables without a fault: every id is 1, so all of them resolve."""
    values = {"extract_no": "1", "extracted_at": "2019-12-31 20:00:00", "last_edited_when": "2020-01-02 10:00:00", "order_date": "2020-01-02",
              "expected_delivery_date": "2020-01-03", "invoice_date": "2020-01-03", "account_opened_date": "2019-01-01",
              "picking_completed_when": "2020-01-02 12:00:00", "confirmed_delivery_time": "2020-01-04 09:00:00", "quantity": "4", "picked_quantity": "4",
              "unit_price": "2.50", "tax_rate": "10.000", "tax_amount": "1.00", "extended_price": "11.00", "line_profit": "3.00"}
    for table, columns in REQUIRED_COLUMNS.items():
        row = spark.range(1).select(*(F.lit(values.get(c, "1")).cast(raw_type(c)).alias(c) for c in columns if c != "backorder_order_id"),
                                    *(F.lit(None).cast("bigint").alias(c) for c in columns if c == "backorder_order_id"))
        if table == "code_lists":
            lists = ("customer_category", "buying_group", "delivery_method", "color", "package_type", "stock_group", "supplier")
            row = row.withColumn("list_name", F.explode(F.array(*map(F.lit, lists))))
        row.write.parquet(f"{folder}/{table}.parquet")


def test_every_row_of_every_source_is_landed(spark, small):
    rows = ingest_raw_extracts(spark, small).collect()
    sources = {r["table_name"]: spark.read.parquet(f"{small}/{r['table_name']}.parquet").count() for r in rows}
    assert set(sources) == set(SOURCE_TABLES)
    assert {r["table_name"]: (r["rows_in_file"], r["rows_loaded"]) for r in rows} == {t: (n, n) for t, n in sources.items()}


def test_source_problems_are_reported_together(spark, small, scratch):
    folder = os.path.join(scratch, "src")
    os.makedirs(folder)
    spark.read.parquet(f"{small}/people.parquet").drop("full_name").write.parquet(f"{folder}/people.parquet")
    spark.read.parquet(f"{small}/cities.parquet").limit(0).write.parquet(f"{folder}/cities.parquet")
    got = {(r["table_name"], r["problem"], r["column_name"]) for r in check_sources(spark, folder).collect()}
    assert ("people", "missing_column", "full_name") in got
    assert ("cities", "empty", None) in got
    assert ("orders_that_do_not_exist", "missing", None) not in got
    assert ("invoices", "missing", None) in got


def test_text_folder_loads_whole_or_not_at_all(spark, scratch):
    # A made-up delivery: byte-order mark, line breaks and quotes inside quotes, null beside empty text.
    def deliver(name, content):
        with open(os.path.join(scratch, name), "w", encoding="utf-8", newline="") as f:
            f.write(content)

    deliver("stock_item_groups.csv", "stock_item_id;stock_group_id;stock_item_stock_group_id\n7;2;1\n")
    deliver("code_lists.csv", '\ufeffcode_name;code_id;list_name;extra\n" a;""b""\nc ";1;color;\n"";2;NULL;x\n;3;"color";\n')
    target = os.path.join(scratch, "raw")
    with pytest.raises(SourcesIncomplete, match="code_lists|cities"):
        load_text_folder(spark, scratch, target, ["code_lists", "cities"])
    assert not os.path.exists(target)
    log = load_text_folder(spark, scratch, target, ["code_lists", "stock_item_groups"])
    assert {tuple(r) for r in log.collect()} == {("code_lists", 3, 3), ("stock_item_groups", 1, 1)}
    loaded = spark.read.parquet(f"{target}/code_lists").select("list_name", "code_id", "code_name", "extra")
    assert {tuple(r) for r in loaded.collect()} == {("color", 1, ' a;"b"\nc ', None), ("NULL", 2, "", "x"), ("color", 3, None, None)}


def test_a_text_file_is_read_in_pieces_cut_anywhere(spark, scratch):
    # Made-up fields, some much longer than a piece.
    texts = ["plain", "a;b", 'x"y', "line\nbreak", "long\n" * 40, "\n\n", '"', "", None]
    rows = [(str(i), texts[i % len(texts)]) for i in range(90)]
    path = os.path.join(scratch, "pieces.csv")
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("\ufeffid;value\n")
        f.writelines(f"{i};" + ("" if v is None else '"' + v.replace('"', '""') + '"') + "\n" for i, v in rows)
    sizes = {"spark.sql.files.maxPartitionBytes": "100", "spark.sql.files.openCostInBytes": "1"}
    before = {k: spark.conf.get(k) for k in sizes}
    try:
        for k, v in sizes.items():
            spark.conf.set(k, v)
        read = read_extract(spark, path)
        tasks = read.select(F.spark_partition_id()).distinct().count()
        assert sorted(map(tuple, read.collect()), key=lambda r: int(r[0])) == rows
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert tasks > 10
