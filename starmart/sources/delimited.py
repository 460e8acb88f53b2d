"""Delimited text files held as table rows: one delivered file per row, all of it in one column.

A file starts with a header record.  Fields are separated by semicolons; one wrapped in double
quotes may hold semicolons, line breaks and doubled quotes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.sources.extracts import BOM
from starmart.sources.sinks import run_concurrently, write_table

FIELD = re.compile(r'(?:"((?:[^"]|"")*+)"(?=;|\r?\n|\r?\Z)|([^;\n]*?))(;|\r?\n|\r?\Z)')
# Texts that stand for a missing value, by extract.
MISSING = {"customer_transactions": "NULL"}
# Records handed to Spark at a time.
CHUNK = 5000


def records(content: str) -> Iterator[list[str]]:
    """The records of a text, the header included, as lists of unwrapped fields."""
    record = []
    for m in FIELD.finditer(content.removeprefix(BOM)):
        wrapped, plain, end = m.groups()
        record.append(plain if wrapped is None else wrapped.replace('""', '"'))
        if end != ";":
            if len(record) > 1 or plain != "":  # an empty line is no record
                yield record
            record = []


def read_files(files: DataFrame, missing: Mapping[str, str] = MISSING) -> DataFrame:
    """One row per data record: extract_name, file_id, record_no (from 1 in each file) and fields.

    ``files`` has extract_name, file_id and content.  ``fields`` maps each header column to its
    text; empty fields, and those a short record lacks, are null.  Surplus fields are ignored; of
    columns with the same name the first counts.  Works on streams too.
    """
    fields = pa.map_(pa.string(), pa.string())
    schema = pa.schema([("extract_name", pa.string()), ("file_id", pa.int64()), ("record_no", pa.int64()),
                        ("fields", fields)])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                name, file_id, content = (column[i].as_py() for column in batch.columns)
                rows = records(content or "")
                header = next(rows, [])
                places = {column: at for at, column in reversed(list(enumerate(header)))}
                null = ("", missing.get(name, ""))
                chunk, done = [], 0
                for row in rows:
                    chunk.append([(c, row[at] if at < len(row) and row[at] not in null else None)
                                  for c, at in places.items()])
                    if len(chunk) == CHUNK:
                        yield part(name, file_id, done, chunk)
                        chunk, done = [], done + CHUNK
                if chunk:
                    yield part(name, file_id, done, chunk)

    def part(name: str, file_id: int, done: int, chunk: list) -> pa.RecordBatch:
        n = len(chunk)
        return pa.record_batch([pa.array([name] * n, pa.string()), pa.array([file_id] * n, pa.int64()),
                                pa.array(range(done + 1, done + n + 1), pa.int64()), pa.array(chunk, fields)],
                               schema=schema)

    return files.select("extract_name", F.col("file_id").cast("bigint"), "content").mapInArrow(
        parse, "extract_name string, file_id bigint, record_no bigint, fields map<string,string>")


def land_files(files: DataFrame, target: str) -> DataFrame:
    """Writes one raw table of text columns per extract, and a log of the records of each file.

    Tables go to ``target/<extract_name>``, with ``_file_id`` and ``_record_no`` before the header
    columns; the log (extract_name, file_id, records_in_file, rows_landed) to ``target/_file_log``.
    Returns every value: extract_name, file_id, record_no, column_name and value.
    """
    spark = files.sparkSession
    parsed = write_table(read_files(files), f"{target}/_records", ["extract_name"])
    parsed = parsed.withColumn("extract_name", F.col("extract_name").cast("string"))
    columns: dict[str, list[str]] = {}
    for name, column in parsed.select("extract_name", F.explode(F.map_keys("fields"))).distinct().collect():
        columns.setdefault(name, []).append(column)

    def land(name: str):
        cells = [F.col("fields")[c].alias(c) for c in sorted(columns[name])]
        return lambda: write_table(parsed.where(F.col("extract_name") == name).select(
            F.col("file_id").alias("_file_id"), F.col("record_no").alias("_record_no"), *cells), f"{target}/{name}")

    landed = run_concurrently({name: land(name) for name in columns}) if columns else {}
    log = parsed.groupBy("extract_name", "file_id").agg(F.max("record_no").alias("records_in_file"))
    rows = spark.createDataFrame([], "file_id bigint, name string, rows_landed bigint")
    for name, table in landed.items():
        rows = rows.unionByName(table.groupBy(F.col("_file_id").alias("file_id"))
                                .agg(F.count("*").alias("rows_landed")).withColumn("name", F.lit(name)))
    write_table(log.join(rows.withColumnRenamed("name", "extract_name"), ["extract_name", "file_id"], "left"),
                f"{target}/_file_log")
    return parsed.select("extract_name", "file_id", "record_no", F.explode("fields").alias("column_name", "value"))
