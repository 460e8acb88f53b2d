"""Checking and landing raw extracts.

Sources may be Parquet datasets or headed ``;``-delimited text files.  Text columns are
read as strings and selected by header name; a byte-order mark on the first header is
ignored.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.sources.sinks import append_table, run_concurrently, write_table
from starmart.sources.tables import REQUIRED_COLUMNS, SOURCE_TABLES, raw_type, source_path

BOM = "﻿"


# Spark reads an empty field as its null value, which must differ from empty text.
FORMAT = {"nullValue": "\0", "sep": ";", "quote": '"', "escape": '"', "emptyValue": "", "encoding": "UTF-8"}


def _in_one_piece(spark: SparkSession, path: str) -> DataFrame:
    """A text file read by a single task; for its header and first rows."""
    return spark.read.options(**FORMAT, header=True, multiLine=True, enforceSchema=False).csv(path)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of a text file, the header included, as ``first`` (whether it starts the file) and ``record``.

    A file is read in pieces, by many tasks.  A line starts a record if the quotes before it are even
    in number, so the quotes of every piece are counted first.  Records that reach over the end of a
    piece are put together afterwards: a piece leaves at most two parts of such records.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(F.col("_metadata.file_block_start").alias("piece"), "value")
    quotes = lines.groupBy("piece").agg(F.sum(F.length("value") - F.length(F.replace("value", F.lit('"')))).alias("quotes"))
    # One row for each piece, ordered in a single task on purpose.
    before = Window.orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    inside = quotes.select("piece", (F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2 == 1).alias("inside"))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece, is_open, at, kept, whole = None, False, 0, [], False

        def out(rows: list[tuple]) -> pa.RecordBatch:
            columns = zip(*rows) if rows else [()] * len(RECORD_PARTS)
            return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, RECORD_PARTS)], schema=RECORD_PARTS)

        def part(ends: bool) -> tuple:
            # Without its start or its end, the text is part of a record of several pieces.
            return piece, at, whole, ends, "\n".join(kept)

        for batch in batches:
            rows = []
            for start, text, inside_at_start in zip(*(c.to_pylist() for c in batch.columns)):
                if start != piece:
                    if kept:
                        rows.append(part(False))
                    piece, is_open, at, kept, whole = start, inside_at_start, 0, [], not inside_at_start
                kept.append(text)
                is_open ^= text.count('"') % 2 == 1
                if not is_open:
                    rows.append(part(True))
                    at, kept, whole = at + 1, [], True
            yield out(rows)
        if kept:
            yield out([part(False)])

    parts = lines.join(F.broadcast(inside), "piece").select("piece", "value", "inside").mapInArrow(
        join, "piece bigint, at bigint, starts boolean, ends boolean, text string")
    is_whole = F.col("starts") & F.col("ends")
    first = (F.col("piece") == 0) & (F.col("at") == 0)
    order = Window.orderBy("piece", "at")
    cut = parts.where(~is_whole).withColumn("record", F.sum(F.col("starts").cast("int")).over(order))
    joined = cut.groupBy("record").agg(F.max(first).alias("first"), F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("piece", "at", "text"))), lambda p: p["text"]), "\n").alias("text"))
    records = parts.where(is_whole).select(first.alias("first"), "text").unionByName(joined.select("first", "text"))
    return records.select("first", F.regexp_replace("text", "\r$", "").alias("record")).where("record != ''")


RECORD_PARTS = pa.schema([("piece", pa.int64()), ("at", pa.int64()), ("starts", pa.bool_()), ("ends", pa.bool_()),
                          ("text", pa.string())])


def read_extract(spark: SparkSession, path: str) -> DataFrame:
    """Reads a headed ``;``-delimited text file as text columns.

    A quoted value may hold semicolons, line breaks and doubled quotes; a value with quotes is quoted.
    An empty field is null, a quoted empty one is empty text; blanks are kept.
    """
    columns = [c.lstrip(BOM) for c in _in_one_piece(spark, path).columns]
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    rows = read_records(spark, path).where("not first")
    return rows.select(F.from_csv("record", F.lit(schema.toDDL()), FORMAT | {"lineSep": "\n"}).alias("fields")).select("fields.*")


def _open(spark: SparkSession, path: str) -> DataFrame | None:
    """The source at a path, or None if there is none."""
    try:
        return _in_one_piece(spark, path) if path.endswith(".csv") else spark.read.parquet(path)
    except AnalysisException:
        return None


PROBLEM_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("problem", T.StringType()),
    T.StructField("column_name", T.StringType())])


def check_sources(spark: SparkSession, folder: str, required: Mapping[str, Sequence[str]] = REQUIRED_COLUMNS,
                  suffix: str = ".parquet") -> DataFrame:
    """Every missing source, empty source and missing required column, all at once.

    No rows when all is well.  Only metadata and one row per source are read.  With the ``suffix``
    ``.csv`` the sources are delimited text files.
    """
    problems: list[tuple[str, str, str | None]] = []
    probes = []
    for table, columns in required.items():
        df = _open(spark, source_path(folder, table, suffix))
        if df is None:
            problems.append((table, "missing", None))
            continue
        names = {c.lstrip(BOM) for c in df.columns}
        probes.append(df.limit(1).select(F.lit(table).alias("table_name")))
        problems.extend((table, "missing_column", c) for c in columns if c not in names)
    if probes:
        seen = probes[0]
        for p in probes[1:]:
            seen = seen.unionByName(p)
        present = {r[0] for r in seen.collect()}
        problems.extend((t, "empty", None) for t in required if t not in present
                        and not any(p[0] == t and p[1] == "missing" for p in problems))
    return spark.createDataFrame(problems, PROBLEM_SCHEMA)


class SourcesIncomplete(RuntimeError):
    """A folder lacks files, rows or columns, so nothing of it was loaded."""


def load_text_folder(spark: SparkSession, folder: str, target: str, tables: Sequence[str] = SOURCE_TABLES) -> DataFrame:
    """Replaces the raw tables under ``target`` by the delimited text files of a folder.

    Each table comes as ``<table>.csv``, with its columns in any order.  All files are checked first: if
    one is missing, empty or lacks a column, :class:`SourcesIncomplete` is raised and no table is
    touched.  Returns table_name, rows_in_file and rows_loaded, and appends them to ``target/_log``.
    """
    problems = check_sources(spark, folder, {t: REQUIRED_COLUMNS[t] for t in tables}, ".csv").collect()
    if problems:
        raise SourcesIncomplete("; ".join(" ".join(filter(None, p)) for p in problems))

    def load(table: str):
        def run() -> tuple[str, int, int]:
            source = read_extract(spark, source_path(folder, table, ".csv"))
            loaded = write_table(source.select(*(F.col(c).cast(raw_type(c)) for c in source.columns)), f"{target.rstrip('/')}/{table}")
            return table, read_records(spark, source_path(folder, table, ".csv")).where("not first").count(), loaded.count()
        return run

    log = spark.createDataFrame(list(run_concurrently({t: load(t) for t in tables}).values()),
                                "table_name string, rows_in_file bigint, rows_loaded bigint")
    append_table(log.withColumn("loaded_at", F.current_timestamp()), f"{target.rstrip('/')}/_log")
    return log


INGESTION_COLUMNS = ("run_id", "load_no", "table_name", "source_file", "rows_in_file", "rows_loaded", "ingested_at")


def land_tables(spark: SparkSession, folder: str, target: str, tables: Sequence[str],
                customers_extract: int | None = None) -> dict[str, DataFrame]:
    """Replaces each raw table under ``target`` with a copy of its source, repeats included.

    The customer table keeps only the rows of ``customers_extract`` when given.
    """
    def land(table: str):
        src = spark.read.parquet(source_path(folder, table))
        if table == "customers" and customers_extract is not None:
            src = src.where(F.col("extract_no") == customers_extract)
        return lambda: write_table(src, f"{target.rstrip('/')}/{table}")

    return run_concurrently({table: land(table) for table in tables})


def ingestion_counts(spark: SparkSession, folder: str, landed: Mapping[str, DataFrame], run_id: str, load_no: int,
                     ingested_at: dt.datetime, customers_extract: int | None = None) -> DataFrame:
    """One row per table: rows in the source file against rows in the landed table.

    File rows are counted on the source with every column read as text, so a value that
    does not parse cannot hide a row.  All counts run as one job.
    """
    def counts(table: str, loaded: DataFrame):
        def run():
            src = spark.read.parquet(source_path(folder, table))
            if table == "customers" and customers_extract is not None:
                src = src.where(F.col("extract_no") == customers_extract)
            as_text = src.select(*[F.col(c).cast("string") for c in src.columns])
            return as_text.count(), loaded.count()
        return run

    got = run_concurrently({t: counts(t, df) for t, df in landed.items()})
    rows = [(run_id, load_no, t, source_path(folder, t), got[t][0], got[t][1], ingested_at) for t in landed]
    schema = ("run_id string, load_no int, table_name string, source_file string, rows_in_file bigint, "
              "rows_loaded bigint, ingested_at timestamp_ntz")
    return spark.createDataFrame(rows, schema)
