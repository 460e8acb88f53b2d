"""Writing tables and reports, and locating shared working storage.

Intermediate and published tables go under the folder the cluster names in
``spark.checkpoint.dir`` (shared storage on a cluster).  Every run writes to a folder of
its own, so a retried or concurrent run never overwrites what another one reads.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


# Tables are written once and read often, so they are packed tighter than by default.
COMPRESSION = "zstd"
# Folders that ``materialize`` made for the innermost ``materialize_only`` that is running.
_steps: ContextVar[list[str] | None] = ContextVar("steps", default=None)


def work_root(spark: SparkSession) -> str:
    """Shared working folder: ``spark.checkpoint.dir``, else the SQL warehouse folder."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return str(root).rstrip("/")


def new_run_folder(spark: SparkSession, prefix: str) -> str:
    """A fresh, unique folder under the working root for one run of a job."""
    return f"{work_root(spark)}/starmart/{prefix}-{uuid.uuid4().hex[:12]}"


def read_if_exists(spark: SparkSession, path: str, schema: T.StructType | None = None,
                   file_format: str = "parquet") -> DataFrame | None:
    """The table at ``path``, or None where nothing was written yet; other errors are raised."""
    reader = spark.read.format(file_format)
    if schema is not None:
        reader = reader.schema(schema)
    try:
        return reader.load(path)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def materialize(df: DataFrame, name: str = "step") -> DataFrame:
    """Writes an intermediate result once to shared storage and returns it read back.

    Later steps read the stored rows instead of re-running the lineage, planners see the
    real size of the data (so small results are broadcast), and a lost executor costs a
    re-read rather than a recomputation.
    """
    folder = new_run_folder(df.sparkSession, "tmp")
    if (steps := _steps.get()) is not None:
        steps.append(folder)
    df.write.mode("overwrite").option("compression", COMPRESSION).parquet(f"{folder}/{name}")
    return df.sparkSession.read.parquet(f"{folder}/{name}")


def materialize_only(spark: SparkSession, job: Callable[[], DataFrame], name: str = "result") -> DataFrame:
    """Stores what ``job`` returns, and deletes the tables that it materialized on the way.

    Those tables would otherwise stay in the working folder, where a chain of jobs over large
    inputs would pile them up.
    """
    steps: list[str] = []
    outer = _steps.set(steps)
    try:
        result = job()
        _steps.reset(outer)
        return materialize(result, name)
    finally:
        if _steps.get() is steps:
            _steps.reset(outer)
        hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        for folder in steps:
            path = hadoop.Path(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Full refresh of a Parquet table: the same input always gives the same table.

    Returns the table read back, so later steps read the written data instead of
    recomputing its lineage.
    """
    writer = df.write.mode("overwrite").option("compression", COMPRESSION)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Appends rows to an audit table."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def export_csv(df: DataFrame, path: str, single_file: bool = True) -> None:
    """Writes a report as comma-separated text with a header row.

    Reports are small and bounded, so they are written as one file in their sort order.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").option("header", True).csv(path)


def run_concurrently(tasks: dict, workers: int = 8) -> dict:
    """Runs independent Spark actions from driver threads and returns their results by name.

    Spark schedules the jobs of several threads side by side, so many small writes or
    aggregates keep every executor busy instead of running one after another.  The first
    failure is raised after all tasks have finished.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(tasks)))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
    results, errors = {}, []
    for name, fut in futures.items():
        try:
            results[name] = fut.result()
        except Exception as exc:
            errors.append(exc)
    if errors:
        raise errors[0]
    return results
