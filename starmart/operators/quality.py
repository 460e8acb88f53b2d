"""Data-quality checks and the quality gate.

Every check yields one row ``(check_name, table_name, severity, failed_rows)``; what
``failed_rows`` counts differs by check (rows, key values, pairs, or a 0/1 flag) and is
stated on each function.  Row-level predicates on one table are evaluated together in a
single aggregate, so a suite scans each table once for them.  Nothing here removes or
quarantines a row.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.calendar import key_to_date

CRITICAL, WARNING, INFO = "CRITICAL", "WARNING", "INFO"
CHECK_COLUMNS = ("stage", "check_name", "table_name", "severity", "failed_rows")


@dataclass(frozen=True)
class RowCheck:
    """A predicate that marks failing rows of one table."""

    name: str
    fails: Column
    severity: str = CRITICAL


def _row(df: DataFrame, stage: str, name: str, table: str, severity: str, failed: Column) -> DataFrame:
    return df.select(F.lit(stage).alias("stage"), F.lit(name).alias("check_name"), F.lit(table).alias("table_name"),
                     F.lit(severity).alias("severity"), failed.cast("bigint").alias("failed_rows"))


def row_checks(df: DataFrame, table: str, checks: Sequence[RowCheck], stage: str) -> DataFrame:
    """Counts failing rows of several predicates in one pass over ``df``."""
    agg = df.agg(*[F.count_if(F.coalesce(c.fails, F.lit(False))).alias(f"_c{i}") for i, c in enumerate(checks)])
    rows = F.array(*[F.struct(F.lit(c.name).alias("check_name"), F.lit(c.severity).alias("severity"),
                              F.col(f"_c{i}").alias("failed_rows")) for i, c in enumerate(checks)])
    out = agg.select(F.inline(rows))
    return out.select(F.lit(stage).alias("stage"), "check_name", F.lit(table).alias("table_name"), "severity",
                      F.col("failed_rows").cast("bigint"))


def not_null(key: str, name: str | None = None, severity: str = CRITICAL) -> RowCheck:
    """Rows whose key is null (unparsable keys count too)."""
    return RowCheck(name or "pk_not_null", F.col(key).isNull(), severity)


def unique(df: DataFrame, key: str | Sequence[str], table: str, stage: str, name: str,
           ignore_nulls: bool = False, severity: str = CRITICAL) -> DataFrame:
    """Number of key values held by more than one row; nulls form one group unless ignored."""
    keys = [key] if isinstance(key, str) else list(key)
    src = df.select(*keys)
    if ignore_nulls:
        src = src.dropna(how="any", subset=keys)
    dup = src.groupBy(*keys).count().where(F.col("count") > 1)
    return _row(dup.agg(F.count(F.lit(1)).alias("n")), stage, name, table, severity, F.col("n"))


def in_range(name: str, column: str, low=None, high=None, low_inclusive: bool = False, null_fails: bool = True,
             severity: str = WARNING) -> RowCheck:
    """Rows whose value is at or below ``low`` (or below it when ``low_inclusive``) or above ``high``.

    With ``null_fails`` a null value fails too; otherwise it passes.
    """
    c = F.col(column)
    bad = F.lit(False)
    if low is not None:
        bad = bad | ((c < F.lit(low)) if low_inclusive else (c <= F.lit(low)))
    if high is not None:
        bad = bad | (c > F.lit(high))
    return RowCheck(name, (c.isNull() | bad) if null_fails else bad, severity)


def formula_holds(name: str, left: Column, right: Column, tolerance: float = 0.0,
                  severity: str = WARNING) -> RowCheck:
    """Rows where ``left`` differs from ``right`` by more than ``tolerance``; a null term passes."""
    return RowCheck(name, F.abs(left - right) > F.lit(tolerance), severity)


def date_valid(name: str, column: str, earliest, as_of: Column, severity: str = WARNING) -> RowCheck:
    """Rows whose date is null, before ``earliest`` or after ``as_of``."""
    c = F.col(column)
    return RowCheck(name, c.isNull() | (c < F.lit(str(earliest)).cast("date")) | (c > as_of), severity)


def dates_ordered(name: str, earlier: str, later: str, severity: str = WARNING) -> RowCheck:
    """Rows whose ``later`` date comes before their ``earlier`` date; a null passes."""
    return RowCheck(name, F.col(later) < F.col(earlier), severity)


def key_checks(df: DataFrame, key: str, table: str, stage: str, severity: str = CRITICAL) -> DataFrame:
    """``pk_not_null`` (rows with a null key) and ``pk_unique`` (key values held by more than one
    row, nulls forming one group) from a single aggregation over the key."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    totals = per_key.agg(F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_n"))), F.lit(0)).alias("_nulls"),
                         F.count_if(F.col("_n") > 1).alias("_dups"))
    rows = F.array(F.struct(F.lit("pk_not_null").alias("check_name"), F.col("_nulls").alias("failed_rows")),
                   F.struct(F.lit("pk_unique").alias("check_name"), F.col("_dups").alias("failed_rows")))
    return totals.select(F.inline(rows)).select(
        F.lit(stage).alias("stage"), "check_name", F.lit(table).alias("table_name"), F.lit(severity).alias("severity"),
        F.col("failed_rows").cast("bigint"))


def foreign_key(child: DataFrame, column: str, parent: DataFrame, key: str, table: str, stage: str,
                name: str | None = None, severity: str = CRITICAL) -> DataFrame:
    """Child rows with a non-null id that no parent row holds (an anti join)."""
    keys = parent.select(F.col(key).alias("_fk_parent")).where(F.col("_fk_parent").isNotNull()).distinct()
    orphans = child.select(column).where(F.col(column).isNotNull()) \
                   .join(keys, F.col(column) == F.col("_fk_parent"), "left_anti")
    return _row(orphans.agg(F.count(F.lit(1)).alias("n")), stage, name or f"fk_{column}", table, severity,
                F.col("n"))


def orphan_references(links: Sequence[tuple[DataFrame, str, DataFrame, str, str]]) -> DataFrame:
    """Every child id with no parent, per link, with the number of child rows using it.

    ``links`` holds ``(child, column, parent, key, table)``.  All links are checked in one
    job: child ids are counted per (link, id) map-side first, so a hot id costs one row,
    then one anti join against the parent keys of every link.  Returns
    ``(child_table, child_column, missing_id, child_rows)``.
    """
    refs, keys = [], []
    for i, (child, column, parent, key, table) in enumerate(links):
        refs.append(child.where(F.col(column).isNotNull()).select(
            F.lit(i).alias("_link"), F.col(column).cast("bigint").alias("_id")))
        keys.append(parent.where(F.col(key).isNotNull()).select(
            F.lit(i).alias("_link"), F.col(key).cast("bigint").alias("_id")))
    used = union_all(refs).groupBy("_link", "_id").agg(F.count(F.lit(1)).alias("child_rows"))
    missing = used.join(union_all(keys).distinct(), ["_link", "_id"], "left_anti")
    names = links[0][0].sparkSession.createDataFrame(
        [(i, table, column) for i, (_, column, _, _, table) in enumerate(links)],
        "_link int, child_table string, child_column string")
    return missing.join(F.broadcast(names), "_link").select(
        "child_table", "child_column", F.col("_id").alias("missing_id"), F.col("child_rows").cast("bigint"))


def foreign_keys(links: Sequence[tuple[DataFrame, str, DataFrame, str, str]], stage: str,
                 severity: str = CRITICAL) -> DataFrame:
    """``fk_<column>`` rows for many links at once: child rows whose non-null id has no parent."""
    orphans = orphan_references(links).groupBy("child_table", "child_column").agg(
        F.sum("child_rows").alias("_n"))
    names = links[0][0].sparkSession.createDataFrame(
        [(table, column) for (_, column, _, _, table) in links], "child_table string, child_column string")
    counted = names.join(F.broadcast(orphans), ["child_table", "child_column"], "left")
    return counted.select(F.lit(stage).alias("stage"), F.concat(F.lit("fk_"), F.col("child_column")).alias("check_name"),
                          F.col("child_table").alias("table_name"), F.lit(severity).alias("severity"),
                          F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("failed_rows"))


def counts_match(a: DataFrame, b: DataFrame, table: str, stage: str, name: str,
                 severity: str = CRITICAL) -> DataFrame:
    """Absolute difference of two row counts."""
    ca = a.agg(F.count(F.lit(1)).alias("_a"), F.lit(1).alias("_j"))
    cb = b.agg(F.count(F.lit(1)).alias("_b"), F.lit(1).alias("_j"))
    both = ca.join(cb, "_j")
    return _row(both, stage, name, table, severity, F.abs(F.col("_a") - F.col("_b")))


def totals_match(a: DataFrame, a_col: str, b: DataFrame, b_col: str, table: str, stage: str, name: str,
                 tolerance: float = 0.0, severity: str = CRITICAL) -> DataFrame:
    """1 if two column totals differ by more than ``tolerance``, else 0; a null total passes."""
    sa = a.agg(F.sum(a_col).alias("_a"), F.lit(1).alias("_j"))
    sb = b.agg(F.sum(b_col).alias("_b"), F.lit(1).alias("_j"))
    diff = F.abs(F.col("_a") - F.col("_b")) > F.lit(tolerance)
    return _row(sa.join(sb, "_j"), stage, name, table, severity,
                F.when(F.coalesce(diff, F.lit(False)), 1).otherwise(0))


def scd_one_current(dim: DataFrame, key: str, current: str, table: str, stage: str, name: str) -> DataFrame:
    """Business keys (nulls ignored) without exactly one current version."""
    per = dim.where(F.col(key).isNotNull()).groupBy(key).agg(F.count_if(F.col(current)).alias("_cur"))
    return _row(per.agg(F.count_if(F.col("_cur") != 1).alias("n")), stage, name, table, CRITICAL, F.col("n"))


def scd_no_overlap(dim: DataFrame, key: str, start: str, end: str, table: str, stage: str, name: str,
                   surrogate: str | None = None) -> DataFrame:
    """Pairs of versions of one key whose inclusive date ranges meet.

    Counted by a sweep over each key's start and end events instead of a self-join, so
    no pairs are materialised: a version's start meets every version still open.
    """
    tie = F.col(surrogate) if surrogate else F.lit(0)
    # A reversed range holds no day; scd_valid_range reports it.
    v = dim.where(F.col(key).isNotNull() & (F.col(end) >= F.col(start))).select(key, F.col(start).alias("_s"), F.col(end).alias("_e"),
                                                  tie.alias("_t"))
    starts = v.select(key, F.col("_s").alias("_d"), F.lit(1).alias("_kind"), F.col("_t"), F.lit(1).alias("_delta"))
    ends = v.select(key, F.date_add("_e", 1).alias("_d"), F.lit(0).alias("_kind"), F.col("_t"),
                    F.lit(-1).alias("_delta"))
    w = Window.partitionBy(key).orderBy("_d", "_kind", "_t").rowsBetween(Window.unboundedPreceding, -1)
    events = starts.unionByName(ends).withColumn("_open", F.coalesce(F.sum("_delta").over(w), F.lit(0)))
    pairs = events.where(F.col("_kind") == 1).agg(F.coalesce(F.sum("_open"), F.lit(0)).alias("n"))
    return _row(pairs, stage, name, table, CRITICAL, F.col("n"))


def scd_valid_range(dim: DataFrame, key: str, start: str, end: str, table: str, stage: str,
                    name: str) -> DataFrame:
    """Versions that end before they start."""
    return _row(dim.where(F.col(key).isNotNull()).agg(F.count_if(F.col(end) < F.col(start)).alias("n")),
                stage, name, table, CRITICAL, F.col("n"))


def scd_no_gaps(dim: DataFrame, key: str, start: str, end: str, table: str, stage: str, name: str,
                surrogate: str | None = None) -> DataFrame:
    """Versions whose next version (by start) does not start the day after they end."""
    order = [F.col(start)] + ([F.col(surrogate)] if surrogate else [])
    nxt = F.lead(start).over(Window.partitionBy(key).orderBy(*order))
    v = dim.where(F.col(key).isNotNull()).withColumn("_next", nxt)
    bad = F.col("_next").isNotNull() & (F.col("_next") != F.date_add(F.col(end), 1))
    return _row(v.agg(F.count_if(bad).alias("n")), stage, name, table, CRITICAL, F.col("n"))


def version_valid_on_date(fact: DataFrame, key: str, date_key: str, dim: DataFrame, dim_key: str, start: str,
                          end: str, table: str, stage: str, name: str) -> DataFrame:
    """Fact rows (Unknown excluded) whose date lies outside their version's range; rows without a date pass."""
    versions = dim.select(F.col(dim_key).alias("_v_key"), F.col(start).alias("_v_s"), F.col(end).alias("_v_e"))
    f = fact.where(F.col(key) != -1).select(F.col(key).alias("_v_key"), key_to_date(F.col(date_key)).alias("_d"))
    joined = f.join(versions, "_v_key")
    outside = ~F.coalesce(F.col("_d").between(F.col("_v_s"), F.col("_v_e")), F.col("_d").isNull())
    return _row(joined.agg(F.count_if(outside).alias("n")), stage, name, table, CRITICAL, F.col("n"))


CHECK_COLUMNS = ("stage", "check_name", "table_name", "severity", "failed_rows")


def status():
    """INFO for informational checks, PASS at 0 failed rows, FAIL if critical, else WARN."""
    return F.when(F.col("severity") == INFO, "INFO").when(F.col("failed_rows") == 0, "PASS") \
            .when(F.col("severity") == CRITICAL, "FAIL").otherwise("WARN")


def judged(results: DataFrame) -> DataFrame:
    """Check rows with their status."""
    return results.select("stage", "check_name", "table_name", "severity", status().alias("status"),
                          F.col("failed_rows").cast("bigint"))


def with_status(results: DataFrame, run_id: str) -> DataFrame:
    """Check rows of one run with their status."""
    return judged(results).select(F.lit(run_id).alias("run_id"), "*")


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def evaluate(parts: Sequence[DataFrame], workers: int = 8) -> DataFrame:
    """Computes check rows part by part, concurrently, and returns them as one small frame.

    Each part is a handful of aggregates; running them as separate jobs from driver
    threads keeps every plan small.  Only the check rows - one per check - reach the
    driver.
    """
    from starmart.sources.sinks import run_concurrently
    results = run_concurrently({i: (lambda p=p: p.select(*CHECK_COLUMNS).collect()) for i, p in enumerate(parts)}, workers)
    rows = [tuple(r) for i in range(len(parts)) for r in results[i]]
    schema = "stage string, check_name string, table_name string, severity string, failed_rows bigint"
    return judged(parts[0].sparkSession.createDataFrame(rows, schema))


def gate_failed(gated: DataFrame) -> bool:
    """True when any check of the evaluated stage has status FAIL."""
    return gated.where(F.col("status") == "FAIL").limit(1).count() > 0


def unknown_member_rows(fact: DataFrame, table: str, required: Sequence[str], optional: Sequence[str],
                        stage: str) -> DataFrame:
    """Rows pointing at the Unknown member, per key: critical for required keys, info for optional."""
    checks = [RowCheck(f"{table}.{k}_resolves_to_dimension", F.col(k) == -1, CRITICAL) for k in required]
    checks += [RowCheck(f"{table}.{k}_unknown_member_rows", F.col(k) == -1, INFO) for k in optional]
    return row_checks(fact, table, checks, stage)


def rerun_stable(current: DataFrame, history_runs: DataFrame, history_counts: DataFrame, load_no: int,
                 stage: str = "olap") -> DataFrame:
    """Tables whose count differs from the latest successful run of the same load number.

    ``history_runs`` has ``run_id, load_no, status, started_at``; ``history_counts`` has
    ``run_id, table_name, row_count``.  No row when there is no earlier successful run.
    """
    prev = history_runs.where((F.col("load_no") == load_no) & (F.col("status") == "SUCCESS")) \
                       .orderBy(F.col("started_at").desc(), F.col("run_id").desc()).limit(1).select("run_id")
    prev_counts = history_counts.join(prev, "run_id").select(
        F.col("run_id").alias("_prev_run"), "table_name", F.col("row_count").alias("_prev"))
    cur = current.select("table_name", F.col("row_count").alias("_cur"))
    both = cur.join(prev_counts, "table_name")
    per_run = prev.join(both.groupBy("_prev_run").agg(F.count_if(F.col("_cur") != F.col("_prev")).alias("n")),
                        F.col("run_id") == F.col("_prev_run"), "left")
    return judged(per_run.select(
        F.lit(stage).alias("stage"), F.concat(F.lit("rerun_row_counts_stable_vs_"), F.col("run_id")).alias("check_name"),
        F.lit("all").alias("table_name"), F.lit(CRITICAL).alias("severity"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("failed_rows")))


