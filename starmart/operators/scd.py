"""Type 1 and Type 2 slowly changing dimensions as pure DataFrame functions.

Two ways to build history give the same table:

* :func:`scd_merge` applies one snapshot to an existing dimension (an incremental load);
* :func:`history_from_snapshots` builds the whole history from every snapshot at once,
  with one shuffle on the business key and window functions inside each key.

A snapshot holds one row per business key with the tracked (Type 2), overwritten
(Type 1) and frozen attributes and a change hash over the tracked ones.  A key opens a
new version when it first appears or when its hash differs from its current version.
Type 1 attributes are overwritten on every version of a key present in the snapshot.
Frozen attributes keep the value they had when their version opened.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.keys import UNKNOWN_KEY, assign_keys

LOW_DATE = dt.date(1900, 1, 1)
HIGH_DATE = dt.date(9999, 12, 31)


@dataclass(frozen=True)
class ScdSpec:
    """Describes a slowly changing dimension and its snapshot columns."""

    business_key: str
    surrogate_key: str
    columns: Sequence[str]
    tracked: Sequence[str]
    overwritten: Sequence[str]
    frozen: Sequence[str] = ()
    unknown: Mapping[str, object] = field(default_factory=dict)
    hash_col: str = "scd_hash"
    start: str = "effective_start_date"
    end: str = "effective_end_date"
    current: str = "is_current"
    run_id: str = "loaded_run_id"
    loaded_at: str = "loaded_at"

    @property
    def version_columns(self) -> list[str]:
        return [self.business_key, *self.tracked, *self.frozen, self.hash_col]


def change_hash(columns: Sequence[Column], sep: str = "|") -> Column:
    """Lower-case hex MD5 of the values joined by ``sep``; nulls are skipped."""
    return F.md5(F.concat_ws(sep, *columns))


def _lit_date(value: dt.date | Column) -> Column:
    return value if isinstance(value, Column) else F.lit(value.isoformat()).cast("date")


def _lit_ts(value: dt.datetime | Column | None) -> Column:
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    return F.lit(value).cast("timestamp_ntz")


def detect_changes(dim: DataFrame, snapshot: DataFrame, spec: ScdSpec) -> DataFrame:
    """Business keys whose current version has a different hash from the snapshot's."""
    cur = dim.where(F.col(spec.current) & F.col(spec.business_key).isNotNull()) \
             .select(spec.business_key, F.col(spec.hash_col).alias("_old_hash"))
    return snapshot.select(spec.business_key, spec.hash_col).join(cur, spec.business_key) \
                   .where(F.col("_old_hash") != F.col(spec.hash_col)).select(spec.business_key)


def overwrite_type1(dim: DataFrame, snapshot: DataFrame, spec: ScdSpec) -> DataFrame:
    """Overwrites the Type 1 attributes on every version of each key in the snapshot.

    Nulls in the snapshot overwrite too, so this is a matched/unmatched choice, not a
    ``coalesce``.
    """
    new = snapshot.select(F.col(spec.business_key).alias("_t1_key"),
                          *[F.col(c).alias(f"_t1_{c}") for c in spec.overwritten])
    joined = dim.join(new, dim[spec.business_key] == new["_t1_key"], "left")
    matched = F.col("_t1_key").isNotNull()
    joined = joined.withColumns({c: F.when(matched, F.col(f"_t1_{c}")).otherwise(F.col(c))
                                 for c in spec.overwritten})
    return joined.select(*dim.columns)


def close_versions(dim: DataFrame, changed: DataFrame, spec: ScdSpec, effective_date: dt.date | Column) -> DataFrame:
    """Ends the current version of each changed key the day before ``effective_date``."""
    flag = changed.select(F.col(spec.business_key).alias("_chg_key")).distinct()
    joined = dim.join(flag, dim[spec.business_key] == flag["_chg_key"], "left")
    closing = F.col("_chg_key").isNotNull() & F.col(spec.current)
    joined = joined.withColumns({
        spec.end: F.when(closing, F.date_sub(_lit_date(effective_date), 1)).otherwise(F.col(spec.end)),
        spec.current: F.when(closing, F.lit(False)).otherwise(F.col(spec.current)),
    })
    return joined.select(*dim.columns)


def open_versions(dim: DataFrame | None, snapshot: DataFrame, changed: DataFrame, spec: ScdSpec,
                  effective_date: dt.date | Column, run_id: str | Column,
                  loaded_at: dt.datetime | Column | None) -> DataFrame:
    """New current versions for changed keys and keys the dimension has never seen.

    Keys continue after the highest positive key in business-key order.  Versions start on
    ``effective_date``, or on 1900-01-01 when the dimension holds no member yet.
    """
    if dim is None:
        candidates = snapshot
        top = None
    else:
        unseen = snapshot.join(dim.select(spec.business_key).where(F.col(spec.business_key).isNotNull()),
                               spec.business_key, "left_anti")
        candidates = unseen.unionByName(snapshot.join(changed, spec.business_key, "left_semi"))
        top = dim.where(F.col(spec.surrogate_key) > 0).agg(F.max(spec.surrogate_key)).first()[0]
    start = _lit_date(effective_date) if top is not None else _lit_date(LOW_DATE)
    rows = candidates.withColumns({
        spec.start: start,
        spec.end: _lit_date(HIGH_DATE),
        spec.current: F.lit(True),
        spec.run_id: run_id if isinstance(run_id, Column) else F.lit(run_id),
        spec.loaded_at: _lit_ts(loaded_at),
    })
    rows = assign_keys(rows, [spec.business_key], spec.surrogate_key, offset=int(top or 0))
    return _project(rows, spec)


def _project(df: DataFrame, spec: ScdSpec, types: DataFrame | None = None) -> DataFrame:
    cols = []
    for c in spec.columns:
        col = F.col(c)
        if c == spec.surrogate_key:
            col = col.cast("bigint")
        elif c in (spec.start, spec.end):
            col = col.cast("date")
        elif c == spec.loaded_at:
            col = col.cast("timestamp_ntz")
        elif types is not None:
            col = col.cast(types.schema[c].dataType)
        cols.append(col.alias(c))
    return df.select(*cols)


def unknown_member(spark, spec: ScdSpec, like: DataFrame, run_id: str | None,
                   loaded_at: dt.datetime | None) -> DataFrame:
    """The ``-1`` member: spec defaults, the widest validity range, current."""
    return _unknown_from(spark.range(1), spec, like, F.lit(run_id), _lit_ts(loaded_at))


def _unknown_from(one_row: DataFrame, spec: ScdSpec, like: DataFrame, run_id: Column, loaded_at: Column) -> DataFrame:
    values = {**spec.unknown, spec.start: LOW_DATE, spec.end: HIGH_DATE, spec.current: True}
    cols = []
    for c in spec.columns:
        dtype = like.schema[c].dataType
        if c == spec.surrogate_key:
            value = F.lit(UNKNOWN_KEY)
        elif c == spec.run_id:
            value = run_id
        elif c == spec.loaded_at:
            value = loaded_at
        else:
            value = F.lit(values.get(c))
        cols.append(value.cast(dtype).alias(c))
    return one_row.select(*cols)


def scd_merge(dim: DataFrame | None, snapshot: DataFrame, spec: ScdSpec, effective_date: dt.date,
              run_id: str, loaded_at: dt.datetime | None) -> DataFrame:
    """Applies one snapshot to a Type 1 + Type 2 dimension and returns the whole new dimension.

    With ``dim=None`` this is an initial load: history is reset, every key gets one version
    from 1900-01-01, and the Unknown member is added.  Keys absent from the snapshot, and
    the Unknown member, are left untouched.  Applying the same snapshot twice changes
    nothing the second time.
    """
    if dim is None:
        opened = open_versions(None, snapshot, snapshot.limit(0), spec, effective_date, run_id, loaded_at)
        unknown = unknown_member(snapshot.sparkSession, spec, opened, run_id, loaded_at)
        return opened.unionByName(unknown)
    changed = detect_changes(dim, snapshot, spec)
    updated = close_versions(overwrite_type1(dim, snapshot, spec), changed, spec, effective_date)
    opened = open_versions(dim, snapshot, changed, spec, effective_date, run_id, loaded_at)
    return updated.unionByName(_project(opened, spec, types=updated))


def add_inferred_members(dim: DataFrame, named: DataFrame, spec: ScdSpec, flag: str, run_id: str | None = None,
                         loaded_at: dt.datetime | None = None) -> DataFrame:
    """Adds a member for every business key in ``named`` that no version of ``dim`` holds.

    It has the Unknown member's attributes, is current over the widest range, and is marked in
    ``flag``, so that facts which name the key early keep it.  Null keys get none.
    """
    key = spec.business_key
    unseen = (named.select(F.col(key).cast(dim.schema[key].dataType)).where(F.col(key).isNotNull()).distinct()
              .join(dim.select(key), key, "left_anti"))
    top = dim.agg(F.max(spec.surrogate_key)).first()[0] or 0
    keyed = assign_keys(unseen, [key], spec.surrogate_key, offset=max(int(top), 0))
    values = {**spec.unknown, flag: True, spec.start: LOW_DATE, spec.end: HIGH_DATE, spec.current: True,
              spec.run_id: run_id, spec.loaded_at: loaded_at}
    rows = keyed.select(*((F.col(c) if c in (key, spec.surrogate_key) else F.lit(values.get(c))).cast(dim.schema[c].dataType).alias(c)
                          for c in dim.columns))
    return dim.unionByName(rows)


def fill_inferred_members(dim: DataFrame, snapshot: DataFrame, spec: ScdSpec, flag: str) -> DataFrame:
    """Gives inferred members all attributes that ``snapshot`` brings for them, in place.

    They keep their surrogate key and dates and are inferred no longer.
    """
    attributes = [c for c in spec.version_columns if c != spec.business_key] + list(spec.overwritten)
    new = snapshot.select(F.col(spec.business_key).alias("_key"), F.struct(*attributes).alias("_new"))
    arrived = F.col(flag) & F.col("_key").isNotNull()
    joined = dim.join(new, dim[spec.business_key] == new["_key"], "left").withColumn("_arrived", arrived)
    filled = {c: F.when(F.col("_arrived"), F.col(f"_new.{c}")).otherwise(F.col(c)) for c in attributes}
    return joined.withColumns({**filled, flag: F.col(flag) & ~F.col("_arrived")}).select(*dim.columns)


def history_from_snapshots(snapshots: DataFrame, spec: ScdSpec, snapshot_col: str,
                           loads: DataFrame) -> DataFrame:
    """Builds the full history from every snapshot at once.

    ``snapshots`` holds one row per (business key, ``snapshot_col``).  ``loads`` holds one
    row per snapshot number with its ``effective_date``, ``run_id`` and ``loaded_at``; it
    has a row per delivery, so it is tiny and broadcast.  The result equals applying the
    snapshots in increasing order with :func:`scd_merge`, the first one as an initial load,
    and carries the Unknown member with the first load's run id and time.
    """
    bk, sn = spec.business_key, snapshot_col
    meta = loads.select(
        F.col(sn), F.col("effective_date").cast("date").alias("_eff"),
        F.col("run_id").cast("string").alias("_run"), F.col("loaded_at").cast("timestamp_ntz").alias("_at"),
        (F.col(sn) == F.min(sn).over(Window.partitionBy())).alias("_first"))
    rows = snapshots.join(F.broadcast(meta.drop("_first")), sn)
    # Versions of the first snapshot that holds any row start at the low date: before it
    # the dimension held only the Unknown member.
    first_rows = snapshots.agg(F.min(sn).alias("_first_sn"), F.lit(1).alias("_one"))
    rows = rows.withColumn("_one", F.lit(1)).join(F.broadcast(first_rows), "_one") \
               .withColumn("_first", F.col(sn) == F.col("_first_sn")).drop("_one", "_first_sn")
    per_key = Window.partitionBy(bk).orderBy(sn)
    whole_key = per_key.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    latest = F.last(F.struct(*[F.col(c) for c in spec.overwritten]), ignorenulls=False).over(whole_key)
    rows = rows.withColumns({
        "_prev_hash": F.lag(spec.hash_col).over(per_key),
        "_is_first_seen": F.row_number().over(per_key) == 1,
        "_latest": latest,
    })
    opens = rows.where(F.col("_is_first_seen") | (F.col("_prev_hash") != F.col(spec.hash_col)))
    opens = opens.withColumn(spec.start, F.when(F.col("_first"), _lit_date(LOW_DATE)).otherwise(F.col("_eff")))
    next_start = F.lead(spec.start).over(Window.partitionBy(bk).orderBy(sn))
    opens = opens.withColumns({
        spec.end: F.coalesce(F.date_sub(next_start, 1), _lit_date(HIGH_DATE)),
        spec.current: next_start.isNull(),
        spec.run_id: F.col("_run"),
        spec.loaded_at: F.col("_at"),
        **{c: F.col(f"_latest.{c}") for c in spec.overwritten},
    })
    keyed = assign_keys(opens, [sn, bk], spec.surrogate_key)
    history = _project(keyed, spec, types=None)
    unknown = _unknown_from(meta.where("_first"), spec, history, F.col("_run"), F.col("_at"))
    return history.unionByName(unknown)


def snapshot_diff(old: DataFrame, new: DataFrame, key: str, type_of: Mapping[str, int]) -> DataFrame:
    """Column-level change log between two snapshots of the same keys.

    One row per key present in both and per compared column whose values differ,
    null-safe.  Values are rendered as text (ISO dates, decimals with their scale,
    ``true``/``false``).  ``type_of`` maps each compared column to 1 or 2.
    """
    o = old.select(key, *[F.col(c).alias(f"_o_{c}") for c in type_of])
    n = new.select(key, *[F.col(c).alias(f"_n_{c}") for c in type_of])
    pairs = o.join(n, key)
    entries = F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 F.col(f"_o_{c}").cast("string").alias("old_value"),
                 F.col(f"_n_{c}").cast("string").alias("new_value"),
                 F.lit(t).cast("int").alias("scd_type"),
                 (~F.col(f"_o_{c}").eqNullSafe(F.col(f"_n_{c}"))).alias("_differs"))
        for c, t in type_of.items()
    ])
    exploded = pairs.select(key, F.inline(entries))
    return exploded.where("_differs").drop("_differs")
