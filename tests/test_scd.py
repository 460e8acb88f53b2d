import datetime as dt
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starmart.operators import quality as Q
from starmart.operators.scd import ScdSpec, change_hash, history_from_snapshots, scd_merge, snapshot_diff

SPEC = ScdSpec(
    business_key="id", surrogate_key="k",
    columns=("k", "id", "name", "phone", "category", "scd_hash", "effective_start_date", "effective_end_date",
             "is_current", "loaded_run_id", "loaded_at"),
    tracked=("category",), overwritten=("name", "phone"), unknown={"name": "Unknown", "category": "Unknown"})
SCHEMA = "id bigint, name string, phone string, category string"


def _snapshot(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    return df.withColumn("scd_hash", change_hash([F.col("category")]))


def _rows(df):
    return sorted((r["k"], r["id"], r["name"], r["phone"], r["category"], str(r["effective_start_date"]),
                   str(r["effective_end_date"]), r["is_current"]) for r in df.collect())


def test_initial_change_and_replay(spark):
    t0 = dt.datetime(2015, 12, 31, 23)
    first = _snapshot(spark, [(10, "a", "p1", "x"), (20, "b", "p2", "x"), (30, "c", "p3", "y")])
    dim = scd_merge(None, first, SPEC, None, "r1", t0)
    assert _rows(dim) == [
        (-1, None, "Unknown", None, "Unknown", "1900-01-01", "9999-12-31", True),
        (1, 10, "a", "p1", "x", "1900-01-01", "9999-12-31", True),
        (2, 20, "b", "p2", "x", "1900-01-01", "9999-12-31", True),
        (3, 30, "c", "p3", "y", "1900-01-01", "9999-12-31", True)]
    second = _snapshot(spark, [(10, "a", "p9", "z"), (20, "b", None, "x"), (30, "c", "p3", "y"),
                               (5, "e", "p5", "x")])
    eff = dt.date(2016, 1, 1)
    dim2 = scd_merge(dim, second, SPEC, eff, "r2", t0).checkpoint()
    assert _rows(dim2) == [
        (-1, None, "Unknown", None, "Unknown", "1900-01-01", "9999-12-31", True),
        (1, 10, "a", "p9", "x", "1900-01-01", "2015-12-31", False),
        (2, 20, "b", None, "x", "1900-01-01", "9999-12-31", True),
        (3, 30, "c", "p3", "y", "1900-01-01", "9999-12-31", True),
        (4, 5, "e", "p5", "x", "2016-01-01", "9999-12-31", True),
        (5, 10, "a", "p9", "z", "2016-01-01", "9999-12-31", True)]
    replay = scd_merge(dim2, second, SPEC, eff, "r3", t0)
    assert replay.exceptAll(dim2).count() == 0 and dim2.exceptAll(replay).count() == 0


def _laws_hold(dim):
    checks = Q.union_all([
        Q.scd_one_current(dim, "id", "is_current", "d", "s", "one"),
        Q.scd_no_overlap(dim, "id", "effective_start_date", "effective_end_date", "d", "s", "overlap", "k"),
        Q.scd_valid_range(dim, "id", "effective_start_date", "effective_end_date", "d", "s", "range"),
        Q.scd_no_gaps(dim, "id", "effective_start_date", "effective_end_date", "d", "s", "gaps", "k")])
    return {r["check_name"]: r["failed_rows"] for r in checks.collect()}


snapshots = st.lists(
    st.dictionaries(st.integers(1, 6), st.tuples(st.sampled_from(["a", "b"]), st.sampled_from(["x", "y", "z"])),
                    max_size=6),
    min_size=1, max_size=4)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(snapshots)
def test_one_pass_history_equals_applying_snapshots_in_order(spark, seq):
    t0 = dt.datetime(2020, 1, 1)
    rows, loads = [], []
    for n, snap in enumerate(seq, start=1):
        rows += [(i, n, name, f"p{i}{name}", cat) for i, (name, cat) in snap.items()]
        loads.append((n, dt.date(2020, n, 2), f"extract-{n}", t0 + dt.timedelta(days=40 * n)))
    all_rows = spark.createDataFrame(rows, "id bigint, n int, name string, phone string, category string") \
        .withColumn("scd_hash", change_hash([F.col("category")]))
    loads_df = spark.createDataFrame(loads, "n int, effective_date date, run_id string, loaded_at timestamp_ntz")
    one_pass = history_from_snapshots(all_rows, SPEC, "n", loads_df)
    dim = None
    for n, eff, run, at in loads:
        snap = all_rows.where(F.col("n") == n).drop("n")
        dim = scd_merge(dim, snap, SPEC, eff, run, at).checkpoint()
    cols = list(SPEC.columns)
    assert one_pass.select(cols).exceptAll(dim.select(cols)).count() == 0
    assert dim.select(cols).exceptAll(one_pass.select(cols)).count() == 0
    assert set(_laws_hold(one_pass).values()) == {0}


def test_overlap_and_gap_checks_fail_on_bad_history(spark):
    bad = spark.createDataFrame([
        (1, 1, dt.date(2015, 1, 1), dt.date(2016, 1, 1), False), (2, 1, dt.date(2016, 1, 1), dt.date(9999, 12, 31), True),
        (3, 2, dt.date(2015, 1, 1), dt.date(2016, 1, 1), False), (4, 2, dt.date(2016, 1, 3), dt.date(9999, 12, 31), True),
        (5, 3, dt.date(2016, 1, 1), dt.date(2015, 1, 1), True), (6, 4, dt.date(2015, 1, 1), dt.date(9999, 12, 31), True),
        (7, 4, dt.date(2016, 1, 1), dt.date(9999, 12, 31), True)],
        "k bigint, id bigint, effective_start_date date, effective_end_date date, is_current boolean")
    got = _laws_hold(bad)
    assert got == {"one": 1, "overlap": 2, "range": 1, "gaps": 3}


def test_change_log_is_null_safe(spark):
    old = spark.createDataFrame([(1, "a", None, "x"), (2, "b", "p", "x")], SCHEMA)
    new = spark.createDataFrame([(1, "a", "p1", "x"), (2, "b", "p", "y"), (3, "c", None, "z")], SCHEMA)
    out = snapshot_diff(old, new, "id", {"category": 2, "name": 1, "phone": 1})
    got = sorted(tuple(r) for r in out.collect())
    assert got == [(1, "phone", None, "p1", 1), (2, "category", "x", "y", 2)]


def test_random_keys_survive_replay(spark):
    rnd = random.Random(11)
    rows = [(i, f"n{i}", f"p{rnd.randint(0, 3)}", rnd.choice("xyz")) for i in range(1, 40)]
    snap = _snapshot(spark, rows)
    dim = scd_merge(None, snap, SPEC, None, "r1", dt.datetime(2020, 1, 1)).checkpoint()
    again = scd_merge(dim, snap, SPEC, dt.date(2021, 1, 1), "r2", dt.datetime(2021, 1, 1))
    assert again.exceptAll(dim).count() == 0
