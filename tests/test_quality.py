from pyspark.sql import functions as F

from starmart.operators import quality as Q


def test_unique_counts_key_values_and_null_group(spark):
    df = spark.createDataFrame([(1,), (1,), (1,), (None,), (None,), (2,)], "k bigint")
    assert Q.unique(df, "k", "t", "s", "u").first()["failed_rows"] == 2
    assert Q.unique(df, "k", "t", "s", "u", ignore_nulls=True).first()["failed_rows"] == 1


def test_foreign_key_counts_orphan_rows(spark):
    child = spark.createDataFrame([(1,), (9,), (9,), (None,)], "p bigint")
    parent = spark.createDataFrame([(1,), (None,)], "id bigint")
    assert Q.foreign_key(child, "p", parent, "id", "c", "s").first()["failed_rows"] == 2


def test_row_checks_share_one_pass(spark):
    df = spark.createDataFrame([(0, 1.0), (5, -1.0), (None, None)], "q int, p double")
    out = Q.row_checks(df, "t", [Q.RowCheck("q_positive", F.col("q").isNull() | (F.col("q") <= 0), Q.WARNING),
                                 Q.RowCheck("p_not_negative", F.col("p") < 0, Q.WARNING)], "oltp")
    assert {r["check_name"]: r["failed_rows"] for r in out.collect()} == {"q_positive": 2, "p_not_negative": 1}


def test_gate_statuses(spark):
    rows = spark.createDataFrame([
        ("s", "a", "t", "CRITICAL", 3), ("s", "b", "t", "WARNING", 3), ("s", "c", "t", "INFO", 3),
        ("s", "d", "t", "INFO", 0), ("s", "e", "t", "CRITICAL", 0)],
        "stage string, check_name string, table_name string, severity string, failed_rows bigint")
    gated = Q.with_status(rows, "run-1")
    assert {r["check_name"]: r["status"] for r in gated.collect()} == \
        {"a": "FAIL", "b": "WARN", "c": "INFO", "d": "INFO", "e": "PASS"}
    assert Q.gate_failed(gated)
    assert not Q.gate_failed(gated.where("check_name != 'a'"))


def test_totals_and_counts(spark):
    a = spark.createDataFrame([(1.0,), (2.0,)], "x double")
    b = spark.createDataFrame([(3.004,)], "y double")
    assert Q.totals_match(a, "x", b, "y", "t", "s", "n", tolerance=0.005).first()["failed_rows"] == 0
    assert Q.totals_match(a, "x", b, "y", "t", "s", "n", tolerance=0.001).first()["failed_rows"] == 1
    assert Q.counts_match(a, b, "t", "s", "n").first()["failed_rows"] == 1


def test_rerun_stability(spark):
    import datetime as dt
    runs = spark.createDataFrame([("r1", 1, "SUCCESS", dt.datetime(2020, 1, 1)), ("r2", 1, "FAILED", dt.datetime(2020, 1, 2)),
                                  ("r3", 2, "SUCCESS", dt.datetime(2020, 1, 3))],
                                 "run_id string, load_no int, status string, started_at timestamp_ntz")
    counts = spark.createDataFrame([("r1", "a", 5), ("r1", "b", 6), ("r2", "a", 9)],
                                   "run_id string, table_name string, row_count bigint")
    now = spark.createDataFrame([("a", 5), ("b", 7), ("c", 1)], "table_name string, row_count bigint")
    row = Q.rerun_stable(now, runs, counts, 1).first()
    assert row["check_name"] == "rerun_row_counts_stable_vs_r1" and row["failed_rows"] == 1
    assert Q.rerun_stable(now, runs, counts, 3).count() == 0


def test_all_links_in_one_job_count_orphan_rows_and_keep_clean_links(spark):
    child = spark.createDataFrame([(1, 7), (9, 7), (9, None), (None, 8)], "p bigint, q bigint")
    parent = spark.createDataFrame([(1,), (None,)], "id bigint")
    other = spark.createDataFrame([(7,), (8,)], "id bigint")
    links = [(child, "p", parent, "id", "c"), (child, "q", other, "id", "c")]
    got = {r["check_name"]: r["failed_rows"] for r in Q.foreign_keys(links, "s").collect()}
    assert got == {"fk_p": 2, "fk_q": 0}
    detail = [tuple(r) for r in Q.orphan_references(links).collect()]
    assert detail == [("c", "p", 9, 2)]


def test_known_version_without_a_date_passes_the_version_check(spark):
    import datetime as dt

    from starmart.operators.quality import version_valid_on_date

    fact = spark.createDataFrame([(1, 20200105), (1, 20300105), (1, -1), (-1, 20300105)], "k int, day int")
    dim = spark.createDataFrame([(1, dt.date(2020, 1, 1), dt.date(2020, 12, 31))], "key int, s date, e date")
    assert version_valid_on_date(fact, "k", "day", dim, "key", "s", "e", "fact", "olap", "valid").first().failed_rows == 1
