import random

from pyspark.sql import functions as F

from starmart.operators.keys import add_unknown_member, assign_keys, lookup_as_of, lookup_key
from starmart.operators.ranking import competition_rank
from tests.plan_text import plan_text


def test_keys_are_dense_and_repeatable_under_any_partitioning(spark):
    ids = random.Random(7).sample(range(1, 10_000), 500)
    df = spark.createDataFrame([(i,) for i in ids], "id bigint")
    a = {r["id"]: r["k"] for r in assign_keys(df.repartition(7), ["id"], "k").collect()}
    b = {r["id"]: r["k"] for r in assign_keys(df.repartition(3, "id"), ["id"], "k", partitions=5).collect()}
    expected = {i: n + 1 for n, i in enumerate(sorted(ids))}
    assert a == expected and b == expected


def test_keys_with_offset(spark):
    df = spark.createDataFrame([(30,), (10,), (20,)], "id bigint")
    got = sorted((r["id"], r["k"]) for r in assign_keys(df, ["id"], "k", offset=100).collect())
    assert got == [(10, 101), (20, 102), (30, 103)]


def test_competition_rank_matches_brute_force(spark):
    rnd = random.Random(3)
    values = [rnd.choice([None, 1, 2, 2, 3, 5, 5, 5, 8]) for _ in range(300)]
    df = spark.createDataFrame(list(enumerate(values)), "id int, v int")
    got = {r["id"]: r["rk"] for r in competition_rank(df, "v", "rk").collect()}
    non_null = [v for v in values if v is not None]
    for i, v in enumerate(values):
        want = 1 + (sum(1 for x in non_null if x > v) if v is not None else len(non_null))
        assert got[i] == want


def test_unknown_member_and_lookups(spark):
    dim = spark.createDataFrame([(1, 10, "a"), (2, 20, "b")], "k bigint, id bigint, name string")
    dim = add_unknown_member(dim, "k", {"name": "Unknown"})
    assert dim.where("k = -1").first()["name"] == "Unknown"
    fact = spark.createDataFrame([(10,), (30,), (None,)], "id bigint")
    got = sorted(r["key"] for r in lookup_key(fact, dim, "id", "id", "k", "key").collect())
    assert got == [-1, -1, 1]


def test_as_of_lookup_picks_the_valid_version(spark):
    import datetime as dt
    versions = spark.createDataFrame([
        (10, 1, dt.date(1900, 1, 1), dt.date(2015, 12, 31)), (10, 5, dt.date(2016, 1, 1), dt.date(9999, 12, 31)),
        (5, 4, dt.date(2016, 1, 1), dt.date(9999, 12, 31))], "id bigint, k bigint, s date, e date")
    fact = spark.createDataFrame([(10, dt.date(2015, 12, 31)), (10, dt.date(2016, 1, 1)), (5, dt.date(2015, 12, 31)),
                                  (7, dt.date(2016, 1, 1))], "id bigint, d date")
    out = lookup_as_of(fact, versions, "id", "d", "id", "k", "s", "e", "key")
    got = sorted((r["id"], str(r["d"]), r["key"]) for r in out.collect())
    assert got == [(5, "2015-12-31", -1), (7, "2016-01-01", -1), (10, "2015-12-31", 1), (10, "2016-01-01", 5)]
    assert "NestedLoop" not in plan_text(out)
