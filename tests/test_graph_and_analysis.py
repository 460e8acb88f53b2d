import datetime as dt
import random

from starmart.operators.graph import resolve_chains
from starmart.plans import analysis as A
from starmart.plans.mart import SalesMart


def _walk_backorders(links, root):
    seen, cur, steps = {root}, root, 0
    while True:
        if cur not in links:
            return steps, cur
        nxt = links[cur]
        if nxt is None or nxt in seen:
            return steps, cur
        seen.add(nxt)
        cur, steps = nxt, steps + 1


def test_backorder_chains_match_a_direct_walk(spark):
    # A made-up order graph with chains, merges, a self loop, a loop behind a tail and a missing target.
    links = {1: 2, 2: 3, 3: None, 4: 3, 5: 6, 6: 7, 7: 5, 8: 5, 9: 9, 10: 11, 11: 99, 12: None, 13: 9}
    orders = spark.createDataFrame([(k, v) for k, v in links.items()], "order_id bigint, backorder_order_id bigint")
    got = {r["root_order_id"]: (r["chain_length"], r["final_order_id"]) for r in A.backorder_chains(orders).collect()}
    targets = {v for v in links.values() if v is not None}
    roots = [k for k, v in links.items() if v is not None and k not in targets]
    assert got == {r: _walk_backorders(links, r) for r in roots}


def test_random_chains_match_a_direct_walk(spark):
    rnd = random.Random(5)
    n = 300
    links = {i: (rnd.choice([None, None, rnd.randint(1, n + 20)])) for i in range(1, n + 1)}
    orders = spark.createDataFrame([(k, v) for k, v in links.items()], "order_id bigint, backorder_order_id bigint")
    got = {r["root_order_id"]: (r["chain_length"], r["final_order_id"]) for r in A.backorder_chains(orders).collect()}
    targets = {v for v in links.values() if v is not None}
    roots = [k for k, v in links.items() if v is not None and k not in targets]
    assert got == {r: _walk_backorders(links, r) for r in roots}


def test_bill_to_rollup_nulls_loops_and_unknown_payers(spark):
    # Made-up billing links: self payer, a two-level chain, a loop, and an unknown head office.
    rows = [(1, 1), (2, 1), (3, 2), (4, 5), (5, 4), (6, 77), (7, None)]
    df = spark.createDataFrame(rows, "customer_id bigint, bill_to_customer_id bigint")
    got = {r["customer_id"]: (r["ultimate_payer_id"], r["levels"]) for r in A.bill_to_account_rollup(df).collect()}
    assert got == {1: (1, 0), 2: (1, 1), 3: (1, 2), 4: (None, None), 5: (None, None), 6: (None, None), 7: (7, 0)}


def test_resolve_chains_outcomes(spark):
    df = spark.createDataFrame([(1, 2), (2, None), (3, 4), (4, 3), (5, 9)], "n bigint, t bigint")
    got = {r["n"]: (r["end_node"], r["steps"], r["outcome"]) for r in resolve_chains(df, "n", "t").collect()}
    assert got == {1: (2, 1, "end"), 2: (2, 0, "end"), 3: (None, None, "loop"), 4: (None, None, "loop"),
                   5: (9, 1, "absent")}


def test_cohorts_and_cutoff_match_pandas(spark, small):
    orders = SalesMart(spark, small, materialize=False).sales_orders
    pdf = orders.select("customer_id", "order_date").toPandas().dropna()
    pdf["m"] = pdf["order_date"].map(lambda d: (d.year, d.month))
    first = pdf.groupby("customer_id")["m"].min()
    pdf["since"] = [(m[0] - first[c][0]) * 12 + m[1] - first[c][1] for c, m in zip(pdf["customer_id"], pdf["m"])]
    want = pdf.groupby([pdf["customer_id"].map(first), "since"])["customer_id"].nunique()
    got = {(tuple(map(int, r["cohort_month"].split("-"))), r["months_since"]): r["active_customers"]
           for r in A.customer_cohort_retention(orders).collect()}
    assert got == {(k[0], k[1]): v for k, v in want.items()}
    cut = dt.date(2020, 7, 1)
    per = pdf.groupby("customer_id")["order_date"].agg(["min", "max"])
    expected = sorted(int(c) for c, r in per.iterrows() if r["min"] < cut <= r["max"])
    assert [r[0] for r in A.customers_active_across_cutoff(orders, cut).collect()] == expected
    assert [r[0] for r in A.customers_active_across_cutoff(orders, cut, 3).collect()] == expected[:3]


def test_duplicate_keys_tell_copies_from_conflicts(spark):
    # Made-up rows: an exact re-send (key 1) and a conflicting correction (key 2).
    lines = spark.createDataFrame([(1, "a"), (1, "a"), (2, "a"), (2, "b"), (3, "c"), (None, "x"), (None, "x")],
                                  "order_line_id bigint, quantity string")
    empty = {t: spark.createDataFrame([], f"{k} bigint") for t, k in [
        ("sales_orders", "order_id"), ("invoices", "invoice_id"), ("invoice_lines", "invoice_line_id"),
        ("stock_items", "stock_item_id"), ("people", "person_id"), ("cities", "city_id"),
        ("state_provinces", "state_province_id"), ("countries", "country_id"),
        ("stock_item_groups", "stock_item_stock_group_id")]}
    empty["customers"] = spark.createDataFrame([], "customer_id bigint, extract_no int")
    empty["code_lists"] = spark.createDataFrame([], "list_name string, code_id bigint")
    got = {(r["table_name"], r["key_value"]): (r["rows"], r["distinct_rows"])
           for r in A.duplicate_key_report({**empty, "order_lines": lines}).collect()}
    assert got == {("order_lines", 1): (2, 1), ("order_lines", 2): (2, 2)}


def test_rows_that_differ_by_a_microsecond_are_distinct(spark):
    from starmart.plans.analysis import _duplicates

    rows = spark.sql("SELECT 1L AS id, TIMESTAMP_NTZ '2020-01-01 00:00:00.000001' AS at UNION ALL "
                     "SELECT 1L, TIMESTAMP_NTZ '2020-01-01 00:00:00.000002'")
    from pyspark.sql import functions as F
    assert _duplicates(rows, F.lit("t"), "id").first().distinct_rows == 2


def test_invoice_naming_a_customer_twice_counts_once(spark):
    from starmart.plans.analysis import inferred_customer_members

    orders = spark.createDataFrame([], "customer_id long, order_date date")
    invoices = spark.sql("SELECT 9L AS customer_id, 9L AS bill_to_customer_id, DATE '2020-01-01' AS invoice_date")
    (row,) = inferred_customer_members(orders, invoices, spark.sql("SELECT 1L AS customer_id")).collect()
    assert (row.customer_id, row.invoice_rows) == (9, 1)
