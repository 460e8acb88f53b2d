"""Stock valuation, running totals and sales spans against plain Python versions, on made-up rows."""

import collections
import datetime as dt
import random
from decimal import Decimal as D

from pyspark.sql import functions as F

from starmart.functions.ratios import rounded_quotient
from starmart.plans.analysis import customer_sales_last_90_days
from starmart.plans.estimates import customer_summaries, distinct_customers
from starmart.plans.valuation import fifo_valuation, matched_units


def test_units_leave_in_the_order_they_came(spark):
    rng = random.Random(2)
    rows = [(rng.choice([1, 1, 1, 2, 3, None]), i, rng.choice([None, *range(1, 30)]), D(rng.choice([-7, -2, -1, 0, 1, 3, 5, 1.5]))) for i in range(400)]
    rows += [(4, 900, 1, D(5)), (4, 901, 2, D(5)), (5, 902, 1, D(-3)), (6, 903, 1, None)]
    want = collections.Counter()
    for item in {r[0] for r in rows} - {None}:
        moves = sorted((r for r in rows if r[0] == item and r[3]), key=lambda r: (r[2] is None, r[2] or 0, r[1]))
        # Half units, one by one.
        into, out = ([r[1] for r in moves for _ in range(int(abs(r[3]) * 2)) if (r[3] > 0) == side] for side in (True, False))
        for n in range(max(len(into), len(out))):
            want[item, into[n] if n < len(into) else None, out[n] if n < len(out) else None] += 1
    got = matched_units(spark.createDataFrame(rows, "item long, id long, occurred int, quantity decimal(18,3)")).collect()
    assert {(r["item"], r.incoming_id, r.outgoing_id): r.quantity * 2 for r in got} == want and len(got) == len(want)


def test_units_cost_what_their_purchase_line_says(spark):
    movements = spark.createDataFrame(
        [(1, 9, 1, D(10), 70), (2, 9, 2, D(4), None), (3, 9, 3, D(-11), None), (4, 8, 1, D(2), 70)],
        "stock_item_transaction_id long, stock_item_id long, transaction_occurred_when int, quantity decimal(18,3), purchase_order_id long")
    lines = spark.createDataFrame([(1, 70, 9, D("1.00")), (2, 70, 9, D("4.25")), (3, 70, 8, D("1.00"))],
                                  "purchase_order_line_id long, purchase_order_id long, stock_item_id long, expected_unit_price_per_outer decimal(18,2)")
    items = spark.createDataFrame([(9, "12"), (8, "0")], "stock_item_id long, quantity_per_outer string")
    got = {tuple(r) for r in fifo_valuation(movements, lines, items).collect()}
    assert got == {(9, 1, 3, D(10), D("3.54")), (9, 2, 3, D(1), None), (9, 2, None, D(3), None), (8, 4, None, D(2), None)}


def test_quotients_round_half_away_from_zero(spark):
    rows = spark.createDataFrame([(D("0.01"), 2), (D("-0.01"), 2), (D("1.00"), 3), (D("1.00"), 0), (None, 3)], "a decimal(18,2), b int")
    got = [r[0] for r in rows.select(rounded_quotient(F.col("a"), F.col("b"))).collect()]
    assert got == [D("0.01"), D("-0.01"), D("0.33"), None, None]


def test_sales_spans_count_calendar_days(spark):
    day = lambda n: dt.date(2021, 1, 1) + dt.timedelta(n)
    dates = {1: day(0), 2: day(89), 3: day(90), 4: day(90), 5: day(179), 6: None, 7: day(400)}
    invoices = spark.createDataFrame([(i, 5, d) for i, d in dates.items()], "invoice_id long, customer_id long, invoice_date date")
    lines = [(i, i, D(10 ** i), D(0)) for i in range(1, 7)] + [(1, 1, D(10), D(0)), (20, 2, D(7), None)]
    lines = spark.createDataFrame(lines, "invoice_line_id long, invoice_id long, extended_price decimal(18,2), tax_amount decimal(18,2)")
    got = [tuple(r)[1:] for r in customer_sales_last_90_days(invoices, lines).orderBy("invoice_date").collect()]
    assert got == [(day(0), 1, 10, 0), (day(89), 2, 110, 0), (day(90), 3, 11100, 10), (day(179), 3, 111000, 110), (day(400), 1, 0, 0)]


def test_customer_summaries_merge_into_every_coarser_count(spark):
    rows = [(i % 700 + 1, i % 4, 20210100 + 100 * (i % 3) + 1, D(1)) for i in range(6000)] + [(-1, -1, -1, D(5))]
    sales = spark.createDataFrame(rows, "customer_key long, city_key long, invoice_date_key int, total_excluding_tax decimal(18,2)")
    # Keys 1 and 2 are versions of one customer.
    customers = spark.createDataFrame([(k, max(k, 2), "ab"[k % 2]) for k in range(1, 701)] + [(-1, None, "Unknown")],
                                      "customer_key long, customer_id long, customer_category_name string")
    cities = spark.createDataFrame([(0, "n"), (1, "n"), (2, "s"), (3, None)], "city_key long, sales_territory string")
    parts = [customer_summaries(part, customers, cities) for part in sales.randomSplit([1.0, 1.0], 3)]
    got = {tuple(r[:3]): (r.sales_excluding_tax, r.approx_customers) for r in distinct_customers(parts[0].unionByName(parts[1])).collect()}
    sets, sums = collections.defaultdict(set), collections.Counter()
    for key, city, date, net in rows:
        full = (f"2021-{date // 100 % 100:02}" if date > 0 else "Unknown", {0: "n", 1: "n", 2: "s"}.get(city, "Unknown"), "ab"[key % 2] if key > 0 else "Unknown")
        for mask in range(8):
            place = tuple(v if mask >> i & 1 else None for i, v in enumerate(full))
            sums[place] += net
            sets[place] |= {max(key, 2)} if key > 0 else set()
    assert got.keys() == sums.keys()
    assert all(total == sums[p] and abs(n - len(sets[p])) <= 0.05 * len(sets[p]) for p, (total, n) in got.items())
