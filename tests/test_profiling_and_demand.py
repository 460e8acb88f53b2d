"""Column profiles and demand forecasts on rows made up for the tests."""

import datetime as dt

import pytest

from starmart.plans.demand import forecast, weekly_demand
from starmart.plans.profiling import column_profiles


def test_profile_counts_missing_different_and_readable_values(spark):
    texts = [" 1 ", "1", "12.000", "12.5", "NULL", " ", None, "null", "7/3/2020", "2020-03-07", "31/02/2021", "t", "FALSE",
             "2020-03-07 10:11:12.1234567", "99999999999999999999", "12,50", "É", "é"]
    tables = {"a": spark.createDataFrame([(i % 3 or None, t) for i, t in enumerate(texts)], "n long, t string"),
              "b": spark.createDataFrame([], "t string")}
    got = {(r.table_name, r.column_name): tuple(r)[2:] for r in column_profiles(tables).collect()}
    assert got == {
        ("a", "n"): (18, 6, 2, None, None, None, None, None),
        # Whole: 1, 1, 12.000.  Money: those and 12.5.  Booleans: 1, 1, t and FALSE.
        ("a", "t"): (18, 3, 14, 3, 4, 2, 1, 4),
        ("b", "t"): (0, 0, 0, 0, 0, 0, 0, 0),
    }


MONDAY = dt.date(2021, 1, 4)


def demand(spark, rows):
    """``rows``: item, days after the first Monday, quantity."""
    lines = [(i, i, item, q, dt.datetime(2021, 1, 1)) for i, (item, _, q) in enumerate(rows)]
    orders = [(i, None if day is None else MONDAY + dt.timedelta(days=day)) for i, (_, day, _) in enumerate(rows)]
    lines += lines[:1] + [(*lines[0][:3], 1000, dt.datetime(2020, 1, 1))]  # a copy and an outdated version
    return weekly_demand(
        spark.createDataFrame(lines, "order_line_id long, order_id long, stock_item_id long, quantity int, last_edited_when timestamp_ntz"),
        spark.createDataFrame(orders, "order_id long, order_date date"))


def test_steady_demand_goes_on_and_an_open_week_does_not_count(spark):
    rows = [(1, 7 * week + day, 2) for week in range(40) for day in (0, 6)] + [(1, 280, 500), (2, 7 * 35, 3), (3, None, 1), (3, 5, None), (4, 281, 1)]
    got = {(r.stock_item_id, (r.week_start - MONDAY).days // 7): (r.actual_quantity, r.forecast_quantity)
           for r in forecast(demand(spark, rows)).collect()}
    assert set(got) == {(item, week) for item in (1, 2) for week in range(28, 52)}
    for week in range(28, 52):
        assert got[1, week][0] == (4 if week < 40 else None) and abs(got[1, week][1] - 4) < 1e-9
        assert got[2, week][0] == ((3 if week == 35 else 0) if week < 40 else None)
        # Nothing was known of the second item before the weeks that test the forecast.
        assert (got[2, week][1] == 0) == (week < 40)


def test_tested_forecasts_know_nothing_of_their_weeks(spark):
    rows = [(item, 7 * week, (week * item) % 7) for item in (1, 2) for week in range(41)]
    changed = [(item, day, q + 50 if day >= 7 * 29 else q) for item, day, q in rows]
    a, b = ({(r.stock_item_id, r.week_start): r.forecast_quantity for r in forecast(demand(spark, x)).where("actual_quantity is not null").collect()}
            for x in (rows, changed))
    assert len(a) == 24 and a == pytest.approx(b)


def test_forecasts_beat_repeating_the_demand_of_12_weeks_before(spark, small):
    from starmart.plans import staging as S
    read = lambda t: spark.read.parquet(f"{small}/{t}.parquet")
    weekly = weekly_demand(S.clean_order_lines(read("order_lines")), S.clean_sales_orders(read("sales_orders")))
    past = {(r.stock_item_id, r.week_start): r.quantity for r in weekly.collect()}
    known = forecast(weekly).where("actual_quantity is not null").collect()
    ours = sum((r.actual_quantity - r.forecast_quantity) ** 2 for r in known)
    plain = sum((r.actual_quantity - past.get((r.stock_item_id, r.week_start - dt.timedelta(weeks=12)), 0)) ** 2 for r in known)
    assert ours < plain


def test_no_demand_gives_no_forecast(spark):
    assert forecast(demand(spark, [(1, None, 1)])).count() == 0
