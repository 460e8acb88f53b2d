import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from starmart.plans import estimates as E
from starmart.plans.mart import SalesMart
from tests.plan_text import plan_text


def test_distinct_estimate_within_five_percent(spark):
    rows = [(i % 5000, dt.date(2020, 1 + i % 3, 1)) for i in range(40_000)]
    inv = spark.createDataFrame(rows, "customer_id bigint, invoice_date date")
    for r in E.approx_distinct_customers_by_month(inv.repartition(7)).collect():
        exact = len({c for c, d in rows if d.strftime("%Y-%m") == r["year_month"]})
        assert abs(r["approx_customers"] - exact) <= 0.05 * exact


def test_quantiles_are_actual_values_within_one_percent_rank(spark):
    values = [float(v) for v in range(1, 2001)]
    fact = spark.createDataFrame([(i, i, 1, v) for i, v in enumerate(values)],
                                 "invoice_id bigint, invoice_line_id bigint, city_key bigint, total_including_tax double")
    city = spark.createDataFrame([(1, "North")], "city_key bigint, sales_territory string")
    row = E.approx_invoice_value_quantiles(fact, city).first()
    for q, got in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
        assert got in values
        assert abs(sorted(values).index(got) + 1 - q * len(values)) <= 0.01 * len(values)


def test_heavy_hitters_bounds(spark, small):
    lines = SalesMart(spark, small, materialize=False).order_lines
    exact = lines.where("quantity is not null and stock_item_id is not null").groupBy("stock_item_id") \
                 .agg(F.sum("quantity").alias("q")).toPandas()
    total = exact["q"].sum()
    got = {r["stock_item_id"]: r for r in E.approx_top_items_by_quantity(lines).collect()}
    for _, r in exact.iterrows():
        if r["q"] >= 0.01 * total:
            assert r["stock_item_id"] in got
        if r["q"] < 0.005 * total:
            assert r["stock_item_id"] not in got
    for k, r in got.items():
        assert abs(r["est_quantity"] - float(exact[exact.stock_item_id == k]["q"].iloc[0])) <= 0.001 * total


def test_stratified_sample_sizes_and_repeatability(spark, small):
    orders = SalesMart(spark, small, materialize=False).sales_orders
    a = E.stratified_order_sample(orders, n=20, seed=1)
    b = E.stratified_order_sample(orders.repartition(5), n=20, seed=1)
    sizes = orders.groupBy(F.coalesce(F.concat(F.lit("FY"), (F.year("order_date") + F.when(
        F.month("order_date") >= 11, 1).otherwise(0)).cast("string")), F.lit("Unknown")).alias("s")).count()
    want = {r["s"]: min(20, r["count"]) for r in sizes.collect()}
    got = {r["fiscal_year_label"]: r["count"] for r in a.groupBy("fiscal_year_label").count().collect()}
    assert got == want
    assert sorted(r[0] for r in a.collect()) == sorted(r[0] for r in b.collect())
    assert a.select("order_id").distinct().count() == a.count()


def test_risk_model_is_calibrated_on_held_out_lines(spark, data_dir):
    from pyspark.ml.functions import vector_to_array

    from starmart.plans.models import backorder_risk_model
    mart = SalesMart(spark, f"{data_dir}/sf0.01", materialize=False)
    model, _, held_out = backorder_risk_model(mart.order_lines, mart.sales_orders)
    scored = model.transform(held_out).select("label", vector_to_array("probability")[1].alias("p"))
    row = scored.agg(F.avg("label").alias("rate"), F.avg("p").alias("mean_p")).first()
    assert abs(row["rate"] - row["mean_p"]) < 0.03


def test_risk_model_finds_an_item_signal(spark):
    import random

    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    from starmart.plans.models import backorder_risk_model
    rnd = random.Random(9)
    # Made-up history: items 1-5 are short-picked half the time, items 6-40 rarely.
    lines, orders = [], []
    for i in range(6000):
        item = rnd.randint(1, 40)
        short = rnd.random() < (0.5 if item <= 5 else 0.03)
        lines.append((i, i, item, 10, 7 if short else 10))
        orders.append((i, rnd.randint(1, 50), dt.date(2020, 1, 1) + dt.timedelta(days=i // 20)))
    ol = spark.createDataFrame(lines, "order_line_id bigint, order_id bigint, stock_item_id bigint, quantity int, "
                                      "picked_quantity int")
    so = spark.createDataFrame(orders, "order_id bigint, customer_id bigint, order_date date")
    model, history, held_out = backorder_risk_model(ol, so)
    assert "Join" not in plan_text(history)  # read from storage, not joined again for every rate
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(held_out))
    assert auc > 0.75


def test_lines_stay_out_of_their_own_rates(spark):
    from starmart.plans.models import backorder_features
    history = spark.createDataFrame([(1, 1, 5, 1.0), (1, 2, 5, 0.0), (2, 3, 5, 1.0)], "stock_item_id long, customer_id long, quantity int, label double")
    got = {r.customer_id: (r.item_rate, r.customer_rate) for r in backorder_features(history, history, weight=1.0, leave_out=True).collect()}
    base = 2 / 3
    assert got == {1: pytest.approx((base / 2, base)), 2: pytest.approx(((1 + base) / 2, base)), 3: pytest.approx((base, base))}


def test_lines_sent_again_add_no_value_to_a_customer(spark):
    from starmart.plans.models import customer_rfm_segments
    day = dt.date(2021, 1, 1)
    lines = spark.createDataFrame([(1, 1, D("5.00")), (1, 1, D("5.00")), (2, 1, D("5.00"))], "invoice_line_id long, invoice_id long, extended_price decimal(18,2)")
    (row,) = customer_rfm_segments(spark.createDataFrame([(1, 7, day)], "invoice_id long, customer_id long, invoice_date date"), lines,
                                   spark.createDataFrame([(7, 1)], "customer_id long, extract_no int")).collect()
    assert (row.monetary, row.frequency, row.recency_days) == (D("10.00"), 1, 1)
