"""Both facts over a few made-up rows, with results worked out by hand."""
import datetime as dt
import re
from decimal import Decimal as D

import pytest

from starmart.plans import facts as X
from tests.plan_text import plan_text


@pytest.fixture(scope="module")
def star(spark):
    def table(rows, schema):
        return spark.createDataFrame(rows, "value string").selectExpr(f"inline(array(from_csv(value, '{schema}')))")

    return {
        # The customer moves to another city on 1 July.
        "dim_customer": table([("7,1,1900-01-01,2020-06-30,50",), ("7,2,2020-07-01,9999-12-31,51",)],
                              "customer_id long, customer_key long, effective_start_date date, effective_end_date date, "
                              "delivery_city_id long"),
        "dim_city": table([("50,5",), ("51,6",)], "city_id long, city_key long"),
        "dim_stock_item": table([("9,3",)], "stock_item_id long, stock_item_key long"),
        "dim_employee": table([("4,8",)], "person_id long, employee_key long"),
        "sales_orders": table([("1,7,4,,,2020-06-30,2020-07-02,",), ("2,7,99,4,1,2020-07-01,2020-07-03,2020-07-02T08:00:00",)],
                              "order_id long, customer_id long, salesperson_person_id long, picked_by_person_id long, "
                              "backorder_order_id long, order_date date, expected_delivery_date date, "
                              "picking_completed_when timestamp"),
        "invoices": table([("31,7,8,1,4,2020-07-03,2020-07-05T10:00:00",), ("32,7,7,1,4,2020-07-06,",)],
                          "invoice_id long, customer_id long, bill_to_customer_id long, order_id long, "
                          "salesperson_person_id long, invoice_date date, confirmed_delivery_time timestamp"),
        "order_lines": table([("11,1,9,10,2.50,15,7",), ("12,2,9,3,1.99,7.5,",), ("13,3,8,1,1.00,0,1",)],
                             "order_line_id long, order_id long, stock_item_id long, quantity int, "
                             "unit_price decimal(18,2), tax_rate decimal(18,3), picked_quantity int"),
        "invoice_lines": table([("21,31,9,4,2.50,15,1.50,3.00,11.50",), ("22,32,9,3,2.50,15,1.13,2.00,8.63",)],
                               "invoice_line_id long, invoice_id long, stock_item_id long, quantity int, "
                               "unit_price decimal(18,2), tax_rate decimal(18,3), tax_amount decimal(18,2), "
                               "line_profit decimal(18,2), extended_price decimal(18,2)"),
    }


def test_order_lines_take_the_version_of_their_day_and_all_their_invoices(star):
    got = X.fact_order(**star).orderBy("order_line_id").collect()
    assert [tuple(r) for r in got] == [
        (11, 1, None, 1, 5, 3, 8, -1, 20200630, 20200702, -1, 20200703, 10, 7, 3, True, 7, D("2.50"), D("15.000"),
         D("25.00"), D("3.75"), D("28.75"), D("7.50"), 3),
        (12, 2, 1, 2, 6, 3, -1, 8, 20200701, 20200703, 20200702, -1, 3, None, 0, False, 0, D("1.99"), D("7.500"),
         D("5.97"), D("0.45"), D("6.42"), D("0.00"), None),
        (13, 3, None, -1, -1, -1, -1, -1, -1, -1, -1, -1, 1, 1, 0, False, 0, D("1.00"), D("0.000"),
         D("1.00"), D("0.00"), D("1.00"), D("0.00"), None)]


def test_invoice_lines_take_the_version_of_the_invoice_date(star):
    got = X.fact_sale(**{k: v for k, v in star.items() if k != "order_lines"}).where("invoice_line_id = 21").first()
    assert got.asDict() | dict(customer_key=2, bill_to_customer_key=-1, city_key=6, stock_item_key=3, salesperson_key=8,
                               invoice_date_key=20200703, delivery_date_key=20200705, total_excluding_tax=D("10.00"),
                               total_including_tax=D("11.50"), profit=D("3.00"), days_order_to_invoice=3,
                               days_invoice_to_delivery=2) == got.asDict()


def test_lines_are_shuffled_for_their_header_product_and_invoices_only(spark, star):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        orders = plan_text(X.fact_order(**star))
        sales = plan_text(X.fact_sale(**{k: v for k, v in star.items() if k != "order_lines"}))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert len(re.findall(r"Exchange\nInput \[\d+\]: \[[^]]*\border_line_id#", orders)) == 2
    assert len(re.findall(r"Exchange\nInput \[\d+\]: \[[^]]*\binvoice_line_id#", sales)) == 2


def test_only_invoices_that_another_customer_pays_are_looked_up_again(spark, star):
    plan = plan_text(X.fact_sale(**{k: v for k, v in star.items() if k != "order_lines"}))
    assert re.search(r"Condition : .*NOT coalesce\(\(bill_to_customer_id#\d+L = customer_id#\d+L\), false\)", plan)
    payers = {r.invoice_id: (r.customer_key, r.bill_to_customer_key)
              for r in X.fact_sale(**{k: v for k, v in star.items() if k != "order_lines"}).collect()}
    assert payers == {31: (2, -1), 32: (2, 2)}
