"""Reports over a few made-up fact rows, with results worked out by hand."""

import datetime as dt
from decimal import Decimal as D

import pytest

from starmart.plans import reports as R


@pytest.fixture(scope="module")
def star(spark):
    def table(rows, schema):
        return spark.createDataFrame(rows, "value string").selectExpr(f"inline(array(from_csv(value, '{schema}')))")

    money = lambda *names: ", ".join(f"{n} decimal(18,2)" for n in names)
    return {
        # Two lines of order 1, a backordered line without a salesperson, and an order without a date or customer.
        "orders": table([("1,7,1,1,20201031,5,0,false,5,0,10,12",), ("1,7,1,1,20201031,5,2,true,3,4,10,12",),
                         ("2,,-1,2,20201101,8,8,true,0,20,20,24",), ("3,,2,-1,-1,1,0,false,0,0,5,6",)],
                        "order_id long, backorder_order_id long, salesperson_key long, customer_key long, order_date_key int, ordered_quantity int, "
                        "backordered_quantity int, is_backordered boolean, invoiced_quantity long, "
                        + money("backordered_amount_excluding_tax", "total_excluding_tax", "total_including_tax")),
        # Salespeople 2 and 3 sell equally much; 3 has no orders.
        "sales": table([("11,1,1,1,5,20201030,1,2,3,30,33,4",), ("11,1,1,2,5,20201030,3,,1,10,11,1",), ("12,3,2,3,6,20201102,2,,2,20,22,2",),
                        ("13,2,2,1,7,20201102,5,1,2,20,22,9",), ("14,-1,-1,-1,-1,-1,,,1,,,",)],
                       "invoice_id long, salesperson_key long, customer_key long, stock_item_key long, city_key long, invoice_date_key int, "
                       "days_order_to_invoice int, days_invoice_to_delivery int, quantity int, "
                       + money("total_excluding_tax", "total_including_tax", "profit")),
        "people": table([("1,Ann",), ("2,Bo",), ("3,Cy",), ("4,Idle",), ("-1,Unknown",)], "employee_key long, full_name string"),
        # Keys 1 and 2 are versions of one customer.
        "customers": table([("1,9,Nook,a,N/A,x,1900-01-01,2020-10-31,false",), ("2,9,Nook,b,N/A,x,2020-11-01,9999-12-31,true",),
                            ("-1,,Unknown,Unknown,N/A,,1900-01-01,9999-12-31,true",)],
                           "customer_key long, customer_id long, customer_name string, customer_category_name string, buying_group_name string, "
                           "delivery_city_name string, effective_start_date date, effective_end_date date, is_current boolean"),
        # Two keys of one product name.
        "items": table([("1,Mug,b,red",), ("2,Mug,b,red",), ("3,Cup,b,",), ("-1,Unknown,N/A,N/A",)],
                       "stock_item_key long, stock_item_name string, brand string, color_name string"),
        "cities": table([("5,Elm,NY,East",), ("6,Elm,NY,East",), ("7,Oak,NY,East",), ("-1,Unknown,Unknown,Unknown",)],
                        "city_key long, city_name string, state_province_name string, sales_territory string"),
    }


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_salespeople_are_ranked_over_both_facts(star):
    assert rows(R.salespeople_ranking(star["sales"], star["orders"], star["people"])) == [
        ("Ann", 1, D(24), 1, D(44), D(5), 1), ("Bo", 1, D(6), 1, D(22), D(9), 2), ("Cy", None, None, 1, D(22), D(2), 2),
        ("Unknown", 1, D(24), 1, None, None, 4)]


def test_backorders_by_fiscal_year(star):
    assert rows(R.backorder_impact_by_year(star["orders"])) == [
        ("FY2020", 1, 1, 1, 2, D(4), 20.0), ("FY2021", 1, 1, 1, 8, D(20), 100.0), ("Unknown", 1, 0, 0, 0, D(0), 0.0),
        ("All years", 3, 2, 2, 10, D(24), 53.33)]


def test_largest_orders(star):
    day = dt.date(2020, 10, 31)
    assert rows(R.top_orders(star["orders"], star["people"], star["customers"], n=2)) == [
        (1, day, "Ann", "Nook", 10, D(24)), (2, dt.date(2020, 11, 1), "Unknown", "Nook", 8, D(24))]


def test_orders_with_the_largest_backorders(star):
    assert rows(R.backordered_orders(star["orders"], star["customers"])) == [
        (2, dt.date(2020, 11, 1), "Nook", None, 1, 8, D(20), D(20), 100.0), (1, dt.date(2020, 10, 31), "Nook", 7, 1, 2, D(4), D(20), 20.0)]


def test_ordered_against_invoiced(star):
    assert rows(R.ordered_vs_invoiced(star["orders"])) == [("FY2020", 10, 8, 80.0), ("FY2021", 8, 0, 0.0), ("Unknown", 1, 0, 0.0), ("All years", 19, 8, 42.11)]


def test_days_are_averaged_per_invoice(star):
    assert rows(R.days_to_invoice(star["sales"])) == [
        ("FY2020", 1, 1.0, 1, 1, 2.0), ("FY2021", 2, 3.5, 2, 5, 1.0), ("Unknown", 1, None, None, None, None), ("All years", 4, 2.67, 1, 5, 1.5)]


def test_products_are_grouped_by_name_and_share_ranks(star):
    assert rows(R.top_products(star["sales"], star["items"], n=3)) == [
        ("Mug", "b", "red", 6, D(60), D(14), 1, 1), ("Cup", "b", None, 2, D(20), D(2), 2, 2), ("Unknown", "N/A", "N/A", 1, None, None, 3, 3)]


def test_cities_of_one_name_and_state_are_one(star):
    assert rows(R.top_cities(star["sales"], star["cities"], n=2)) == [("Elm", "NY", "East", D(60), D(7)), ("Oak", "NY", "East", D(20), D(9))]


def test_sales_of_customer_versions(star):
    first, change = dt.date(1900, 1, 1), dt.date(2020, 11, 1)
    low, high = dt.date(2020, 10, 30), dt.date(2020, 11, 2)
    assert rows(R.sales_by_customer_version(star["sales"], star["customers"])) == [
        (9, "Nook", "a", "N/A", "x", first, dt.date(2020, 10, 31), 1, low, low, D(44), True),
        (9, "Nook", "b", "N/A", "x", change, dt.date(9999, 12, 31), 2, high, high, D(44), True)]


def test_invoices_are_counted_from_their_totals_as_from_their_lines(star):
    # Made up: invoice 12 has a second line for another customer, salesperson and month.
    sales = star["sales"].unionByName(star["sales"].where("invoice_id = 13").selectExpr(
        "* except (invoice_id, salesperson_key, customer_key, invoice_date_key)", "12L invoice_id", "3L salesperson_key",
        "1L customer_key", "20201030 invoice_date_key"))
    totals = R.invoice_totals(sales)
    assert sorted(r.invoice_id for r in totals.where("is_whole").collect()) == [11, 13, 14]
    for report, others in ((R.sales_by_fiscal_month, ()), (R.top_customers, ("customers",)), (R.sales_by_customer_category, ("customers",)),
                           (R.salespeople_ranking, ("orders", "people")), (R.sales_by_customer_version, ("customers",))):
        others = [star[t] for t in others]
        assert rows(report(totals, *others)) == rows(report(sales, *others))
