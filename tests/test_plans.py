"""Shape of the physical plans: no Python in the hot path, no nested loops, no global single task."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from starmart.plans import dimensions as D
from starmart.plans import reports as R
from starmart.plans.mart import SalesMart
from starmart.plans.staging import clean_customers
from starmart.sources.sinks import materialize
from tests.plan_text import plan_text

PYTHON = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF")


def _single_partition_inputs(text: str) -> set[str]:
    """Columns fed into any exchange that gathers all rows into one partition."""
    cols: set[str] = set()
    blocks = text.split("\n\n")
    for block in blocks:
        if "Arguments: SinglePartition" in block:
            line = next(ln for ln in block.splitlines() if ln.startswith("Input ["))
            inner = line.split(": [", 1)[1].rstrip("]")
            cols |= {c.strip().split("#")[0] for c in inner.split(",")}
    return cols


def test_facts_have_no_python_nested_loops_or_single_partition(spark, small):
    m = SalesMart(spark, small, materialize=False)
    for df in (m.fact_order, m.fact_sale):
        text = plan_text(df)
        assert not any(p in text for p in PYTHON)
        assert "NestedLoop" not in text and "CartesianProduct" not in text
        assert _single_partition_inputs(text) <= {"_nr_range", "_nr_size"}


def test_reports_read_only_the_columns_they_use(spark, small):
    m = SalesMart(spark, small)
    text = plan_text(R.sales_by_territory(m.fact_sale, m.dim_city))
    assert "ReadSchema: struct<city_key:bigint,total_excluding_tax:decimal(18,2),profit:decimal(18,2)>" in text
    assert not any(p in text for p in PYTHON)


def test_cleaning_filters_reach_the_scan(spark, small):
    orders = spark.read.parquet(f"{small}/sales_orders.parquet").where("customer_id = 1")
    assert "PushedFilters: [IsNotNull(customer_id), EqualTo(customer_id,1)]" in plan_text(orders)


def test_customer_extracts_are_shuffled_once_for_copies_and_history(spark, small):
    customers = clean_customers(spark.read.parquet(f"{small}/customers.parquet"))
    numbered = customers.withColumn("n", F.row_number().over(Window.partitionBy("customer_id").orderBy("extract_no")))
    assert plan_text(numbered).count(") Exchange\nInput") == 1


def test_a_merge_computes_its_extract_once(spark, small):
    def staged(extract_no):
        return D.stage_customers(*(spark.read.parquet(f"{small}/{t}.parquet") for t in (
            "customers", "code_lists", "people", "cities", "state_provinces")), extract_no)

    first = materialize(D.dim_customer_initial(staged(1), "r1", None))
    merged = D.apply_customer_snapshot(first, staged(2), dt.date(2020, 1, 1), "r2", None)
    assert "people.parquet" not in plan_text(merged)
