"""Runnable jobs: each takes a Spark session and a source folder and returns a DataFrame.

A source folder holds the raw extracts as ``<table>.parquet``.  Jobs that build a
warehouse table write it under a fresh folder of the shared working root and return
the written table.  Report jobs use the mart of the folder, built once per session
(:meth:`SalesMart.shared`), and return the report.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import quality as Q
from starmart.operators import scd as SCD
from starmart.operators.neighbours import nearest_vectors as most_similar
from starmart.plans import analysis as A
from starmart.plans import checks as C
from starmart.plans import dimensions as D
from starmart.plans import estimates as EST
from starmart.plans import facts as X
from starmart.plans import history as H
from starmart.plans import ledgers as LG
from starmart.plans import load as L
from starmart.plans import models as MOD
from starmart.plans import partitioned as PART
from starmart.plans import reports as R
from starmart.plans import staging as S
from starmart.plans.demand import forecast, weekly_demand
from starmart.plans.hourly import HourlyWarehouse, arrivals
from starmart.plans.mart import SalesMart
from starmart.plans.profiling import column_profiles
from starmart.plans.valuation import fifo_valuation
from starmart.sources import delimited as DL
from starmart.sources import extracts as EX
from starmart.sources import tables as TB
from starmart.sources.sinks import materialize, new_run_folder, work_root, write_table
from starmart.sources.tables import read_source
from starmart.streaming import matching as MT
from starmart.streaming import merges as MG
from starmart.streaming import sales as ST
from starmart.streaming import sessions as SES
from starmart.streaming.upsert import latest_per_key


def _write(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    return write_table(df, f"{new_run_folder(spark, name)}/{name}")


def _audit(spark: SparkSession) -> L.Warehouse:
    """The audit tables of jobs that run outside a load."""
    return L.Warehouse(spark, f"{work_root(spark)}/starmart/jobs")


def _last_extract(spark: SparkSession, folder: str) -> int:
    return int(read_source(spark, folder, "customers").agg(F.max("extract_no")).first()[0])


# Staging.
def clean_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed order lines, written as a table."""
    return _write(spark, "order_lines", S.clean_order_lines(read_source(spark, folder, "order_lines")))


def clean_sales_orders(spark: SparkSession, folder: str) -> DataFrame:
    return S.clean_sales_orders(read_source(spark, folder, "sales_orders"))


def clean_invoices(spark: SparkSession, folder: str) -> DataFrame:
    return S.clean_invoices(read_source(spark, folder, "invoices"))


def clean_invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    return S.clean_invoice_lines(read_source(spark, folder, "invoice_lines"))


def clean_customer_extract(spark: SparkSession, folder: str, extract_no: int = 1) -> DataFrame:
    """One typed customer extract (the first by default), one row per customer."""
    return S.clean_customers(read_source(spark, folder, "customers"), extract_no)


# Dimensions.
def build_dim_city(spark: SparkSession, folder: str) -> DataFrame:
    return _write(spark, "dim_city", SalesMart.shared(spark, folder).dim_city)


def build_dim_employee(spark: SparkSession, folder: str) -> DataFrame:
    return _write(spark, "dim_employee", SalesMart.shared(spark, folder).dim_employee)


def build_dim_stock_item(spark: SparkSession, folder: str) -> DataFrame:
    return _write(spark, "dim_stock_item", SalesMart.shared(spark, folder).dim_stock_item)


def build_bridge_stock_item_group(spark: SparkSession, folder: str) -> DataFrame:
    return _write(spark, "bridge_stock_item_group", SalesMart.shared(spark, folder).bridge_stock_item_group)


def build_dim_customer_initial(spark: SparkSession, folder: str, run_id: str = "extract-1",
                               loaded_at=None) -> DataFrame:
    """Initial customer dimension from extract 1; by default stamped like that extract."""
    mart = SalesMart.shared(spark, folder)
    if loaded_at is None:
        loaded_at = mart.raw("customers").where("extract_no = 1").agg(F.max("extracted_at")).first()[0]
    dim = D.dim_customer_initial(mart.staged_customers(1), run_id, loaded_at)
    return _write(spark, "dim_customer", dim)


def customer_history_all_extracts(spark: SparkSession, folder: str) -> DataFrame:
    return SalesMart.shared(spark, folder).dim_customer


def apply_customer_extract(spark: SparkSession, folder: str, extract_no: int | None = None) -> DataFrame:
    """Merges the last extract (or ``extract_no``) into the history of the extracts before it."""
    mart = SalesMart.shared(spark, folder)
    last = extract_no or _last_extract(spark, folder)
    customers = mart.raw("customers")
    earlier = customers.where(F.col("extract_no") < last)
    dim = D.customer_history(earlier, mart.raw("code_lists"), mart.raw("people"), mart.raw("cities"),
                             mart.raw("state_provinces"))
    dim = _write(spark, "dim_customer_before", dim)
    load = D.extract_loads(customers.where(F.col("extract_no") == last)).first()
    merged = D.apply_customer_snapshot(dim, mart.staged_customers(last), load["effective_date"], load["run_id"],
                                       load["loaded_at"])
    return _write(spark, "dim_customer", merged)


def customer_change_log(spark: SparkSession, folder: str, old_extract: int | None = None,
                        new_extract: int | None = None) -> DataFrame:
    """Column-level changes between two extracts (by default the last two)."""
    mart = SalesMart.shared(spark, folder)
    new_extract = new_extract or _last_extract(spark, folder)
    old_extract = old_extract or new_extract - 1
    types = {c: 2 for c in D.CUSTOMER_TYPE2} | {c: 1 for c in D.CUSTOMER_TYPE1}
    return SCD.snapshot_diff(mart.staged_customers(old_extract), mart.staged_customers(new_extract), "customer_id", types)


def cdc_customer_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Insert, update and delete rows between consecutive customer extracts."""
    mart = SalesMart.shared(spark, folder)
    return D.customer_changes(mart.staged_customers())


def customer_dimension_replay_history(spark: SparkSession, folder: str) -> DataFrame:
    """Loads every customer extract twice in a row and reports what each run changed."""
    mart = SalesMart.shared(spark, folder)
    return H.replay_history(mart.raw("customers"), mart.staged_customers(), new_run_folder(spark, "history"))


def load_inferred_customer_members(spark: SparkSession, folder: str) -> DataFrame:
    """Customer history in which every customer that a transaction names has a member, and both facts with it."""
    mart, run = SalesMart.shared(spark, folder), new_run_folder(spark, "inferred")
    dim = H.history_with_inferred_members(mart.raw("customers"), mart.staged_customers(), mart.sales_orders, mart.invoices, run)
    others = (dim, mart.dim_city, mart.dim_stock_item, mart.dim_employee)
    write_table(X.fact_order(mart.order_lines, mart.sales_orders, mart.invoice_lines, mart.invoices, *others), f"{run}/fact_order")
    write_table(X.fact_sale(mart.invoice_lines, mart.invoices, mart.sales_orders, *others), f"{run}/fact_sale")
    return dim.select("customer_key", "customer_id", "customer_name", "customer_category_name", "buying_group_name", "delivery_city_id",
                      "effective_start_date", "effective_end_date", "is_current", "is_inferred")


# Facts.
def build_fact_order(spark: SparkSession, folder: str) -> DataFrame:
    return _write(spark, "fact_order", SalesMart.shared(spark, folder).fact_order)


def build_fact_sale(spark: SparkSession, folder: str) -> DataFrame:
    return _write(spark, "fact_sale", SalesMart.shared(spark, folder).fact_sale)


# Reports.
def _report(name: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return R.build_report(name, SalesMart.shared(spark, folder))
    job.__name__ = name
    job.__doc__ = getattr(R, name).__doc__
    return job


sales_by_fiscal_month = _report("sales_by_fiscal_month")
top_products = _report("top_products")
top_categories = _report("top_categories")
top_customers = _report("top_customers")
sales_by_customer_category = _report("sales_by_customer_category")
sales_by_territory = _report("sales_by_territory")
sales_by_state = _report("sales_by_state")
top_cities = _report("top_cities")
salespeople_ranking = _report("salespeople_ranking")
top_orders = _report("top_orders")
ordered_vs_invoiced = _report("ordered_vs_invoiced")
days_to_invoice = _report("days_to_invoice")
backordered_orders = _report("backordered_orders")
backorder_impact_by_year = _report("backorder_impact_by_year")
customer_version_history = _report("customer_version_history")
sales_by_customer_version = _report("sales_by_customer_version")
monthly_sales_by_category_as_of = _report("monthly_sales_by_category_as_of")
stock_item_backorder_rate = _report("stock_item_backorder_rate")


# Sources and checks.
def validate_source_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Every missing or empty source and every missing required column."""
    return EX.check_sources(spark, folder)


def _landed(spark: SparkSession, folder: str, extract_no: int | None = 1, run_id: str = "ingest-1", load_no: int = 1):
    target = new_run_folder(spark, "raw")
    landed = EX.land_tables(spark, folder, target, TB.SOURCE_TABLES, customers_extract=extract_no)
    counts = EX.ingestion_counts(spark, folder, landed, run_id, load_no, dt.datetime.now(), customers_extract=extract_no)
    return landed, write_table(counts, f"{target}/_ingestion_log")


def ingest_raw_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Lands every raw table with all its rows; returns file rows against loaded rows, also appended to the audit."""
    return _audit(spark).record("ingestion_log", _landed(spark, folder, extract_no=None)[1])


def raw_key_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Critical raw-table checks for an initial load of extract 1."""
    landed, counts = _landed(spark, folder)
    return C.raw_key_checks(landed, counts)


def raw_business_rule_warnings(spark: SparkSession, folder: str) -> DataFrame:
    """Warning-level business-rule checks on the raw sales tables, as of today."""
    return C.raw_business_rule_warnings({t: read_source(spark, folder, t) for t in TB.SOURCE_TABLES})


def dimension_and_history_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Critical dimension checks over the dimensions and the full customer history."""
    mart = SalesMart.shared(spark, folder)
    last = _last_extract(spark, folder)
    return C.dimension_checks(mart, S.clean_customers(mart.raw("customers"), last))


def fact_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Reconciliation of both facts with their source lines."""
    mart = SalesMart.shared(spark, folder)
    return C.fact_checks(mart, mart.order_lines, mart.invoice_lines)


def unknown_member_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows pointing at Unknown members, per key."""
    return C.unknown_member_checks(SalesMart.shared(spark, folder))


def quality_gate(spark: SparkSession, folder: str, run_id: str = "gate-1") -> DataFrame:
    """The raw ('oltp') stage evaluated by the gate: every check with its status, also appended to the audit.

    A load stops on what this returns (:func:`starmart.plans.load.initial_load`).
    """
    landed, counts = _landed(spark, folder)
    parts = [*C.raw_key_checks_parts(landed, counts), *C.raw_business_rule_warnings_parts(landed)]
    checked = Q.with_status(Q.evaluate(parts), run_id).withColumn("checked_at", F.current_timestamp())
    return _audit(spark).record("dq_results", checked).drop("checked_at")


def table_counts_snapshot(spark: SparkSession, folder: str, run_id: str = "snapshot-1",
                          load_no: int = 1) -> DataFrame:
    """Row counts of the warehouse tables built from the folder, also appended to the audit."""
    return _audit(spark).record("table_counts", C.table_counts(SalesMart.shared(spark, folder), run_id, load_no))


def rerun_stability_check(spark: SparkSession, folder: str) -> DataFrame:
    """Builds the warehouse twice, independently, and checks the second build against the first."""
    first = C.table_counts(SalesMart(spark, folder), "build-1", 1)
    runs = spark.createDataFrame([("build-1", 1, "SUCCESS", dt.datetime(2000, 1, 1))],
                                 "run_id string, load_no int, status string, started_at timestamp_ntz")
    second = C.table_counts(SalesMart(spark, folder), "build-2", 1)
    return Q.rerun_stable(second, runs, first, 1)


# Loads.
def initial_warehouse_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load 1 into a fresh warehouse root; returns every check result of the run."""
    return L.initial_load(spark, folder, new_run_folder(spark, "warehouse"), "initial-1")


def incremental_customer_load(spark: SparkSession, folder: str, extract_no: int = 2) -> DataFrame:
    """Load of a later customer extract on top of an initial load; checks are recorded and stop neither."""
    root = new_run_folder(spark, "warehouse")
    L.initial_load(spark, folder, root, "initial-1", enforce=(), export_reports=False)
    return L.incremental_load(spark, folder, root, extract_no, "incremental-1", enforce=())


def hourly_warehouse_update(spark: SparkSession, folder: str) -> DataFrame:
    """Loads the sales tables in as many runs as there are customer extracts, each with what arrived since.

    Returns control totals of the facts after the last run.
    """
    mart = SalesMart.shared(spark, folder)
    warehouse = HourlyWarehouse(spark, new_run_folder(spark, "hourly"),
                                {d: mart.table(d) for d in ("dim_city", "dim_stock_item", "dim_employee")})
    extracts = [r.extract_no for r in mart.raw("customers").select("extract_no").distinct().orderBy("extract_no").collect()]
    staged = materialize(mart.staged_customers(), "staged")
    for run, extract_no in enumerate(extracts):
        arrived = {t: arrivals(mart.raw(t), run, len(extracts)) for t in ("sales_orders", "order_lines", "invoices", "invoice_lines")}
        warehouse.update(run, arrived, staged, extract_no)
    return warehouse.control_totals()


def _published(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    paths = L.Warehouse(spark, root).current_paths()
    return {name: spark.read.parquet(paths[name]) for name in L.WAREHOUSE_TABLES}


def replay_incremental_load(spark: SparkSession, folder: str, extract_no: int = 2) -> DataFrame:
    """Runs the incremental load of an extract twice and compares every published table."""
    root = new_run_folder(spark, "warehouse")
    L.initial_load(spark, folder, root, "initial-1", enforce=(), export_reports=False)
    L.incremental_load(spark, folder, root, extract_no, "incremental-1", enforce=(), export_reports=False)
    before = _published(spark, root)
    L.incremental_load(spark, folder, root, extract_no, "incremental-2", enforce=(), export_reports=False)
    after = _published(spark, root)
    rows = [(name, before[name].count(), after[name].count(), L.same_rows(before[name], after[name]))
            for name in before]
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_after bigint, identical boolean")


def resume_load_after_failure(spark: SparkSession, folder: str) -> DataFrame:
    """Stops a load after its dimensions, restarts it, and compares with an uninterrupted load."""
    clean_root, broken_root = new_run_folder(spark, "warehouse"), new_run_folder(spark, "warehouse")
    L.initial_load(spark, folder, clean_root, "initial-1", enforce=(), export_reports=False)
    try:
        L.initial_load(spark, folder, broken_root, "initial-1", enforce=(), export_reports=False,
                       stop_after="load_dimensions")
    except L.LoadStopped:
        pass
    L.initial_load(spark, folder, broken_root, "initial-1", enforce=(), export_reports=False)
    a, b = _published(spark, clean_root), _published(spark, broken_root)
    rows = [(name, L.same_rows(a[name].drop("loaded_at"), b[name].drop("loaded_at"))) for name in a]
    return spark.createDataFrame(rows, "table_name string, identical boolean")


def export_business_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Loads every customer extract, exports the reports and counts the data rows of each CSV."""
    root, last = new_run_folder(spark, "warehouse"), _last_extract(spark, folder)
    L.initial_load(spark, folder, root, "extract-1", enforce=(), export_reports=last == 1)
    for extract_no in range(2, last + 1):
        L.incremental_load(spark, folder, root, extract_no, f"extract-{extract_no}", enforce=(),
                           export_reports=extract_no == last)
    reports = L.Warehouse(spark, root).reports_folder(f"extract-{last}")
    parts = []
    for name in R.EXPORTED_REPORTS:
        csv = spark.read.option("header", True).csv(f"{reports}/{name}")
        parts.append(csv.agg(F.count(F.lit(1)).cast("bigint").alias("rows_written"))
                        .select(F.lit(name).alias("report_name"), "rows_written"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_audit_history(spark: SparkSession, folder: str) -> DataFrame:
    """Three runs - a gated initial load, an ungated one and an incremental load - and their audit."""
    root = new_run_folder(spark, "warehouse")
    L.initial_load(spark, folder, root, "run-1", export_reports=False)
    L.initial_load(spark, folder, root, "run-2", enforce=(), export_reports=False)
    L.incremental_load(spark, folder, root, _last_extract(spark, folder), "run-3", enforce=(), export_reports=False)
    wh = L.Warehouse(spark, root)
    for run_id in ("run-1", "run-2", "run-3"):
        L.export_run_evidence(wh, run_id)
    return L.run_history(wh)


def write_partitioned_fact_sale(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the sale fact partitioned by invoice month and reports each written partition."""
    path = f"{new_run_folder(spark, 'fact_sale_by_month')}/fact_sale"
    return PART.write_fact_sale_by_month(SalesMart.shared(spark, folder).fact_sale, path)


# Analyses.
def backorder_chains(spark: SparkSession, folder: str) -> DataFrame:
    return A.backorder_chains(read_source(spark, folder, "sales_orders"))


def bill_to_account_rollup(spark: SparkSession, folder: str, extract_no: int | None = None) -> DataFrame:
    """Ultimate paying account of each customer of the last extract (or ``extract_no``)."""
    return A.bill_to_account_rollup(S.clean_customers(read_source(spark, folder, "customers"),
                                 extract_no or _last_extract(spark, folder)))


def delivery_lateness_by_month(spark: SparkSession, folder: str) -> DataFrame:
    mart = SalesMart.shared(spark, folder)
    return A.delivery_lateness_by_month(mart.invoices, mart.sales_orders)


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return A.customer_cohort_retention(SalesMart.shared(spark, folder).sales_orders)


def customers_active_across_cutoff(spark: SparkSession, folder: str, cutoff=None, n: int | None = None) -> DataFrame:
    """Customers ordering both before and on or after the cutoff (default 2020-07-01)."""
    return A.customers_active_across_cutoff(SalesMart.shared(spark, folder).sales_orders, cutoff or dt.date(2020, 7, 1), n)


def inferred_customer_members(spark: SparkSession, folder: str) -> DataFrame:
    mart = SalesMart.shared(spark, folder)
    return A.inferred_customer_members(mart.sales_orders, mart.invoices, mart.raw("customers"))


def load_freshness_report(spark: SparkSession, folder: str, load_time=None) -> DataFrame:
    """Freshness of the raw sales tables at ``load_time`` (default: now)."""
    tables = ("sales_orders", "order_lines", "invoices", "invoice_lines", "customers")
    return A.load_freshness_report({t: read_source(spark, folder, t) for t in tables}, load_time or dt.datetime.now())


def duplicate_key_report(spark: SparkSession, folder: str) -> DataFrame:
    folder = folder.rstrip("/")
    return A.duplicate_key_report({t: spark.read.parquet(f"{folder}/{t}.parquet") for t in TB.SOURCE_TABLES})


def orphan_key_report(spark: SparkSession, folder: str, extract_no: int | None = None) -> DataFrame:
    """Missing parents of every checked link, customers taken from the last extract."""
    raw = {t: read_source(spark, folder, t) for t in TB.SOURCE_TABLES}
    raw["customers"] = raw["customers"].where(F.col("extract_no") == (extract_no or _last_extract(spark, folder)))
    return A.orphan_key_report(raw)


def customer_sales_last_90_days(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's sales of the last 90 days beside the 90 days before, per invoiced day."""
    return A.customer_sales_last_90_days(clean_invoices(spark, folder), clean_invoice_lines(spark, folder))


# Estimates, samples and models.
def distinct_customers_by_any_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Stores mergeable customer summaries and answers every mix of dimensions from them."""
    mart = SalesMart.shared(spark, folder)
    return EST.distinct_customers(_write(spark, "customer_summaries", EST.customer_summaries(mart.fact_sale, mart.dim_customer, mart.dim_city)))


def approx_distinct_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return EST.approx_distinct_customers_by_month(SalesMart.shared(spark, folder).invoices)


def approx_invoice_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    mart = SalesMart.shared(spark, folder)
    return EST.approx_invoice_value_quantiles(mart.fact_sale, mart.dim_city)


def approx_top_items_by_quantity(spark: SparkSession, folder: str) -> DataFrame:
    return EST.approx_top_items_by_quantity(SalesMart.shared(spark, folder).order_lines)


def stratified_order_sample(spark: SparkSession, folder: str, n: int = 100, seed: int = 42) -> DataFrame:
    return EST.stratified_order_sample(SalesMart.shared(spark, folder).sales_orders, n, seed)


def customer_rfm_segments(spark: SparkSession, folder: str) -> DataFrame:
    mart = SalesMart.shared(spark, folder)
    return MOD.customer_rfm_segments(mart.invoices, mart.invoice_lines, mart.raw("customers"))


def backorder_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Trains on past picked lines and returns the short-pick risk of every line not yet picked."""
    mart = SalesMart.shared(spark, folder)
    used = mart.order_lines.select("order_line_id", "order_id", "stock_item_id", "quantity", "picked_quantity", "last_edited_when")
    lines = materialize(latest_per_key(used, "order_line_id", "last_edited_when"), "latest-lines")
    model, history, _ = MOD.backorder_risk_model(lines, mart.sales_orders)
    return MOD.score_open_lines(model, lines, mart.sales_orders, history)


# Streams and incremental merges.
def _mart_tables(mart: SalesMart) -> dict[str, DataFrame]:
    return {"invoices": mart.invoices, "sales_orders": mart.sales_orders, "dim_customer": mart.dim_customer,
            "dim_city": mart.dim_city, "dim_stock_item": mart.dim_stock_item, "dim_employee": mart.dim_employee}


def _stream_of(spark: SparkSession, folder: str, table: str) -> DataFrame:
    path = f"{folder.rstrip('/')}/{table}.parquet"
    # As a pattern, the path may name one file as well as a folder of part files.
    return ST.read_stream(spark, f"{path[:-1]}[{path[-1]}]", spark.read.parquet(path).schema)


def stream_latest_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Streams the order lines and keeps the latest version of each line."""
    run = new_run_folder(spark, "latest_order_lines")
    ST.latest_order_lines(_stream_of(spark, folder, "order_lines"), f"{run}/sink", f"{run}/checkpoint")
    return ST.order_line_table(f"{run}/sink").read(spark)


def stream_fact_sale_from_invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Streams the invoice lines into the sale fact, once per line."""
    run = new_run_folder(spark, "fact_sale_stream")
    mart = SalesMart.shared(spark, folder)
    ST.fact_sale_stream(_stream_of(spark, folder, "invoice_lines"), _mart_tables(mart), f"{run}/sink",
                     f"{run}/checkpoint")
    return ST.read_fact_batches(spark, f"{run}/sink")


def stream_hourly_order_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly order-line activity by event time from the order-line stream."""
    run = new_run_folder(spark, "hourly_intake")
    ST.hourly_order_intake(_stream_of(spark, folder, "order_lines"), f"{run}/sink", f"{run}/checkpoint")
    return ST.hourly_table(f"{run}/sink").read(spark).orderBy("window_start")


def stream_daily_sales_by_territory(spark: SparkSession, folder: str) -> DataFrame:
    """Daily net sales per sales territory from the invoice-line stream."""
    run = new_run_folder(spark, "daily_territory")
    ST.daily_sales_by_territory(_stream_of(spark, folder, "invoice_lines"), _mart_tables(SalesMart.shared(spark, folder)),
                             f"{run}/sink", f"{run}/checkpoint")
    out = ST.territory_table(f"{run}/sink").read(spark)
    return out.select("invoice_date", "sales_territory", F.col("lines").cast("bigint"),
                      F.col("sales_excluding_tax").cast("decimal(28,2)"), F.col("profit").cast("decimal(28,2)")) \
              .orderBy("invoice_date", "sales_territory")


def merge_invoice_lines_into_fact_sale(spark: SparkSession, folder: str) -> DataFrame:
    """Streams the invoice lines and merges each micro-batch into the sale fact by line id."""
    run = new_run_folder(spark, "merge_fact_sale")
    tables = _mart_tables(SalesMart.shared(spark, folder))

    def each(batch: DataFrame, batch_id: int) -> None:
        MG.merge_invoice_lines(batch, tables, f"{run}/fact_sale", batch_id)

    q = _stream_of(spark, folder, "invoice_lines").writeStream.foreachBatch(each) \
        .option("checkpointLocation", f"{run}/checkpoint").trigger(availableNow=True).start()
    q.awaitTermination()
    return MG.fact_sale_view(spark, f"{run}/fact_sale")


def merge_order_lines_into_fact_order(spark: SparkSession, folder: str) -> DataFrame:
    """Merges the order lines, then the invoice lines, into the order fact as two arrivals."""
    run = new_run_folder(spark, "merge_fact_order")
    tables = _mart_tables(SalesMart.shared(spark, folder))
    MG.merge_order_lines(read_source(spark, folder, "order_lines"), None, tables, run, 0)
    MG.merge_order_lines(None, read_source(spark, folder, "invoice_lines"), tables, run, 1)
    return MG.fact_order_view(spark, run)


# Ledgers delivered as text files.
def _files(spark: SparkSession, folder: str) -> DataFrame:
    return read_source(spark, folder, "extract_files")


def load_csv_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Lands the delivered text files as raw tables and returns every value of every record."""
    return DL.land_files(_files(spark, folder), new_run_folder(spark, "text_extracts"))


def receivables_by_age(spark: SparkSession, folder: str, as_of: dt.date | None = None) -> DataFrame:
    """Unpaid customer balances by age."""
    return LG.receivables_by_age(_files(spark, folder), as_of)


def reconcile_invoices_with_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Invoices that disagree with the customer ledger."""
    return LG.reconcile_invoices(_files(spark, folder), clean_invoices(spark, folder), clean_invoice_lines(spark, folder))


def stock_on_hand_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly stock ledger per item."""
    return LG.stock_by_month(_files(spark, folder))


def fifo_stock_valuation(spark: SparkSession, folder: str) -> DataFrame:
    """Which receipt every issued unit of stock came from, what it cost, and what is left."""
    movements = materialize(LG.latest(_files(spark, folder), "stock_item_transactions", LG.PURCHASED_MOVEMENT), "movements")
    lines = LG.latest(_files(spark, folder), "purchase_order_lines", LG.PURCHASE_LINE)
    return fifo_valuation(movements, lines, read_source(spark, folder, "stock_items"))


def build_fact_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase order lines with their order, product and dates, written as a table."""
    return _write(spark, "fact_purchase",
                  LG.fact_purchase(_files(spark, folder), SalesMart.shared(spark, folder).dim_stock_item))


def items_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Product pairs by how often orders hold both."""
    return LG.items_bought_together(read_source(spark, folder, "order_lines"))


def stream_customer_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Streams the delivered text files into the customer ledger."""
    run = new_run_folder(spark, "customer_ledger")
    ST.customer_ledger(_stream_of(spark, folder, "extract_files"), f"{run}/sink", f"{run}/checkpoint")
    return ST.customer_ledger_table(f"{run}/sink").read(spark).drop("record_no")


def stream_event_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Streams the events into user sessions."""
    run = new_run_folder(spark, "event_sessions")
    SES.event_sessions(_stream_of(spark, folder, "events"), run, f"{run}/checkpoint")
    return SES.stored_sessions(spark, run)


def stream_match_orders_to_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Streams order lines and invoice lines, and matches goods ordered with goods billed."""
    run = new_run_folder(spark, "line_matches")
    MT.match_lines(_stream_of(spark, folder, "order_lines"), _stream_of(spark, folder, "invoice_lines"),
                   read_source(spark, folder, "invoices"), run, f"{run}/checkpoint")
    return MT.matches(spark, run)


def profile_raw_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Missing, different and readable values of every column of the raw tables."""
    return column_profiles({table: spark.read.parquet(TB.source_path(folder, table)) for table in TB.SOURCE_TABLES})


def forecast_item_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly demand per product: the last 12 weeks beside their forecast, and the next 12."""
    return forecast(weekly_demand(S.clean_order_lines(read_source(spark, folder, "order_lines")), clean_sales_orders(spark, folder)))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 most similar others of every vector, from an index that stays for later searches."""
    return most_similar(read_source(spark, folder, "embeddings"), new_run_folder(spark, "vector_index"))
