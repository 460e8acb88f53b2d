"""A warehouse kept current by small, frequent runs.

A run takes the order and invoice rows that arrived since the last one, and the next customer extract
if there is one.  It stores them, finds the orders and invoices that they touch, and computes the fact
rows of those anew: a header, an invoice or a customer version that comes after its lines corrects
rows that were loaded before.  What a run computes follows from what it touches, not from the size of
the facts.

Layout under the root::

    raw/<table>/batch=<run>      typed rows as they arrived
    dim_customer/<run>           the customer history after an extract
    fact_order, fact_sale        fact rows by run; of each line the latest counts
    audit/run=<run>              the run's check results
    done/run=<run>               the mark that completes a run, written last

A run that was cut off is started again under its number and replaces what it had written.  A
completed run is not repeated, and rows that are delivered again change nothing.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.calendar import key_to_date
from starmart.operators import quality as Q
from starmart.operators.scd import scd_merge
from starmart.plans import dimensions as D
from starmart.plans import facts as X
from starmart.plans import staging as S
from starmart.sources.sinks import materialize, read_if_exists, write_table
from starmart.streaming.upsert import VersionedTable

ARRIVING = {"sales_orders": ("order_id", S.clean_sales_orders), "order_lines": ("order_line_id", S.clean_order_lines),
            "invoices": ("invoice_id", S.clean_invoices), "invoice_lines": ("invoice_line_id", S.clean_invoice_lines)}
FACTS = {"fact_order": ("order_line_id", "order_date_key", X.FACT_ORDER_COLUMNS),
         "fact_sale": ("invoice_line_id", "invoice_date_key", X.FACT_SALE_COLUMNS)}


class ChecksFailed(RuntimeError):
    """A run stopped before its mark was written, as a critical check failed."""


class HourlyWarehouse:
    """The warehouse under ``root``.

    ``dims`` holds the dimensions that are given in full: dim_city, dim_stock_item, dim_employee.
    """

    def __init__(self, spark: SparkSession, root: str, dims: Mapping[str, DataFrame]):
        self.spark, self.root, self.dims = spark, root.rstrip("/"), dims
        self.raw = {t: VersionedTable(f"{self.root}/raw/{t}", (key,), ("last_edited_when",)) for t, (key, _) in ARRIVING.items()}
        self.facts = {t: VersionedTable(f"{self.root}/{t}", (key,)) for t, (key, *_) in FACTS.items()}

    def _marks(self) -> list:
        """Run number and customer history of every completed run, the latest first."""
        marks = read_if_exists(self.spark, f"{self.root}/done", file_format="json")
        return [] if marks is None else marks.orderBy(F.desc("run")).select("run", "dim_customer").collect()

    def dim_customer(self) -> DataFrame | None:
        """The customer history after the last completed run, or None before the first extract."""
        path = next((m.dim_customer for m in self._marks()), "")
        return self.spark.read.parquet(path) if path else None

    def _merge_customers(self, run: int, staged: DataFrame, load) -> tuple[str, DataFrame]:
        """Merges the customers that an extract changed; returns the history's path and the versions it opened."""
        before, path = self.dim_customer(), f"{self.root}/dim_customer/{run}"
        changed = staged.where(F.col("extract_no") == load.extract_no) if before is None else D.changed_customers(staged, load.extract_no)
        changed = materialize(changed, "changed")
        after = write_table(scd_merge(before, changed, D.CUSTOMER_SPEC, load.effective_date, load.run_id, load.loaded_at), path)
        return path, after if before is None else after.join(before.select("customer_key"), "customer_key", "left_anti")

    def _touched(self, batch: Mapping[str, DataFrame], opened: DataFrame | None) -> tuple[DataFrame, DataFrame]:
        """Ids of the orders and of the invoices whose fact rows may change."""
        lines = self.raw["invoice_lines"].read_touched(batch["invoice_lines"], "invoice_line_id").select("invoice_id")
        of_lines = batch["invoice_lines"].select("invoice_id").unionByName(lines)
        invoices = [of_lines, batch["invoices"].select("invoice_id"),
                    self.raw["invoices"].read_touched(batch["sales_orders"], "order_id").select("invoice_id")]
        orders = [batch["order_lines"].select("order_id"), batch["sales_orders"].select("order_id"), batch["invoices"].select("order_id"),
                  self.raw["invoices"].read_touched(of_lines, "invoice_id").select("order_id")]
        if opened is not None:
            # Transactions of these customers within the range of a version that is new.
            spans = opened.select("customer_id", "effective_start_date", "effective_end_date")

            def within(table: str, customer: str, day: str) -> DataFrame:
                named = self.raw[table].read(self.spark).withColumn("customer_id", F.col(customer))
                return named.join(spans, "customer_id").where(F.col(day).between(F.col("effective_start_date"), F.col("effective_end_date")))

            orders.append(within("sales_orders", "customer_id", "order_date").select("order_id"))
            invoices += [within("invoices", c, "invoice_date").select("invoice_id") for c in ("customer_id", "bill_to_customer_id")]
        return tuple(materialize(reduce(DataFrame.unionByName, ids).na.drop().distinct(), "touched") for ids in (orders, invoices))

    def _fact_rows(self, orders: DataFrame, invoices: DataFrame, dim_customer: DataFrame) -> dict[str, DataFrame]:
        """The fact rows of all lines of the given orders and invoices."""
        raw, dims = self.raw, [dim_customer, *(self.dims[d] for d in ("dim_city", "dim_stock_item", "dim_employee"))]
        order_lines = materialize(raw["order_lines"].read_touched(orders, "order_id").select(*X.ORDER_LINE_INPUT), "order-lines")
        heads = materialize(raw["invoices"].read_touched(order_lines, "order_id").select(*X.INVOICE_INPUT), "invoices")
        fact_order = X.fact_order(order_lines, raw["sales_orders"].read_touched(order_lines, "order_id"),
                                  raw["invoice_lines"].read_touched(heads, "invoice_id"), heads, *dims)
        invoice_lines = materialize(raw["invoice_lines"].read_touched(invoices, "invoice_id").select(*X.INVOICE_LINE_INPUT), "invoice-lines")
        heads = materialize(raw["invoices"].read_touched(invoice_lines, "invoice_id").select(*X.INVOICE_INPUT), "invoices")
        fact_sale = X.fact_sale(invoice_lines, heads, raw["sales_orders"].read_touched(heads, "order_id"), *dims)
        return {"fact_order": fact_order, "fact_sale": fact_sale}

    def update(self, run: int, arrived: Mapping[str, DataFrame], customers: DataFrame | None = None,
               extract_no: int | None = None) -> bool:
        """Loads the rows that ``arrived`` (raw, by table) and, if given, a customer extract.

        ``customers`` holds the staged rows of ``extract_no`` and the extract before it.  Returns
        False if the run was completed before.  Raises :class:`ChecksFailed` if a critical check fails.
        """
        marks = self._marks()
        if any(m.run == run for m in marks):
            return False
        batch = {}
        for table, (_, clean) in ARRIVING.items():
            self.raw[table].append(clean(arrived[table]), run)
            batch[table] = self.spark.read.parquet(f"{self.raw[table].path}/batch={run}")
        path, opened = next((m.dim_customer for m in marks), ""), None
        if customers is not None:
            path, opened = self._merge_customers(run, customers, D.extract_loads(customers.where(F.col("extract_no") == extract_no)).first())
        dim_customer = self.spark.read.parquet(path) if path else self.spark.createDataFrame(
            [], "customer_id bigint, customer_key bigint, effective_start_date date, effective_end_date date, delivery_city_id bigint")
        checks = []
        for name, rows in self._fact_rows(*self._touched(batch, opened), dim_customer).items():
            key, _, _ = FACTS[name]
            self.facts[name].append(rows, run)
            stored = self.spark.read.parquet(f"{self.facts[name].path}/batch={run}")
            lines = batch["order_lines" if name == "fact_order" else "invoice_lines"]
            checks += [Q.unique(stored, key, name, "hourly", "one_row_per_line"),
                       Q.row_checks(lines.join(stored.select(key, F.lit(True).alias("loaded")), key, "left"), name,
                                    [Q.RowCheck("every_line_loaded", F.col("loaded").isNull())], "hourly"),
                       Q.unknown_member_rows(stored, name, (), ("customer_key",), "hourly")]
        results = Q.evaluate(checks)
        write_table(results, f"{self.root}/audit/run={run}")
        if Q.gate_failed(results):
            raise ChecksFailed(f"run {run}: see {self.root}/audit/run={run}")
        self.spark.createDataFrame([(path,)], "dim_customer string").coalesce(1).write.mode("overwrite").json(f"{self.root}/done/run={run}")
        return True

    def fact(self, name: str) -> DataFrame:
        """A fact with the latest row of every line."""
        return self.facts[name].read(self.spark).select(*FACTS[name][2])

    def control_totals(self) -> DataFrame:
        """Rows, rows without a known customer and gross value of each fact by calendar month."""
        def totals(name: str) -> DataFrame:
            month = F.coalesce(F.date_format(key_to_date(F.col(FACTS[name][1])), "yyyy-MM"), F.lit("Unknown"))
            return self.fact(name).groupBy(F.lit(name).alias("table_name"), month.alias("year_month")).agg(
                F.count(F.lit(1)).alias("fact_rows"), F.count_if(F.col("customer_key") == -1).alias("unknown_customer_rows"),
                F.coalesce(F.sum("total_including_tax"), F.lit(0)).cast("decimal(28,2)").alias("total_including_tax"))

        return totals("fact_order").unionByName(totals("fact_sale"))


def arrivals(table: DataFrame, part: int, parts: int) -> DataFrame:
    """The rows of a stored table that arrived in the given part (from 0) of equally long stretches.

    Rows arrive in file order; where a table has several files, each file is a sequence of its own.
    """
    place = table.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_at"))
    lengths = place.groupBy("_file").agg((F.max("_at") + 1).alias("_rows"))
    # One row for each file: broadcast, so that the rows stay where they are.
    return (place.join(F.broadcast(lengths), "_file").where(F.floor(F.col("_at") * parts / F.col("_rows")) == part)
            .select(*table.columns))
