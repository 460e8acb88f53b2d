"""The sales mart as a set of lazily built DataFrames over one source folder.

``SalesMart(spark, folder)`` exposes the raw tables, their typed views, every dimension
and both facts.  Each dimension and fact is built once per mart object and, by default,
written once to the shared working folder: later steps read the stored rows instead of
re-running the whole lineage, the planner sees their real size, and a lost executor
costs a re-read, not a rebuild.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from starmart.functions.calendar import DEFAULT_END, DEFAULT_START, dim_date
from starmart.plans import dimensions as D
from starmart.plans import facts as X
from starmart.plans import staging as S
from starmart.sources.sinks import materialize
from starmart.sources.tables import read_source


_SHARED: dict[tuple[int, str], SalesMart] = {}


class SalesMart:
    """Dimensions and facts of the wholesale sales mart built from raw extracts."""

    @classmethod
    def shared(cls, spark: SparkSession, folder: str) -> SalesMart:
        """The mart of a source folder, built once per Spark session and reused by later jobs.

        Like Spark's own cached file listings, a shared mart reflects the sources as they
        were when first built; call :meth:`forget` after the sources change.
        """
        key = (id(spark), folder.rstrip("/"))
        if key not in _SHARED:
            _SHARED[key] = cls(spark, folder)
        return _SHARED[key]

    @classmethod
    def forget(cls, spark: SparkSession | None = None, folder: str | None = None) -> None:
        """Drops shared marts (all, or those of one session and folder)."""
        for key in list(_SHARED):
            if (spark is None or key[0] == id(spark)) and (folder is None or key[1] == folder.rstrip("/")):
                del _SHARED[key]

    def __init__(self, spark: SparkSession, folder: str | None = None, tables: dict[str, DataFrame] | None = None,
                 calendar_start: dt.date = DEFAULT_START, calendar_end: dt.date = DEFAULT_END,
                 materialize: bool = True):
        self.spark = spark
        self.materialize = materialize
        self.folder = folder
        self._tables = dict(tables or {})
        self.calendar_start = calendar_start
        self.calendar_end = calendar_end

    def _keep(self, df: DataFrame, name: str = "table") -> DataFrame:
        if not self.materialize:
            return df
        return materialize(df, name)

    def raw(self, name: str) -> DataFrame:
        """A raw table: given explicitly, or read from the source folder."""
        if name not in self._tables:
            if self.folder is None:
                raise KeyError(f"no source for table {name!r}")
            self._tables[name] = read_source(self.spark, self.folder, name)
        return self._tables[name]

    # Typed views of the raw sales tables.
    @cached_property
    def order_lines(self) -> DataFrame:
        return S.clean_order_lines(self.raw("order_lines"))

    @cached_property
    def sales_orders(self) -> DataFrame:
        return S.clean_sales_orders(self.raw("sales_orders"))

    @cached_property
    def invoices(self) -> DataFrame:
        return S.clean_invoices(self.raw("invoices"))

    @cached_property
    def invoice_lines(self) -> DataFrame:
        return S.clean_invoice_lines(self.raw("invoice_lines"))

    # Dimensions.
    @cached_property
    def dim_date(self) -> DataFrame:
        return dim_date(self.spark, self.calendar_start, self.calendar_end)

    @cached_property
    def dim_city(self) -> DataFrame:
        return self._keep(D.dim_city(self.raw("cities"), self.raw("state_provinces"), self.raw("countries")),
                          "dim_city")

    @cached_property
    def dim_employee(self) -> DataFrame:
        return self._keep(D.dim_employee(self.raw("people")), "dim_employee")

    @cached_property
    def dim_stock_item(self) -> DataFrame:
        return self._keep(D.dim_stock_item(self.raw("stock_items"), self.raw("code_lists")), "dim_stock_item")

    @cached_property
    def bridge_stock_item_group(self) -> DataFrame:
        return self._keep(D.bridge_stock_item_group(self.raw("stock_item_groups"), self.dim_stock_item,
                                                    self.raw("code_lists")), "bridge_stock_item_group")

    def staged_customers(self, extract_no: int | None = None) -> DataFrame:
        return D.stage_customers(self.raw("customers"), self.raw("code_lists"), self.raw("people"),
                                 self.raw("cities"), self.raw("state_provinces"), extract_no)

    @cached_property
    def dim_customer(self) -> DataFrame:
        """Customer history after every extract, in order."""
        return self._keep(D.customer_history(self.raw("customers"), self.raw("code_lists"), self.raw("people"),
                                             self.raw("cities"), self.raw("state_provinces")), "dim_customer")

    # Facts.
    @cached_property
    def fact_order(self) -> DataFrame:
        return self._keep(X.fact_order(self.order_lines, self.sales_orders, self.invoice_lines, self.invoices,
                                       self.dim_customer, self.dim_city, self.dim_stock_item, self.dim_employee,
                                       self.calendar_start, self.calendar_end), "fact_order")

    @cached_property
    def fact_sale(self) -> DataFrame:
        return self._keep(X.fact_sale(self.invoice_lines, self.invoices, self.sales_orders, self.dim_customer,
                                      self.dim_city, self.dim_stock_item, self.dim_employee, self.calendar_start,
                                      self.calendar_end), "fact_sale")

    def table(self, name: str) -> DataFrame:
        """A warehouse table by name."""
        return getattr(self, name)
