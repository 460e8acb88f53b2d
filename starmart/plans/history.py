"""Running customer history: audited loads of one extract after another, and inferred members."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from starmart.operators.scd import add_inferred_members, detect_changes, fill_inferred_members, scd_merge
from starmart.plans import dimensions as D
from starmart.sources.sinks import append_table, materialize, write_table

INFERRED = "is_inferred"
# The customer dimension with a mark for members that no extract has brought yet.
INFERRED_SPEC = replace(D.CUSTOMER_SPEC, columns=(*D.DIM_CUSTOMER_COLUMNS, INFERRED),
                        unknown={**D.CUSTOMER_SPEC.unknown, INFERRED: False})


def fingerprint(df: DataFrame) -> Row:
    """A value that two tables share only if they hold the same rows, each as often, in any order."""
    columns = sorted(df.columns)
    # Hashes skip nulls, so where they stand is hashed too.
    columns = [*columns, F.array(*(F.col(c).isNull() for c in columns))]
    return df.agg(F.count(F.lit(1)), *(F.sum(F.xxhash64(*columns, F.lit(seed)).cast("decimal(38,0)")) for seed in (1, 2))).first()


def _loads(customers: DataFrame) -> Iterator[Row]:
    """Extracts in order; there is one row for each delivery."""
    yield from D.extract_loads(customers).orderBy("extract_no").collect()


def _members(dim: DataFrame) -> DataFrame:
    return dim.where("customer_id is not null")


def replay_history(customers: DataFrame, staged: DataFrame, root: str) -> DataFrame:
    """Loads every customer extract twice in a row and returns what each run changed.

    ``staged`` holds the staged rows of all extracts.  Each run merges only the customers that its
    extract changed, stores the dimension under ``root`` and appends one row to the audit table
    there.  ``same_as_full_merge`` tells whether the dimension is the one that the whole extract
    gives.  A replay is the same run again and should change nothing.
    """
    staged, dim, step = materialize(staged, "staged"), None, 0
    for load in _loads(customers):
        when = (load.effective_date, load.run_id, load.loaded_at)
        whole = staged.where(F.col("extract_no") == load.extract_no)
        changes = materialize(D.changed_customers(staged, load.extract_no) if dim is not None else whole, "changes")
        for is_replay in (False, True):
            step += 1
            after = write_table(scd_merge(dim, changes, D.CUSTOMER_SPEC, *when), f"{root}/dim_customer/{step}")
            full = scd_merge(dim, whole, D.CUSTOMER_SPEC, *when)
            before = _members(after.limit(0) if dim is None else dim)
            old = before.select("customer_key", F.col("is_current").alias("was_current"), F.struct(*D.CUSTOMER_TYPE1).alias("old"))
            versions = _members(after).withColumn("new", F.struct(*D.CUSTOMER_TYPE1)).join(old, "customer_key", "left")
            known = F.col("was_current").isNotNull()
            counts = versions.agg(
                F.count_if(~known).alias("versions_opened"), F.count_if(F.col("was_current") & ~F.col("is_current")).alias("versions_closed"),
                F.count(F.lit(1)).alias("versions_total"),
                F.count_distinct(F.when(known & ~F.col("old").eqNullSafe(F.col("new")), F.col("customer_id"))).alias("customers_overwritten")).first()
            new = changes.join(before, "customer_id", "left_anti").count()
            changed = detect_changes(before, changes, D.CUSTOMER_SPEC).distinct().count()
            row = (load.extract_no, is_replay, new, changed, counts.customers_overwritten, counts.versions_opened,
                   counts.versions_closed, counts.versions_total, fingerprint(after) == fingerprint(full))
            append_table(staged.sparkSession.createDataFrame([row], (
                "extract_no int, is_replay boolean, customers_new bigint, customers_changed bigint, customers_overwritten bigint, "
                "versions_opened bigint, versions_closed bigint, versions_total bigint, same_as_full_merge boolean")), f"{root}/history_runs")
            dim = after
    return staged.sparkSession.read.parquet(f"{root}/history_runs")


def named_customers(sales_orders: DataFrame, invoices: DataFrame) -> DataFrame:
    """Customer ids that typed orders and invoices name, with the first ``day`` on which they do."""
    orders = sales_orders.select("customer_id", F.col("order_date").alias("day"))
    billed = invoices.select(F.explode(F.array("customer_id", "bill_to_customer_id")).alias("customer_id"), F.col("invoice_date").alias("day"))
    return orders.unionByName(billed).where("customer_id is not null").groupBy("customer_id").agg(F.min("day").alias("day"))


def history_with_inferred_members(customers: DataFrame, staged: DataFrame, sales_orders: DataFrame, invoices: DataFrame,
                                  root: str) -> DataFrame:
    """Customer history in which customers that transactions name before any extract does have a member.

    Before an extract is merged, the customers named before it took effect get an inferred member; the
    extract that brings such a customer fills the member in place.  After the last extract the
    remaining ones get theirs.  Every state is stored under ``root``.
    """
    named = materialize(named_customers(sales_orders, invoices), "named")
    staged = materialize(staged.withColumn(INFERRED, F.lit(False)), "staged")
    dim = None
    for load in _loads(customers):
        snapshot = staged.where(F.col("extract_no") == load.extract_no)
        if dim is not None:
            early = named.where(F.col("day") < F.lit(load.effective_date))
            dim = add_inferred_members(dim, early, INFERRED_SPEC, INFERRED, load.run_id, load.loaded_at)
            dim = write_table(fill_inferred_members(dim, snapshot, INFERRED_SPEC, INFERRED), f"{root}/dim_customer/{load.run_id}-inferred")
        dim = write_table(scd_merge(dim, snapshot, INFERRED_SPEC, load.effective_date, load.run_id, load.loaded_at),
                          f"{root}/dim_customer/{load.run_id}")
    return write_table(add_inferred_members(dim, named, INFERRED_SPEC, INFERRED), f"{root}/dim_customer/final")
