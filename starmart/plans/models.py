"""Customer segmentation and a backorder risk model over the sales tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.sources.sinks import materialize

# Segment names by recency and frequency-value score bands, highest first.
SEGMENTS = (
    ("champions", 4, 4), ("loyal", 3, 3), ("promising", 4, 1), ("needs_attention", 3, 1),
    ("at_risk", 1, 3), ("hibernating", 1, 1),
)


def customer_rfm_segments(invoices: DataFrame, invoice_lines: DataFrame, customers: DataFrame,
                          as_of: dt.date | None = None) -> DataFrame:
    """Recency, frequency and value of each customer's invoiced sales, scored 1-5 and segmented.

    Recency is days from the last invoice to ``as_of`` (default: the day after the latest
    invoice).  Scores come from approximate quintile boundaries computed in one
    aggregate, so no window ranks all customers in one task.  Customers are those of the
    latest extract; customers without invoices are left out.  An invoice line that was sent again
    counts once.
    """
    value = invoice_lines.dropDuplicates(["invoice_line_id"]).groupBy("invoice_id").agg(F.sum("extended_price").alias("_v"))
    inv = invoices.select("invoice_id", "customer_id", "invoice_date").join(value, "invoice_id", "left")
    per = inv.where(F.col("customer_id").isNotNull() & F.col("invoice_date").isNotNull()).groupBy("customer_id").agg(
        F.max("invoice_date").alias("_last"), F.count_distinct("invoice_id").alias("frequency"),
        F.coalesce(F.sum("_v"), F.lit(0)).cast("decimal(28,2)").alias("monetary"))
    if as_of is not None:
        per = per.withColumn("_ref", F.lit(as_of.isoformat()).cast("date"))
    else:
        newest = per.agg(F.date_add(F.max("_last"), 1).alias("_ref"), F.lit(1).alias("_j"))
        per = per.withColumn("_j", F.lit(1)).join(F.broadcast(newest), "_j").drop("_j")
    per = per.withColumn("recency_days", F.datediff(F.col("_ref"), F.col("_last")).cast("int"))
    latest = customers.agg(F.max("extract_no").alias("_e"))
    known = customers.join(F.broadcast(latest), customers["extract_no"] == latest["_e"]).select(
        F.col("customer_id").cast("bigint")).distinct()
    per = per.join(known, "customer_id")
    probs = [0.2, 0.4, 0.6, 0.8]
    cuts = per.agg(F.percentile_approx("recency_days", probs, 1000).alias("_rc"),
                   F.percentile_approx("frequency", probs, 1000).alias("_fc"),
                   F.percentile_approx(F.col("monetary").cast("double"), probs, 1000).alias("_mc"),
                   F.lit(1).alias("_j"))
    scored = per.withColumn("_j", F.lit(1)).join(F.broadcast(cuts), "_j")

    def score(col: str, cuts_col: str, low_is_good: bool) -> Column:
        above = sum(F.when(F.col(col) > F.col(cuts_col)[i], 1).otherwise(0) for i in range(4))
        return (5 - above) if low_is_good else (1 + above)

    scored = scored.select("customer_id", "recency_days", "frequency", "monetary",
                           score("recency_days", "_rc", True).cast("int").alias("r_score"),
                           score("frequency", "_fc", False).cast("int").alias("f_score"),
                           score("monetary", "_mc", False).cast("int").alias("m_score"))
    fm = F.ceil((F.col("f_score") + F.col("m_score")) / F.lit(2))
    seg = F.lit("others")
    for name, r_min, fm_min in reversed(SEGMENTS):
        seg = F.when((F.col("r_score") >= r_min) & (fm >= fm_min), F.lit(name)).otherwise(seg)
    return scored.withColumn("segment", seg).orderBy("customer_id")


def backorder_features(lines: DataFrame, history: DataFrame, weight: float = 20.0, leave_out: bool = False) -> DataFrame:
    """Features of order lines from the short-pick history of their item and customer.

    Rates are smoothed towards the overall rate with ``weight`` pseudo-lines, so rare items and
    customers do not get extreme rates.  With ``leave_out`` the lines are part of the history, and
    each is left out of its own rates, which would otherwise give its label away.
    """
    base = history.agg(F.avg("label").alias("_base"), F.lit(1).alias("_j"))
    out = lines.withColumn("_j", F.lit(1)).join(F.broadcast(base), "_j").drop("_j")
    own, one = (F.col("label"), F.lit(1)) if leave_out else (F.lit(0.0), F.lit(0))
    for key, name in (("stock_item_id", "item_rate"), ("customer_id", "customer_rate")):
        picked = history.groupBy(key).agg(F.sum("label").alias("_short"), F.count(F.lit(1)).alias("_lines"))
        rate = (F.col("_short") - own + F.col("_base") * weight) / (F.col("_lines") - one + weight)
        out = out.join(picked, key, "left").withColumn(name, F.coalesce(rate, F.col("_base"))).drop("_short", "_lines")
    quantity = F.greatest(F.coalesce(F.col("quantity"), F.lit(0)), F.lit(0)).cast("double")
    return out.withColumn("log_quantity", F.log1p(quantity)).drop("_base")


def backorder_training_lines(order_lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Picked order lines with their customer, order date and short-pick label."""
    heads = orders.select("order_id", "customer_id", "order_date")
    lines = order_lines.join(heads, "order_id", "left")
    picked = lines.where(F.col("picked_quantity").isNotNull() & F.col("quantity").isNotNull())
    return picked.withColumn("label", (F.col("picked_quantity") < F.col("quantity")).cast("double"))


def backorder_risk_model(order_lines: DataFrame, orders: DataFrame, cutoff: dt.date | None = None):
    """Fits a logistic regression of short-picking on item, customer and quantity features.

    Lines ordered before ``cutoff`` (default: the 80th percentile of order dates) train the
    model; later picked lines are held out.  Returns ``(model, train, held_out)``.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    # Stored, as the cutoff, every rate and the model read them again.
    lines = materialize(backorder_training_lines(order_lines, orders).where(F.col("order_date").isNotNull()), "picked-lines")
    if cutoff is None:
        cut = lines.agg(F.percentile_approx(F.unix_date("order_date"), 0.8, 1000)).first()[0]
        cutoff = dt.date(1970, 1, 1) + dt.timedelta(days=int(cut))
    c = F.lit(cutoff.isoformat()).cast("date")
    history = lines.where(F.col("order_date") < c)
    train = backorder_features(history, history, leave_out=True)
    held_out = backorder_features(lines.where(F.col("order_date") >= c), history)
    assembler = VectorAssembler(inputCols=["item_rate", "customer_rate", "log_quantity"], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    model = Pipeline(stages=[assembler, lr]).fit(train)
    return model, history, held_out


def score_open_lines(model, order_lines: DataFrame, orders: DataFrame, history: DataFrame) -> DataFrame:
    """Short-pick probability of every line not yet picked."""
    from pyspark.ml.functions import vector_to_array

    heads = orders.select("order_id", "customer_id", "order_date")
    open_lines = order_lines.where(F.col("picked_quantity").isNull()).join(heads, "order_id", "left")
    scored = model.transform(backorder_features(open_lines, history))
    return scored.select("order_line_id", "order_id", "stock_item_id", "customer_id", "quantity",
                         vector_to_array("probability")[1].alias("backorder_risk")) \
                 .orderBy(F.col("backorder_risk").desc(), "order_line_id")
