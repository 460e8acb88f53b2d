"""Order lines and invoice lines, made up for the tests, matched in several batches."""

import datetime as dt

from starmart.streaming.matching import match_lines, matches

DAY = dt.datetime(2021, 3, 1)
ORDER_LINE = "order_line_id long, order_id long, stock_item_id long, quantity string, last_edited_when timestamp_ntz"
INVOICE_LINE = "invoice_line_id long, invoice_id long, stock_item_id long, quantity string, last_edited_when timestamp_ntz"


def days(n):
    return DAY + dt.timedelta(days=n)


ORDERED = [
    (1, 10, 7, "5", days(0)), (2, 10, 7, "6", days(1)),     # one product twice in an order
    (3, 11, 7, "1", days(0)),                               # billed 30 days later
    (4, 12, 7, "1", days(0)),                               # billed too late
    (5, 13, 7, "x", days(0)), (5, 14, 7, "9", days(2)),     # a correction names another order
    (6, None, 7, "1", days(0)), (7, 15, None, "1", days(0)),
]
BILLED = [
    (101, 1010, 7, "5", days(2)), (103, 1011, 7, "1", days(30)),
    (104, 1012, 7, "1", days(30) + dt.timedelta(microseconds=1)), (105, 1013, 7, "2", days(1)),
    (106, 9999, 7, "1", days(0)),                           # its invoice is missing
    (107, 1015, None, "1", days(0)),
]
MATCHES = {
    (1, 101, 10, 7, 5, 5), (2, 101, 10, 7, 6, 5), (3, 103, 11, 7, 1, 1), (4, None, 12, 7, 1, None), (None, 104, 12, 7, None, 1),
    (5, None, 14, 7, 9, None), (None, 105, 13, 7, None, 2), (6, None, None, 7, 1, None), (None, 106, None, 7, None, 1),
    (7, None, 15, None, 1, None), (None, 107, 15, None, None, 1),
}


def run(spark, scratch, deliveries):
    """Streams the deliveries one after the other, each with a fresh start from the checkpoint."""
    invoices = spark.createDataFrame([(1000 + n, n) for n in range(10, 16)], "invoice_id long, order_id long")
    for ordered, billed in deliveries:
        streams = []
        for name, rows, schema in (("ordered", ordered, ORDER_LINE), ("billed", billed, INVOICE_LINE)):
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/{name}")
            streams.append(spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/{name}"))
        match_lines(*streams, invoices, f"{scratch}/sink", f"{scratch}/checkpoint")
    return matches(spark, f"{scratch}/sink")


def found(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_matches_in_one_delivery(spark, scratch):
    assert found(run(spark, scratch, [(ORDERED, BILLED)])) == MATCHES


def test_matches_do_not_depend_on_arrival(spark, scratch):
    # Corrections and bills come first or late, and some rows come again.
    cuts = [(ORDERED[5:], BILLED[3:]), (ORDERED[:2], []), (ORDERED[1:5], BILLED[:4])]
    assert found(run(spark, scratch, cuts)) == MATCHES


def test_a_correction_strikes_out_the_match_with_the_old_order(spark, scratch):
    before, after = (5, 13, 7, "1", days(0)), (5, 14, 7, "1", days(1))
    assert found(run(spark, scratch, [([before], BILLED[3:4])])) == {(5, 105, 13, 7, 1, 2)}
    assert found(run(spark, scratch, [([after], [])])) == {(5, None, 14, 7, 1, None), (None, 105, 13, 7, None, 2)}


def test_a_line_is_unmatched_only_once_no_partner_can_come(spark, scratch):
    run(spark, scratch, [(ORDERED[3:4] + ORDERED[:1], BILLED[:1])])
    early, late = (found(matches(spark, f"{scratch}/sink", days(n))) for n in (30, 31))
    assert early == {(1, 101, 10, 7, 5, 5)}
    assert late == early | {(4, None, 12, 7, 1, None)}
