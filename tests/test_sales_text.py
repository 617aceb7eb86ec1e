import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from basalt.functions.dates import parse_report_date
from basalt.operators.sales import exclude_status, trailing_revenue, validate_sales, weekly_quantity
from basalt.operators.words import initial_letter_counts


def test_report_dates(spark):
    rows = [("04-05-22",), ("4-5-22",), ("12-31-99",), ("01-02-68",), ("02-30-22",), ("04/05/2022",),
            ("4/5/2022",), ("N/A",), ("",), (None,), ("2022-04-05",), ("04-05-2022",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(parse_report_date(F.col("s"))).collect()]
    d = dt.date
    assert got == [d(2022, 4, 5), d(2022, 4, 5), d(1999, 12, 31), d(2068, 1, 2), None, d(2022, 4, 5),
                   d(2022, 4, 5), None, None, None, None, None]


def test_status_exclusion_is_exact_and_untrimmed(spark):
    rows = [("Cancelled",), (" Cancelled",), ("PENDING",), ("Pending - Waiting",), (None,), ("Shipped",)]
    kept = exclude_status(spark.createDataFrame(rows, "status string"), "status")
    assert sorted(r[0] or "" for r in kept.collect()) == ["", " Cancelled", "Pending - Waiting", "Shipped"]


def test_trailing_revenue_fills_gaps_and_runs_past_the_end(spark):
    d = dt.date
    rows = [(d(2022, 4, 1), "A", 10.0), (d(2022, 4, 1), "A", 0.05), (d(2022, 4, 5), "A", 1.0),
            (d(2022, 4, 2), None, 2.0)]
    df = spark.createDataFrame(rows, "d date, category string, amount double")
    got = {(r.report_date, r.category): r.revenue for r in trailing_revenue(df, "d", "category", "amount").collect()}
    assert got[(d(2022, 4, 1), "A")] == Decimal("10.05")
    assert got[(d(2022, 4, 3), "A")] == Decimal("10.05")
    assert (d(2022, 4, 4), "A") not in got
    assert got[(d(2022, 4, 7), "A")] == Decimal("1.00")
    assert got[(d(2022, 4, 4), None)] == Decimal("2.00")
    assert len(got) == 9


def test_weekly_monday_sale_goes_to_next_monday(spark):
    d = dt.date
    rows = [(d(2022, 4, 4), "S", 1), (d(2022, 4, 3), "S", 2), (d(2022, 4, 10), "S", None)]  # Mon, Sun, Sun
    got = sorted(tuple(r) for r in weekly_quantity(spark.createDataFrame(rows, "d date, sku string, qty int"),
                                                    "d", "sku", "qty").collect())
    assert got == [(d(2022, 4, 4), "S", 2), (d(2022, 4, 11), "S", 1)]


def test_validation_collapses_copies_and_quarantines(spark, root):
    from basalt.sources.tables import RETAIL_ORDERS
    base = {f.name: None for f in RETAIL_ORDERS.fields}

    def row(i, date, qty, amount):
        r = dict(base, row_index=i, order_date=date, qty=qty, amount=amount, sku="S")
        return tuple(r[f.name] for f in RETAIL_ORDERS.fields)
    rows = [row(1, "04-05-22", 1, 2.5), row(1, "04-05-22", 1, 2.5), row(2, "bad", 1, 1.0),
            row(3, "04/05/2022", None, 1.0), row(4, "4-5-22", 1, None)]
    typed, bad = validate_sales(spark.createDataFrame(rows, RETAIL_ORDERS))
    assert [r.row_index for r in typed.collect()] == [1]
    assert sorted((r.row_index, r.reason) for r in bad.collect()) == [
        (2, "bad_order_date"), (3, "missing_qty"), (4, "missing_amount")]


def test_initial_letters(spark):
    # made-up lines
    rows = [("It's a café, 4ever Über"),  ("  \tAlpha-beta gamma"), (""), ("ssss s")]
    df = spark.createDataFrame([(r,) for r in rows], "line string")
    got = [tuple(r) for r in initial_letter_counts(df, "line").collect()]
    # words: It s a caf ever ber Alpha beta gamma ssss s
    assert got == [("a", 2), ("g", 1), ("c", 1), ("s", 3)]
