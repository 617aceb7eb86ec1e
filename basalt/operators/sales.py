"""Sales report operators: typing, trailing revenue and weekly quantities."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basalt.functions.dates import parse_dash_short_year, parse_report_date

MONEY = "decimal(18,2)"


def exclude_status(df: DataFrame, col: str, excluded=("cancelled", "pending")) -> DataFrame:
    """Drop rows whose lower-cased (untrimmed) status equals an excluded word.

    A NULL status is kept; `` Cancelled`` (leading space) or ``Pending - ...``
    do not equal the word and are kept too.
    """
    c = F.lower(F.col(col))
    return df.filter(c.isNull() | ~c.isin(*excluded))


def status_contains(df: DataFrame, col: str, word: str) -> DataFrame:
    """Keep rows whose lower-cased status contains ``word``; NULL is dropped."""
    return df.filter(F.lower(F.col(col)).contains(word))


def trailing_revenue(sales: DataFrame, date: str, key: str, amount: str, days: int = 3) -> DataFrame:
    """Revenue per key over ``[d - days + 1, d]`` for every date that any sale reaches.

    Each day's total is computed first (one partial/final aggregation on
    ``(key, date)``), then fanned out to the ``days`` report dates it counts
    towards and summed again.  The second aggregation works on one row per
    key and day, so it stays small however large the input grows.  Dates with
    no sales inside the window of a recent sale appear; dates no sale reaches
    do not.
    """
    daily = (sales.groupBy(F.col(key).alias("key"), F.col(date).alias("d"))
             .agg(F.sum(F.col(amount).cast(MONEY)).alias("day_total")))
    fanned = daily.select(
        "key", "day_total",
        F.explode(F.sequence(F.col("d"), F.date_add(F.col("d"), days - 1))).alias("report_date"))
    return (fanned.groupBy("report_date", "key")
            .agg(F.sum("day_total").cast(MONEY).alias("revenue"))
            .withColumnRenamed("key", key))


def weekly_quantity(sales: DataFrame, date: str, sku: str, qty: str) -> DataFrame:
    """Quantity per SKU for the seven days before each Monday.

    ``next_day(d, 'Mon')`` is the first Monday strictly after ``d``, which is
    exactly the report date whose window ``[Monday - 7, Monday)`` holds ``d``;
    the range join to a calendar becomes one grouped aggregation.
    """
    return (sales.groupBy(F.next_day(F.col(date), "Mon").alias("report_date"), F.col(sku))
            .agg(F.sum(F.col(qty).cast("bigint")).alias("total_quantity")))


def quantity_trend(sales: DataFrame, date: str, sku: str, qty: str, order: str, weeks: int = 4) -> DataFrame:
    """Every Monday, each SKU's quantity and orders over the last ``weeks`` weeks, and its quantity over as many before.

    Sales are summed once per SKU and week; every report adds up the weeks in its window.
    An order with lines in several weeks counts once per report: each of its weeks stands
    for the reports up to the one that the order's next week reaches.  The weekly figures of
    a SKU, few however much it sells, are then brought together and spread over the reports.
    A missing quantity adds nothing.  Reports end with the first Monday after the latest sale.
    """
    week = F.next_day(F.col(date), "Mon")
    last = sales.agg(F.max(week)).first()[0]
    rows = sales.select(F.col(sku).alias("sku"), week.alias("week"), F.col(order).alias("order"), F.col(qty).cast("bigint").alias("qty"))
    sums = rows.groupBy("sku", "week").agg(F.coalesce(F.sum("qty"), F.lit(0)).alias("qty"))
    until = F.lead("week").over(Window.partitionBy("sku", "order").orderBy("week"))
    span = F.least(F.lit(weeks), F.coalesce((F.datediff(until, "week") / 7).cast("int"), F.lit(weeks)))
    # A further line in the same week reaches no report of its own.
    placed = rows.where("order is not null").select("sku", "week", span.alias("span")).where("span > 0")
    placed = placed.groupBy("sku", "week", "span").agg(F.count("*").alias("orders"))
    none = F.lit(0).cast("bigint")
    parts = (sums.select("sku", "week", "qty", none.alias("orders"), F.lit(2 * weeks).alias("span"))
             .unionByName(placed.select("sku", "week", none.alias("qty"), "orders", "span")).repartition("sku"))
    parts = parts.withColumn("ago", F.explode(F.sequence(F.lit(0), F.col("span") - 1))).withColumn("report_date", F.date_add("week", F.col("ago") * 7))
    recent = F.col("ago") < weeks
    return (parts.where(F.col("report_date") <= F.lit(last)).groupBy("report_date", "sku")
            .agg(F.sum(F.when(recent, F.col("qty")).otherwise(0)).alias("quantity"),
                 F.sum(F.when(recent, 0).otherwise(F.col("qty"))).alias("previous_quantity"), F.sum("orders").alias("orders"))
            .withColumnRenamed("sku", sku))


def validate_sales(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Type the raw report; return ``(typed, quarantine)``.

    A row is valid when its date parses and qty and amount are present.  Rows
    exported twice share ``row_index`` and are collapsed to one.  The
    quarantine keeps every rejected input row with the first rule it failed.
    """
    parsed = raw.withColumn("_date", parse_report_date(F.col("order_date")))
    reason = (F.when(F.col("_date").isNull(), F.lit("bad_order_date"))
              .when(F.col("qty").isNull(), F.lit("missing_qty"))
              .when(F.col("amount").isNull(), F.lit("missing_amount")))
    flagged = parsed.withColumn("_reason", reason)
    typed = (flagged.filter(F.col("_reason").isNull())
             .select("row_index", "order_id", F.col("_date").alias("order_date"), "status", "sku",
                     "category", "qty", F.col("amount").cast(MONEY).alias("amount"))
             .dropDuplicates(["row_index"]))
    quarantine = (flagged.filter(F.col("_reason").isNotNull())
                  .drop("_date").withColumnRenamed("_reason", "reason"))
    return typed, quarantine


def shipped_dash_dates(df: DataFrame, col: str) -> DataFrame:
    """Rows whose date is in the dash form, parsed with every year in 20yy."""
    return df.withColumn("_d", parse_dash_short_year(F.col(col), pivot=False)).filter(F.col("_d").isNotNull())


def calendar_join(sales: DataFrame, date: str, every: int = 7, lookback: int = 7,
                  anchor_weekday: str = "Mon") -> DataFrame:
    """Pair each row with every report date ``r`` of a calendar for which ``r - lookback <= d < r``.

    The calendar starts at the first ``anchor_weekday`` on or after the earliest
    date (one scalar) and steps by ``every`` days up to the latest date plus
    ``lookback``.  Instead of a range join against the calendar (a nested
    loop), each row generates its own matching report dates with
    ``sequence``, so the join is a per-row expansion.  Adds ``report_date``.
    """
    first = sales.agg(F.min(date)).first()[0]
    if first is None:
        return sales.withColumn("report_date", F.lit(None).cast("date"))
    anchor = sales.sparkSession.range(1).select(
        F.next_day(F.date_sub(F.lit(first), 1), anchor_weekday).alias("a")).first()[0]
    a, d = F.lit(anchor), F.col(date)
    # report dates r = a + k * every with d < r <= d + lookback
    k_lo = F.floor(F.datediff(d, a) / F.lit(every)) + 1
    k_hi = F.floor((F.datediff(d, a) + F.lit(lookback)) / F.lit(every))
    ks = F.when(k_hi >= F.greatest(k_lo, F.lit(0)), F.sequence(F.greatest(k_lo, F.lit(0)), k_hi))
    return (sales.withColumn("_k", F.explode(ks))
            .withColumn("report_date", F.date_add(a, (F.col("_k") * every).cast("int"))).drop("_k"))
