"""Sales report jobs over ``retail_orders``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basalt.functions.dates import format_day_month_year, parse_report_date
from basalt.operators.sales import (exclude_status, quantity_trend, shipped_dash_dates, status_contains,
                                    trailing_revenue, validate_sales, weekly_quantity)
from basalt.sources.files import read_csv
from basalt.sources.tables import RETAIL_ORDERS, load


def read_sales_csv(spark: SparkSession, path: str) -> DataFrame:
    """The sales report exported as CSV (header line skipped), typed by the declared schema."""
    return read_csv(spark, path, RETAIL_ORDERS)


def trailing_category_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Three-day trailing revenue per category and day, cancelled and pending lines excluded.

    Rows are sorted by date, then category, ready for a single-file CSV report.
    """
    return trailing_revenue_report(load(spark, root, "retail_orders"))


def trailing_revenue_report(report: DataFrame) -> DataFrame:
    """The trailing-revenue report from raw report rows (Parquet or CSV)."""
    raw = report.select("order_date", "status", "category", "amount")
    kept = (exclude_status(raw, "status")
            .withColumn("d", parse_report_date(F.col("order_date")))
            .filter(F.col("d").isNotNull() & F.col("amount").isNotNull()))
    rev = trailing_revenue(kept, "d", "category", "amount", days=3)
    return (rev.orderBy("report_date", "category")
            .select(format_day_month_year(F.col("report_date")).alias("report_date"),
                    "category", "revenue"))


def weekly_sku_quantity(spark: SparkSession, root: str) -> DataFrame:
    """Shipped quantity per SKU for the week before each Monday, sorted by Monday and SKU."""
    raw = load(spark, root, "retail_orders").select("order_date", "status", "sku", "qty")
    shipped = shipped_dash_dates(status_contains(raw, "status", "shipped"), "order_date")
    return weekly_quantity(shipped, "_d", "sku", "qty").orderBy("report_date", "sku")


def sku_four_week_trend(spark: SparkSession, root: str) -> DataFrame:
    """Every Monday, each SKU's shipped quantity over four weeks beside that of the four weeks before."""
    raw = load(spark, root, "retail_orders").select("order_date", "status", "sku", "qty", "order_id")
    shipped = shipped_dash_dates(status_contains(raw, "status", "shipped"), "order_date")
    return quantity_trend(shipped, "_d", "sku", "qty", "order_id", weeks=4).orderBy("report_date", "sku")


def sales_report_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the raw report that cannot be typed, each with the rule it failed."""
    return validate_sales(load(spark, root, "retail_orders"))[1]


def sales_report_validation(spark: SparkSession, root: str) -> DataFrame:
    """The typed report: one row per ``row_index`` among rows that type cleanly."""
    return validate_sales(load(spark, root, "retail_orders"))[0]


# Reference SQL.  Dates are rebuilt from their digits; a calendar of every day
# from the first sale to two days past the last is joined to the sales by range.
_PARSED_DATE = """
    CASE
      WHEN regexp_matches(order_date, '^[0-9]{1,2}-[0-9]{1,2}-[0-9]{2}$') THEN
        try_strptime(printf('%04d-%02d-%02d',
          CASE WHEN CAST(split_part(order_date, '-', 3) AS INT) >= 69
               THEN 1900 ELSE 2000 END + CAST(split_part(order_date, '-', 3) AS INT),
          CAST(split_part(order_date, '-', 1) AS INT),
          CAST(split_part(order_date, '-', 2) AS INT)), '%Y-%m-%d')::DATE
      WHEN regexp_matches(order_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN
        try_strptime(printf('%04d-%02d-%02d',
          CAST(split_part(order_date, '/', 3) AS INT),
          CAST(split_part(order_date, '/', 1) AS INT),
          CAST(split_part(order_date, '/', 2) AS INT)), '%Y-%m-%d')::DATE
    END"""

TRAILING_CATEGORY_REVENUE_SQL = f"""
WITH sales AS (
  SELECT {_PARSED_DATE} AS d, category, CAST(amount AS DECIMAL(18,2)) AS amount
  FROM retail_orders
  WHERE status IS NULL OR lower(status) NOT IN ('cancelled', 'pending')
), kept AS (SELECT * FROM sales WHERE d IS NOT NULL AND amount IS NOT NULL),
cal AS (
  SELECT CAST(unnest(generate_series(min(d), max(d) + INTERVAL 2 DAY, INTERVAL 1 DAY)) AS DATE) AS rd
  FROM kept
)
SELECT strftime(cal.rd, '%d/%m/%Y') AS report_date, kept.category,
       CAST(sum(kept.amount) AS DECIMAL(18,2)) AS revenue
FROM cal JOIN kept ON kept.d BETWEEN cal.rd - INTERVAL 2 DAY AND cal.rd
GROUP BY cal.rd, kept.category
"""

_SHIPPED = """
WITH shipped AS (
  SELECT try_strptime(printf('%04d-%02d-%02d',
           2000 + CAST(split_part(order_date, '-', 3) AS INT),
           CAST(split_part(order_date, '-', 1) AS INT),
           CAST(split_part(order_date, '-', 2) AS INT)), '%Y-%m-%d')::DATE AS d, sku, qty, order_id
  FROM retail_orders
  WHERE lower(status) LIKE '%shipped%'
    AND regexp_matches(order_date, '^[0-9]{1,2}-[0-9]{1,2}-[0-9]{2}$')
), kept AS (SELECT * FROM shipped WHERE d IS NOT NULL),
mondays AS (
  SELECT CAST(unnest(generate_series(
           min(d) + CAST((7 - isodow(min(d)) + 1) % 7 AS INT) * INTERVAL 1 DAY,
           max(d) + INTERVAL 7 DAY, INTERVAL 7 DAY)) AS DATE) AS monday
  FROM kept
)
"""

WEEKLY_SKU_QUANTITY_SQL = f"""{_SHIPPED}SELECT m.monday AS report_date, k.sku, CAST(sum(k.qty) AS BIGINT) AS total_quantity
FROM mondays m JOIN kept k ON k.d >= m.monday - INTERVAL 7 DAY AND k.d < m.monday
GROUP BY m.monday, k.sku
"""

SKU_FOUR_WEEK_TREND_SQL = f"""{_SHIPPED}
SELECT m.monday AS report_date, k.sku,
       CAST(coalesce(sum(k.qty) FILTER (k.d >= m.monday - INTERVAL 28 DAY), 0) AS BIGINT) AS quantity,
       CAST(coalesce(sum(k.qty) FILTER (k.d < m.monday - INTERVAL 28 DAY), 0) AS BIGINT) AS previous_quantity,
       count(DISTINCT k.order_id) FILTER (k.d >= m.monday - INTERVAL 28 DAY) AS orders
FROM mondays m JOIN kept k ON k.d >= m.monday - INTERVAL 56 DAY AND k.d < m.monday
GROUP BY m.monday, k.sku
"""

SALES_REPORT_VALIDATION_SQL = f"""
WITH typed AS (
  SELECT row_index, order_id, {_PARSED_DATE} AS order_date, status, sku, category, qty,
         CAST(amount AS DECIMAL(18,2)) AS amount
  FROM retail_orders
)
SELECT DISTINCT ON (row_index) * FROM typed
WHERE order_date IS NOT NULL AND qty IS NOT NULL AND amount IS NOT NULL
"""
