"""Parsing of the sales report's hand-typed dates.

The report mixes ``M-d-yy`` (one or two digits for month and day) with
``M/d/yyyy``.  Two-digit years follow the common POSIX pivot: 00-68 are
2000-2068 and 69-99 are 1969-1999.  Everything is a native expression, so
parsing stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DASH_SHORT_YEAR = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{2}$"
SLASH_LONG_YEAR = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def parse_dash_short_year(text: Column, pivot: bool = True) -> Column:
    """``M-d-yy`` to a date, or NULL.  With ``pivot`` years 69-99 mean 19yy, else 20yy."""
    parsed = F.when(text.rlike(DASH_SHORT_YEAR), F.try_to_date(text, "M-d-yy"))
    if not pivot:
        return parsed
    return F.when(F.year(parsed) >= 2069, F.add_months(parsed, -1200)).otherwise(parsed)


def parse_slash_long_year(text: Column) -> Column:
    """``M/d/yyyy`` to a date, or NULL."""
    return F.when(text.rlike(SLASH_LONG_YEAR), F.try_to_date(text, "M/d/yyyy"))


def parse_report_date(text: Column) -> Column:
    """The dash form first, then the slash form; NULL when neither fits."""
    return F.coalesce(parse_dash_short_year(text), parse_slash_long_year(text))


def format_day_month_year(d: Column) -> Column:
    return F.date_format(d, "dd/MM/yyyy")
