"""String helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WS_EDGES = r"^\s+|\s+$"
INTEGER_TEXT = r"^-?[0-9]+$"


def strip_ws(c: Column) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(c, WS_EDGES, "")


def integer_or_null(c: Column) -> Column:
    """Trimmed text of an optional minus sign and digits, as a bigint; otherwise NULL."""
    t = strip_ws(c)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("bigint"))
