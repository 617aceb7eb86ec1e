"""Text, delimited and CSV readers, and the matching writers.

Headerless record files are read as text and split with native functions so
that bad rows can be dropped or routed instead of failing a whole job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of a text file or folder of them: ``(value string)``."""
    return spark.read.text(path)


def read_records(spark: SparkSession, path: str, sep: str, columns: list[tuple[str, T.DataType]],
                 limit: int = -1, on_bad: str = "drop", null_text: str | None = "null") -> DataFrame:
    """Split headerless lines on the regex ``sep`` into typed columns.

    A line with the wrong number of fields, or a field that does not cast, is
    bad; ``on_bad="drop"`` removes it, ``"keep"`` keeps it with a ``_bad`` flag
    and ``"fail"`` raises on the first one when the result is computed.
    A field equal to ``null_text`` is NULL.
    """
    lines = spark.read.text(path)
    parts = F.split(F.col("value"), sep, limit)
    cols, ok = [], F.size(parts) == F.lit(len(columns))
    for i, (name, dtype) in enumerate(columns):
        raw = F.get(parts, i)
        if null_text is not None:
            raw = F.when(raw != F.lit(null_text), raw)
        if isinstance(dtype, T.StringType):
            val = raw
        else:
            val = raw.try_cast(dtype)
            ok = ok & (val.isNotNull() | raw.isNull())
        cols.append(val.alias(name))
    if on_bad == "fail":
        # The check sits in every column, so it runs whichever of them are read.
        return lines.select(*[F.when(ok, F.col("value")).otherwise(F.raise_error(F.lit("bad record"))).isNotNull().alias("_ok"), *cols]).select(
            *[F.when(F.col("_ok"), F.col(name)).alias(name) for name, _ in columns])
    typed = lines.select(*cols, ok.alias("_ok"))
    if on_bad == "drop":
        return typed.filter("_ok").drop("_ok")
    if on_bad == "keep":
        return typed.withColumn("_bad", ~F.col("_ok")).drop("_ok")
    raise ValueError(on_bad)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """CSV with a header line; typed by ``schema`` or, when none is given, all strings."""
    reader = (spark.read.option("header", True).option("escape", '"').option("mode", "PERMISSIVE")
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write to a new folder with a header; ``single_file`` is for small, already-aggregated reports."""
    out = df.coalesce(1) if single_file else df
    # Keep surrounding spaces: they are data (a status of " Cancelled" is not "Cancelled").
    (out.write.option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def records_text(df: DataFrame, sep: str = "\t", null_text: str = "null") -> Column:
    """One delimited text line per row, nulls written as ``null_text``."""
    return F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit(null_text)) for c in df.columns])


def write_records(df: DataFrame, path: str, sep: str = "\t", null_text: str = "null",
                  single_file: bool = False) -> None:
    """Write headerless delimited records to a new folder."""
    out = df.select(records_text(df, sep, null_text).alias("value"))
    if single_file:
        out = out.coalesce(1)
    out.write.text(path)
