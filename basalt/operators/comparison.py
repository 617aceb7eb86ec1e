"""Differences between two versions of a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Ranges of key hashes whose checksums are compared first; the differing ones fit in a broadcast.
RANGES = 1 << 16


def _parts(schema: T.StructType, columns: list[str]) -> list[Column]:
    """What to hash of each column of ``row``: hashes pass over nulls, so these get a flag, and nested values are spelled out."""
    exact = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    parts = []
    for name in columns:
        value = F.col("row").getField(name)
        nested = isinstance(schema[name].dataType, (T.ArrayType, T.StructType))
        parts += [F.to_json(F.struct(value), exact) if nested else value, value.isNull()]
    return parts


def _brief(schema: T.StructType, key: list[str]) -> Column:
    """``row`` with a hash for each text outside the key: a task that counts equal rows holds many of them."""
    def cell(name: str) -> Column:
        value = F.col("row").getField(name)
        text = isinstance(schema[name].dataType, (T.StringType, T.BinaryType)) and name not in key
        return (F.when(value.isNotNull(), F.xxhash64(value)) if text else value).alias(name)
    return F.struct(*map(cell, schema.names))


def _signed(digest: Column, sign: Column) -> Column:
    return F.sum(digest.cast("decimal(20,0)") * sign)


def compare_tables(earlier: DataFrame, later: DataFrame, key: list[str], ranges: int = RANGES) -> DataFrame:
    """The keys whose rows differ between two tables with the same columns.

    Both tables are summed up per range of key hashes, and only ranges whose checksums
    differ are compared row by row, so tables that hardly differ are hardly shuffled.
    Output: the key; ``change`` (``added``, ``removed``, ``changed`` or, if only the number
    of equal rows differs, ``copies``); ``changed_columns``, sorted; ``earlier_copies`` and
    ``later_copies``, the key's rows on each side.

    Nulls are equal, in keys too.  Where a key has several different rows, a column has
    changed if its values in the rows of one side alone do not match those of the other.
    Maps can't be compared.
    """
    if sorted(earlier.columns) != sorted(later.columns):
        raise ValueError("the tables must have the same columns")
    columns = earlier.columns
    rest = sorted(c for c in columns if c not in key)
    both = earlier.select(F.struct(*columns).alias("row"), F.lit(1).alias("old"), F.lit(0).alias("new")).unionByName(
        later.select(F.struct(*columns).alias("row"), F.lit(0).alias("old"), F.lit(1).alias("new")))
    both = both.withColumn("range", F.pmod(F.xxhash64(*_parts(earlier.schema, key)), F.lit(ranges)))
    side = F.col("new") - F.col("old")
    whole = _parts(earlier.schema, columns)
    sums = [_signed(F.xxhash64(*whole), side).alias("long"), _signed(F.hash(*whole), side).alias("short")]
    differing = both.groupBy("range").agg(*sums, F.sum(side).alias("rows")).where("long != 0 or short != 0 or rows != 0").select("range")
    rows = both.join(F.broadcast(differing), "range").select(_brief(earlier.schema, key).alias("row"), "old", "new").groupBy("row").agg(F.sum("old").alias("old"), F.sum("new").alias("new"))

    lone = F.when(F.col("new") == 0, -1).when(F.col("old") == 0, 1).otherwise(0)
    moved = [_signed(F.xxhash64(*_parts(earlier.schema, [c])), lone).alias(f"moved_{i}") for i, c in enumerate(rest)]
    keys = rows.groupBy(*[F.col("row").getField(k).alias(k) for k in key]).agg(
        F.sum("old").alias("earlier_copies"), F.sum("new").alias("later_copies"), F.max(lone != 0).alias("differ"),
        F.max(F.col("old") != F.col("new")).alias("uneven"), *moved)
    change = (F.when(F.col("earlier_copies") == 0, "added").when(F.col("later_copies") == 0, "removed")
              .when(F.col("differ"), "changed").when(F.col("uneven"), "copies"))
    names = F.array_compact(F.array(*[F.when(F.col(f"moved_{i}") != 0, F.lit(c)) for i, c in enumerate(rest)]).cast("array<string>"))
    return (keys.withColumn("change", change).where("change is not null")
            .select(*key, "change", F.when(F.col("change") == "changed", names).otherwise(F.array().cast("array<string>")).alias("changed_columns"), "earlier_copies", "later_copies"))
