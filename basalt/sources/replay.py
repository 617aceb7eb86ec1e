"""Replay a table as an ordered stream of files.

The feed table is written as ``files`` Parquet files holding consecutive
ranges of an ordering column, and the files' modification times are set in
that order.  Spark's file stream source takes the oldest files first, so with
``maxFilesPerTrigger`` the micro-batches arrive in the same order a message
queue would deliver them.  Useful for backfills and for testing stream jobs
without a broker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def data_files(spark: SparkSession, folder: str) -> list[str]:
    """Parquet data files directly under ``folder``, sorted by name."""
    fs, jpath = _fs(spark, folder)
    names = [s.getPath().toString() for s in fs.listStatus(jpath)]
    return sorted(n for n in names if n.rsplit("/", 1)[-1].startswith("part-"))


def write_ordered_log(feed: DataFrame, folder: str, order: str, files: int) -> list[str]:
    """Write ``feed`` as ``files`` range-ordered files and stamp their times in that order."""
    (feed.repartitionByRange(files, order).sortWithinPartitions(order)
     .write.mode("errorifexists").parquet(folder))
    spark = feed.sparkSession
    paths = data_files(spark, folder)
    fs, _ = _fs(spark, folder)
    jvm = spark.sparkContext._jvm
    base = 1_000_000_000_000
    for i, p in enumerate(paths):
        fs.setTimes(jvm.org.apache.hadoop.fs.Path(p), base + i * 1000, -1)
    return paths
