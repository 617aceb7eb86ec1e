"""basalt: analytics jobs for sales reports, baskets, trips, card fraud and price
ticks, written as Spark DataFrame, spark.ml and Structured Streaming code.

Layout:
    sources/    readers and writers (Parquet tables, text, CSV, stream replay)
    functions/  Column-expression helpers (dates, geometry, quantiles)
    operators/  DataFrame -> DataFrame building blocks
    plans/      end-to-end jobs over a folder of tables, one function per job
    streaming/  Structured Streaming jobs
"""

__all__ = ["session"]
