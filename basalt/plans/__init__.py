"""End-to-end jobs.  Each public job takes ``(spark, root)`` where ``root`` is the
folder holding the input tables, and returns the result DataFrame.  Reference
SQL (DuckDB dialect, over views named like the tables) sits beside a job where
SQL can state its result; the tests compare the two.
"""
