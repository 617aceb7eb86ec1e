"""Text corpus jobs over ``corpus_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basalt.operators.words import REPORT_LETTERS, initial_letter_counts
from basalt.sources.tables import load


def initial_letter_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Words per lower-cased first letter for the report letters, in report order."""
    lines = load(spark, root, "corpus_lines").select("line")
    return initial_letter_counts(lines, "line", REPORT_LETTERS)


INITIAL_LETTER_WORD_COUNT_SQL = """
WITH words AS (SELECT unnest(regexp_extract_all(line, '[A-Za-z]+')) AS w FROM corpus_lines)
SELECT lower(left(w, 1)) AS letter, count(*) AS word_count FROM words
WHERE lower(left(w, 1)) IN ('a', 'f', 'j', 'g', 'h', 'c', 'm', 'u', 's')
GROUP BY 1
"""
