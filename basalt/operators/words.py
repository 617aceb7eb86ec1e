"""Word statistics over lines of text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The letters the initial-letter report covers, in report order.
REPORT_LETTERS = ["a", "f", "j", "g", "h", "c", "m", "u", "s"]

# First letter of every word, where a word is a maximal run of ASCII letters.
_WORD_INITIAL = r"(?<![A-Za-z])[A-Za-z]"


def initial_letter_counts(lines: DataFrame, text: str, letters=REPORT_LETTERS) -> DataFrame:
    """Count words by lower-cased first letter, for ``letters`` only.

    Only each word's first character is extracted, so a line of thousands of
    words becomes one short array; counting is a partial/final aggregation
    over at most ``len(letters)`` keys.  Rows come out in the order of
    ``letters``; letters with no words are omitted.
    """
    initials = lines.select(F.explode(F.regexp_extract_all(F.col(text), F.lit(_WORD_INITIAL), 0)).alias("c"))
    picked = initials.select(F.lower("c").alias("letter")).filter(F.col("letter").isin(*letters))
    order = F.array(*[F.lit(x) for x in letters])
    return (picked.groupBy("letter").agg(F.count("*").alias("word_count"))
            .orderBy(F.array_position(order, F.col("letter"))))
