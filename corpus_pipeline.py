"""From raw documents to token ids: five stages, each of which works on what the one before it kept.

``run`` writes every stage's result as Parquet to the folder that spark.checkpoint.dir
names, so a lost executor costs at most one stage.  All stages but the last return the
columns of their input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basalt.llm import byte_bpe, decontaminate, line_dedup, quality, shingle_join
from basalt.llm.jobs import tokenizer_file
from basalt.llm.tables import unused
from basalt.session import work_folder
from basalt.sources.tables import load


def select_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the documents that the quality model selects; it is trained on the labelled ones."""
    graded = quality.grade_documents(docs, quality.train(docs, quality.graded(load(spark, root, "labels"))))
    return graded.where(F.col(graded.columns[-1]).getField("selected")).select(*(F.col(f"`{c}`") for c in docs.columns))


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages that an earlier document holds; documents of nothing else go.

    ``n_chars`` follows the text where there is such a column.
    """
    rows, total, removed = line_dedup.remove_repeats(docs, work_folder(spark, "lines"))
    rows = rows.where((F.col(removed) == 0) | (F.col(removed) < F.col(total)))
    if "n_chars" in docs.columns:
        rows = rows.withColumn("n_chars", F.when(F.col(removed) == 0, F.col("n_chars")).otherwise(F.length("text")))
    return rows.select(*(F.col(f"`{c}`") for c in docs.columns))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates.

    Rows that share a doc_id count as one document; rows without one all stay.
    """
    groups = shingle_join.near_duplicates(docs, work_folder(spark, "shingles"))
    name = unused(docs, "kept_id")
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias(name))
    named = docs.join(kept.hint("merge"), docs["doc_id"] == kept[name], "left_semi").dropDuplicates(["doc_id"])
    return named.union(docs.where(docs["doc_id"].isNull()))


def remove_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents of which a twentieth or more occurs in benchmark items."""
    found = decontaminate.contamination(docs, load(spark, root, "benchmark")).where("contaminated")
    id_, key = unused(docs, "found_id"), unused(docs, "found_key")
    found = found.select(F.col("doc_id").alias(id_), F.col("text_key").alias(key))
    return docs.join(found.hint("merge"), docs["doc_id"].eqNullSafe(found[id_]) & (F.xxhash64(docs["text"]) == found[key]), "left_anti")


def encode_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document, and digests of them and of the text decoded again."""
    trips = byte_bpe.round_trip(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return byte_bpe.digests(trips, "ids")


STAGES = [
    ("quality", select_quality),
    ("line_dedup", remove_repeated_passages),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the last one's rows."""
    folder = work_folder(spark, "corpus")
    docs = load(spark, root, "documents")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
