"""Jobs on the text tables: each takes a session and the folder of ``<table>.parquet`` inputs.

Vocabulary files are found in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_folder
from ..sources.tables import load
from . import byte_bpe, collocations, decontaminate, line_dedup, quality, shingle_join, simhash, token_counts, token_files, top_k, url_rules, warc_zstd

TOKEN_LIMIT = 4096
END_ID = 2
# Host, path and verdict; the longest that fits a URL decides.
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
ARCHIVE_DATE = "2024-01-01T00:00:00Z"


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_grades(spark: SparkSession, root: str) -> DataFrame:
    """Expected quality grade of every document, the probability that it is good, and whether it is selected."""
    docs = load(spark, root, "documents").select("doc_id", "text")
    model = quality.train(docs, quality.graded(load(spark, root, "labels")))
    return quality.grade_documents(docs, model).select("doc_id", F.col("grade.expected").alias("expected_grade"), F.col("grade.good").alias("p_good"), F.col("grade.selected").alias("selected"))


def document_token_index(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents' token ids to ORC files, then tell where each document lies in them."""
    path = work_folder(spark, "tokens")
    token_files.write_token_files(load(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"), END_ID, path)
    return token_files.token_index(spark, path)


def document_line_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that an earlier one holds, and the number of lines before and removed."""
    docs = load(spark, root, "documents").select("doc_id", "text")
    rows, total, removed = line_dedup.remove_repeats(docs, work_folder(spark, "lines"))
    return rows.select("doc_id", "text", F.col(total).alias("n_lines"), F.col(removed).alias("n_removed"))


def document_shingle_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose 4-word shingles have a Jaccard similarity of 0.85 or more."""
    return shingle_join.near_duplicates(load(spark, root, "documents"), work_folder(spark, "shingles"), size=4, percent=85)


def document_byte_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's byte-level token ids and of the text decoded from them."""
    return byte_bpe.digests(byte_bpe.round_trip(load(spark, root, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken")))


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages as WARC records, equal payloads once, and list the records read back."""
    folder = work_folder(spark, "warc")
    pages = load(spark, root, "pages")
    records = warc_zstd.find_revisits(pages, f"{folder}/shared")
    warc_zstd.write_archives(records, f"{folder}/archives", ARCHIVE_DATE, warc_zstd.train_dictionary(pages)).write.parquet(f"{folder}/written")
    written = spark.read.schema("archive string, records long").parquet(f"{folder}/written")
    # With a number of its own, Spark doesn't merge the short list of names into few tasks.
    return warc_zstd.read_archives(spark, written.repartition(max(1, written.count()), "archive"), with_payload=False).drop("payload", "url")


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds the context length."""
    return token_counts.count_tokens(load(spark, root, "documents"), tokenizer_file("piece_bpe_32k.model"), TOKEN_LIMIT)


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five vectors with the highest inner product for every 50th vector."""
    return top_k.top_k(load(spark, root, "embeddings"), every=50, k=5)


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return url_rules.judge_urls(load(spark, root, "pages"), URL_RULES)


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document occurs in benchmark items."""
    found = decontaminate.contamination(load(spark, root, "documents"), load(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")


def document_simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in at most four bits."""
    return simhash.near_duplicates(load(spark, root, "documents"), work_folder(spark, "simhash"))


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 strongest phrases of two or three words in every language."""
    return collocations.collocations(load(spark, root, "documents"), work_folder(spark, "phrases"))
