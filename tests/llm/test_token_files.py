"""Token files: rows without an id are spread over files, and sizes are stored."""

import os

from basalt.llm import token_files


def test_rows_without_an_id_are_spread_and_counted(spark, tmp_path):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = [(None, f"text number {i} " * (i % 7)) for i in range(3000)] + [(7, "same"), (7, "same"), (7, None), (-2, "")]
    path = str(tmp_path / "ids")
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")  # these few rows would be put into one file
    try:
        token_files.write_token_files(spark.createDataFrame(docs, "doc_id long, text string").repartition(8), tokenizer, 2, path)
    finally:
        spark.conf.set(coalesce, "true")
    stored = token_files.read_token_files(spark, path)
    assert stored.where("doc_id is null").select("part").distinct().count() > 1
    assert stored.where("size != size(ids)").count() == 0
    index = sorted(token_files.token_index(spark, path).collect(), key=lambda r: r.start)
    at = 0
    for row in index:
        assert row.start == at
        at += row.n_tokens
    assert len(index) == len(docs) and [r.doc_id for r in index[-4:]] == [-2, 7, 7, 7]
