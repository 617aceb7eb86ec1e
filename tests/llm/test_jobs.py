"""Every job over whole tables, against plain Python or the tokenizer libraries."""

import base64
import hashlib
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest

from pyspark.sql import functions as F

from basalt.llm import decontaminate, jobs, warc_zstd
from basalt.sources.tables import load


def rows(df):
    return [tuple(r) for r in df.collect()]


def columns(spark, tables, name, *wanted):
    return [tuple(r) for r in load(spark, tables, name).select(*wanted).collect()]


def same(found, expected):
    key = lambda r: tuple((x is not None, x) for x in r)
    assert sorted(found, key=key) == sorted(expected, key=key)


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def test_token_index(spark, tables):
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(jobs.tokenizer_file("word_bpe_49k.json"))
    docs = sorted(columns(spark, tables, "documents", "doc_id", "text"), key=lambda r: (r[0] is not None, r[0], r[1] is not None, r[1]))
    expected, at = [], 0
    for doc_id, text in docs:
        ids = model.encode(text or "", add_special_tokens=False).ids + [jobs.END_ID]
        expected.append((doc_id, at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        at += len(ids)
    same(rows(jobs.document_token_index(spark, tables)), expected)


def test_shingle_groups(spark, tables):
    docs = columns(spark, tables, "documents", "doc_id", "text")
    sets = []
    for _, text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets.append({tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    holders = defaultdict(list)
    for i, s in enumerate(sets):
        for shingle in s:
            holders[shingle].append(i)
    root = list(range(len(docs)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, s in enumerate(sets):
        for j in {j for shingle in s for j in holders[shingle] if j < i}:
            if 100 * len(s & sets[j]) >= 85 * len(s | sets[j]):
                root[max(find(i), find(j))] = min(find(i), find(j))
    lowest = {}
    for i, (doc_id, _) in enumerate(docs):
        lowest[find(i)] = min(doc_id, lowest.get(find(i), doc_id))
    same(rows(jobs.document_shingle_groups(spark, tables).drop("n_links")), [(d, len(s), lowest[find(i)]) for i, ((d, _), s) in enumerate(zip(docs, sets))])


def test_byte_tokens(spark, tables):
    import tiktoken

    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    with open(jobs.tokenizer_file("byte_bpe_multi_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    model = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    digest = lambda x: hashlib.sha256(x).hexdigest()
    expected = []
    for doc_id, text in columns(spark, tables, "documents", "doc_id", "text"):
        ids = model.encode_ordinary(text or "")
        expected.append((doc_id, len(ids), digest(",".join(map(str, ids)).encode()), digest((text or "").encode())))
    same(rows(jobs.document_byte_tokens(spark, tables)), expected)


def test_token_counts(spark, tables):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=jobs.tokenizer_file("piece_bpe_32k.model"))
    expected = [(d, len((t or "").encode()), n := len(model.encode(t or "")), n > jobs.TOKEN_LIMIT) for d, t in columns(spark, tables, "documents", "doc_id", "text")]
    same(rows(jobs.document_token_counts(spark, tables)), expected)


def test_page_archives(spark, tables):
    pages = [(p, (h or "").encode()) for p, h in columns(spark, tables, "pages", "page_id", "html")]
    holder = {}
    for page, html in pages:
        holder[html] = max(page, holder.get(html, page))
    digest = lambda x: base64.b32encode(hashlib.sha1(x).digest()).decode()
    expected = [(p, len(h), digest(h), "response" if holder[h] == p else "revisit", None if holder[h] == p else holder[h]) for p, h in pages]
    same(rows(jobs.page_archives(spark, tables)), expected)


def test_nearest_embeddings(spark, tables):
    vectors = []
    for vec_id, v in columns(spark, tables, "embeddings", "vec_id", "embedding"):
        if vec_id is not None and v is not None and all(x is not None and np.isfinite(x) for x in v):
            vectors.append((vec_id, np.floor(256 * np.array(v, np.float64)).astype(np.int64)))
    expected = []
    for query, q in vectors:
        if query % 50 == 0:
            scored = sorted((-int(q @ v), i) for i, v in vectors if i != query and len(v) == len(q))[:5]
            expected += [(query, rank, i, -s) for rank, (s, i) in enumerate(scored, 1)]
    assert len(expected) == 50
    same(rows(jobs.nearest_embeddings(spark, tables)), expected)


def test_page_url_verdicts(spark, tables):
    expected = []
    for page, url in columns(spark, tables, "pages", "page_id", "url"):
        rest = (url or "").partition("://")[2]
        host = lower(re.match("[^/?#]*", rest)[0])
        path = re.match("[^?#]*", rest[len(host):])[0]
        fits = [(len(h + p), h + p, v) for h, p, v in jobs.URL_RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
        _, rule, verdict = max(fits, default=(0, None, "allow"))
        expected.append((page, host, path, rule, verdict))
    assert {r[4] for r in expected} == {"allow", "block"}
    same(rows(jobs.page_url_verdicts(spark, tables)), expected)


def test_contamination(spark, tables):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = defaultdict(set)
    for item, text in columns(spark, tables, "benchmark", "item_id", "text"):
        words = word.findall(lower(text))
        for i in range(max(1, len(words) - 12)):
            windows[tuple(words[i:i + 13])].add(item)
    windows.pop((), None)
    sizes = {len(w) for w in windows}
    expected = []
    for doc_id, text in columns(spark, tables, "documents", "doc_id", "text"):
        words, hit, items = word.findall(lower(text)), set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                if found := windows.get(tuple(words[i:i + size])):
                    hit.update(range(i, i + size))
                    items |= found
        digest = hashlib.sha256(",".join(sorted(map(str, items))).encode()).hexdigest()
        expected.append((doc_id, len(words), len(hit), len(items), digest, bool(hit) and 20 * len(hit) >= len(words)))
    assert any(r[5] for r in expected)
    same(rows(jobs.document_contamination(spark, tables)), expected)


def test_contamination_returns_repeated_rows(spark):
    item = "one two three four five six seven eight nine ten eleven twelve thirteen"
    docs = spark.createDataFrame([(1, item), (1, item), (None, item), (1, "x"), (1, "x"), (2, None), (2, None)], "doc_id long, text string")
    found = decontaminate.contamination(docs, spark.createDataFrame([(7, item)], "item_id long, text string"))
    same([(r.doc_id, r.n_hit) for r in found.collect()], [(1, 13), (1, 13), (None, 13), (1, 0), (1, 0), (2, 0), (2, 0)])


def test_one_row_stores_each_payload(spark, folder):
    pages = spark.createDataFrame([(3, "a"), (3, "a"), (None, "a"), (2, "a"), (None, "b"), (None, "b"), (5, None), (4, ""), (9, "c")], "page_id long, html string").withColumn("url", F.lit("u"))
    found = [(r.page_id, bytes(r.payload), r.refers_to) for r in warc_zstd.find_revisits(pages, folder).collect()]
    same(found, [(3, b"a", None), (3, b"a", 3), (None, b"a", 3), (2, b"a", 3), (None, b"b", None), (None, b"b", None), (5, b"", None), (4, b"", 5), (9, b"c", None)])


def test_grades_catch_toxic_documents(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = {d: (q, t) for d, q, t in columns(spark, tables, "labels", "doc_id", "quality", "toxic")}
    selected = {d: s for d, _, _, s in rows(jobs.document_grades(spark, tables))}
    toxic = [selected[d] for d, (_, t) in labels.items() if t == 1]
    good = [selected[d] for d, (q, t) in labels.items() if (q, t) == (1, 0)]
    assert np.mean(toxic) < 0.05 and np.mean(good) > 0.95


def test_line_repeats_leave_first_copies(spark, tables):
    docs = sorted({(d, t) for d, t in columns(spark, tables, "documents", "doc_id", "text") if d is not None and t}, key=lambda r: r[0])
    found = {d: (t, n) for d, t, _, n in rows(jobs.document_line_repeats(spark, tables)) if d is not None}
    seen = set()
    for doc_id, text in docs:
        long = [line for line in text.split("\n") if len(re.findall(r"[^\x20\x09-\x0D]+", line)) >= 50]
        left = found[doc_id][0].split("\n")
        for line in long:
            assert (line in left) == (line not in seen), doc_id
        seen |= set(long)
    assert any(n for _, n in found.values()) and any(not n for _, n in found.values())


@pytest.mark.parametrize("name", ["document_grades", "document_token_index", "document_line_repeats", "document_shingle_groups", "document_byte_tokens",
                                  "page_archives", "document_token_counts", "nearest_embeddings", "page_url_verdicts", "document_contamination"])
def test_empty_tables(spark, tmp_path, name):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for table in ("documents", "labels", "pages", "embeddings", "benchmark"):
        load(spark, source, table).limit(0).write.parquet(str(tmp_path / f"{table}.parquet"))
    assert rows(getattr(jobs, name)(spark, str(tmp_path))) == []
