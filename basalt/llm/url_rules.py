"""URL filter: host and path rules in a sorted array of 64-bit digests.

The rules are written once to two files that Spark copies to every executor.
Tasks map them into memory, so processes of one machine share the pages and a
long list costs no heap.  A digest only finds candidates: the rule's stored
string has to match as well.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ENTRY = np.dtype([("key", "<u8"), ("at", "<i8"), ("host", "<i4"), ("size", "<i4"), ("allow", "?")])
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def write_rules(rules: Iterable[tuple[str, str, str]], folder: str, name: str) -> None:
    """Write (host, path, "allow" or "block") rules as ``<name>.keys`` and ``<name>.text``.

    The path may be empty.  A rule given twice with different verdicts is an error.
    """
    verdicts: dict[tuple[str, str], str] = {}
    for host, path, verdict in rules:
        if verdict not in ("allow", "block") or verdicts.setdefault((host, path), verdict) != verdict:
            raise ValueError(f"{host}{path}: {verdict} is unknown or contradicts another rule")
    texts = [(host.encode(), path.encode(), verdict) for (host, path), verdict in verdicts.items()]
    table, at = np.zeros(len(texts), ENTRY), 0
    for i, (host, path, verdict) in enumerate(texts):
        table[i] = (xxhash.xxh64_intdigest(host + path), at, len(host), len(host + path), verdict == "allow")
        at += len(host + path)
    np.sort(table, order="key").tofile(os.path.join(folder, f"{name}.keys"))
    with open(os.path.join(folder, f"{name}.text"), "wb") as out:
        out.writelines(host + path for host, path, _ in texts)


class Rules:
    """The rule files, mapped into memory."""

    def __init__(self, folder: str, name: str):
        load = lambda end, kind: np.memmap(p, kind, "r") if os.path.getsize(p := os.path.join(folder, f"{name}.{end}")) else np.zeros(0, kind)
        self.table, self.text = load("keys", ENTRY), load("text", np.uint8)
        self.keys = self.table["key"]
        self.path_sizes = np.unique(self.table["size"] - self.table["host"]).tolist()

    def best(self, hosts: list[str], paths: list[str]) -> np.ndarray:
        """For each URL the entry of the longest rule that fits, or -1."""
        rows, sizes, strings = [], [], []
        for row, (host, path) in enumerate(zip(hosts, paths)):
            path = path.encode()
            heads = [path[:n] for n in self.path_sizes if n <= len(path)]
            while host:
                own = host.encode()
                for head in heads:
                    rows.append(row)
                    sizes.append(len(own))
                    strings.append(own + head)
                host = host.partition(".")[2]
        best = np.full(len(hosts), -1, np.int64)
        if not strings or not len(self.keys):
            return best
        digests = np.fromiter(map(xxhash.xxh64_intdigest, strings), np.uint64, len(strings))
        first = np.searchsorted(self.keys, digests)
        last = np.searchsorted(self.keys, digests, "right")
        for i in np.flatnonzero(last > first).tolist():
            for entry in range(int(first[i]), int(last[i])):
                rule = self.table[entry]
                if rule["host"] == sizes[i] and self.string(entry) == strings[i]:
                    held = best[rows[i]]
                    if held < 0 or (rule["size"], rule["host"]) > (self.table["size"][held], self.table["host"][held]):
                        best[rows[i]] = entry
        return best

    def string(self, entry: int) -> bytes:
        rule = self.table[entry]
        return self.text[rule["at"]:rule["at"] + rule["size"]].tobytes()


def url_parts(url: str | Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL column; both empty without ``://``."""
    url = F.col(url) if isinstance(url, str) else url
    at = F.locate("://", url)
    rest = F.when(at > 0, url.substr(at + 3, F.length(url))).otherwise("")
    return F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), UPPER, LOWER), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str, str]], default: str = "allow") -> DataFrame:
    """Allow or block every page by the longest rule that fits its URL.

    A rule fits its host and all subdomains if the URL's path starts with the
    rule's path.  One row for each input row: page_id, host, path, rule (host and
    path joined, null if none fits), verdict (``default`` without a rule).  A null
    URL has empty parts and no rule; other columns are not read.
    """
    name, folder = f"rules-{uuid.uuid4().hex}", tempfile.mkdtemp(prefix="url-rules-")
    write_rules(rules, folder, name)
    for end in ("keys", "text"):
        pages.sparkSession.sparkContext.addFile(os.path.join(folder, f"{name}.{end}"))

    def judged(batches):
        known = None
        for batch in batches:
            known = known or Rules(SparkFiles.getRootDirectory(), name)
            best = known.best(batch.column(1).to_pylist(), batch.column(2).to_pylist())
            rule = [known.string(i).decode() if i >= 0 else None for i in best.tolist()]
            verdict = [default if i < 0 else "allow" if known.table["allow"][i] else "block" for i in best.tolist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rule, pa.string()), pa.array(verdict, pa.string())], ["page_id", "host", "path", "rule", "verdict"])

    host, path = url_parts("url")
    rows = pages.select("page_id", F.coalesce(host, F.lit("")).alias("host"), F.coalesce(path, F.lit("")).alias("path"))
    return rows.mapInArrow(judged, "page_id long, host string, path string, rule string, verdict string")
