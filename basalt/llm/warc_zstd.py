"""Web archives compressed with Zstandard: a writer and a checking reader.

An archive starts with a skippable frame that holds the compression dictionary.
Each record is one frame, so a reader needs no more memory than one record and can
start at any of them.  Equal payloads are stored once: the other records are
revisits that refer to it and keep its HTTP headers, hence its size.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DICTIONARY_FRAME = 0x184D2A5D
ZSTD_FRAME = 0xFD2FB528
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
REQUIRED = ("warc-type", "warc-record-id", "warc-date", "content-length")


class BadArchive(ValueError):
    """An archive breaks the format; the message says where."""


def _folder(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri)


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC-Payload-Digest holds it after ``sha1:``."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(key: int | None) -> str:
    """The URN of a page's record, the same whenever the page is written."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{key}')}>"


def find_revisits(pages: DataFrame, folder: str) -> DataFrame:
    """Pages with their payload, and the page that stores it for them.

    Of the rows with equal html exactly one stores it: that with the largest page_id, and
    one of them if the largest is repeated.  refers_to has that page_id for the others, and is null for the
    row that stores the payload and for rows that are alone or equal only rows without an id.
    A null html counts as empty.  Payloads are compared by SHA-256.  Only those that occur
    more than once are kept, in tables in ``folder``, so that Spark can split a payload
    that many pages share.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    pages.select("page_id", "url", payload.alias("payload")).select("*", F.sha2("payload", 256).alias("digest"), F.monotonically_increasing_id().alias("row")).write.parquet(f"{folder}/pages")
    rows = spark.read.parquet(f"{folder}/pages")
    last = F.max(F.struct("page_id", "row"))
    rows.groupBy("digest").agg(last.alias("last"), F.count("*").alias("n")).where("n > 1").select("digest", F.col("last.page_id").alias("holder"), F.col("last.row").alias("holder_row")).write.parquet(f"{folder}/shared")
    shared = spark.read.schema("digest string, holder long, holder_row long").parquet(f"{folder}/shared")
    return rows.join(shared, "digest", "left").select("page_id", "url", "payload", F.when(F.col("holder_row") != F.col("row"), F.col("holder")).alias("refers_to"))


def train_dictionary(pages: DataFrame, size: int = 64 << 10, rows: int = 400, sample_bytes: int = 8 << 10) -> bytes:
    """A compression dictionary from the start of at most ``rows`` pages; empty if they are too few.

    It changes the archives' size, never their contents.
    """
    sample = [bytes(r[0]) for r in pages.select(F.encode(F.substring("html", 1, sample_bytes), "UTF-8")).where(F.length("html") > 0).limit(rows).collect()]
    try:
        return zstandard.train_dictionary(size, sample).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def _record(page: dict, date: str) -> bytes:
    payload = page["payload"] or b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = page["refers_to"] is not None
    block = http if revisit else http + payload
    # A URL goes into a header line, which can't hold line breaks.
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {record_id(page['page_id'])}", f"WARC-Date: {date}",
            f"WARC-Target-URI: {(page['url'] or '').replace(chr(13), '%0D').replace(chr(10), '%0A')}", "Content-Type: application/http; msgtype=response",
            f"WARC-Payload-Digest: sha1:{payload_digest(payload)}", f"Content-Length: {len(block)}"]
    if page["page_id"] is not None:
        head.append(f"Page-ID: {page['page_id']}")
    if revisit:
        head += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: {record_id(page['refers_to'])}", f"Refers-To-Page-ID: {page['refers_to']}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, date: str, dictionary: bytes = b"", archive_bytes: int = 256 << 20) -> DataFrame:
    """Write a record per page to ``*.warc.zst`` files in ``folder``, a shared place that tasks can write to.

    ``pages`` has page_id, url, payload (binary) and refers_to (the page_id that
    holds an equal payload, or null), as ``find_revisits`` gives them.  A file is closed after ``archive_bytes``.
    Returns the finished files (archive, records).  Each attempt of a task writes
    files of its own; only those it returns count, so what a lost executor left
    behind is never read.  Evaluate the result once and keep it.
    """

    def write(batches):
        system, root = _folder(folder)
        coder = zstandard.ZstdCompressor(level=3, write_checksum=True, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        name = out = None
        records = 0
        finished = []
        for batch in batches:
            for page in batch.to_pylist():
                if out is None:
                    name, records = f"{uuid.uuid4().hex}.warc.zst", 0
                    out = system.open_output_stream(f"{root}/{name}")
                    out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
                out.write(coder.compress(_record(page, date)))
                records += 1
                if out.tell() >= archive_bytes:
                    out.close()
                    out = None
                    finished.append((name, records))
        if out is not None:
            out.close()
            finished.append((name, records))
        names, counts = zip(*finished) if finished else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{n}" for n in names], pa.string()), pa.array(counts, pa.int64())], ["archive", "records"])

    system, root = _folder(folder)
    system.create_dir(root, recursive=True)
    return pages.select("page_id", "url", "payload", "refers_to").mapInArrow(write, "archive string, records long")


def frames(source, where: str) -> Iterator[tuple[int, bytes]]:
    """The record frames of one archive, decompressed: (offset, record)."""
    head = source.read(8)
    if len(head) < 8 or struct.unpack("<II", head)[0] != DICTIONARY_FRAME:
        raise BadArchive(f"{where}: no leading frame with a dictionary")
    size = struct.unpack("<II", head)[1]
    words = source.read(size)
    if len(words) < size:
        raise BadArchive(f"{where}: the dictionary is cut short")
    if words[:4] == struct.pack("<I", ZSTD_FRAME):  # the dictionary may itself be compressed
        words = zstandard.ZstdDecompressor().decompressobj().decompress(words)
    decoder = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(words) if words else None)
    at, rest = 8 + size, source.read(1 << 16)
    while rest:
        frame, parts = decoder.decompressobj(), []
        start = at
        try:
            while not frame.eof:
                if not rest:
                    raise BadArchive(f"{where}: the record at {start} is cut short")
                parts.append(frame.decompress(rest))
                at += len(rest) - len(frame.unused_data)
                rest = frame.unused_data if frame.eof else source.read(1 << 16)
        except zstandard.ZstdError as error:
            raise BadArchive(f"{where}: the frame at {start} can't be read: {error}") from error
        yield start, b"".join(parts)
        rest = rest or source.read(1 << 16)


def parse_record(data: bytes, where: str) -> dict:
    """Headers and payload of one record, after checking both."""
    head, gap, body = data.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    if not gap or version not in ("WARC/1.0", "WARC/1.1") or any(k not in fields for k in REQUIRED):
        raise BadArchive(f"{where}: not a record, or one of {', '.join(REQUIRED)} is missing")
    if not fields["content-length"].isdigit() or len(body) != int(fields["content-length"]) + 4 or body[-4:] != b"\r\n\r\n":
        raise BadArchive(f"{where}: {len(body) - 4} bytes, but Content-Length says {fields['content-length']}")
    http, _, payload = body[:-4].partition(b"\r\n\r\n")
    sizes = [v.strip() for k, _, v in (line.partition(b":") for line in http.split(b"\r\n")) if k.strip().lower() == b"content-length"]
    size = int(sizes[0]) if sizes else len(payload)
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    if fields["warc-type"] == "response" and (size != len(payload) or digest and payload_digest(payload) != digest):
        raise BadArchive(f"{where}: the payload doesn't match its length or digest")
    return {"fields": fields, "payload": payload, "size": size, "digest": digest}


def read_archives(spark: SparkSession, archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """Every record of the archives that column ``archive`` names, streamed frame by frame.

    Columns: page_id, url, payload_bytes and payload_digest (of the full payload, also
    for revisits), record_type, refers_to, payload (null for revisits or if not wanted).
    Broken frames, headers, lengths and digests raise ``BadArchive``.
    """
    number = lambda x: int(x) if x is not None else None
    schema = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
    names = [x.split()[0] for x in schema.split(", ")]

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * 7, kinds)], names)

    def read(batches):
        for batch in batches:
            for archive in batch.column(0).to_pylist():
                system, path = _folder(archive)
                rows, held = [], 0
                with io.BufferedReader(system.open_input_stream(path)) as source:
                    for at, data in frames(source, archive):
                        r = parse_record(data, f"{archive} at {at}")
                        f, revisit = r["fields"], r["fields"]["warc-type"] == "revisit"
                        rows.append((number(f.get("page-id")), f.get("warc-target-uri"), r["size"], r["digest"], f["warc-type"], number(f.get("refers-to-page-id")), r["payload"] if with_payload and not revisit else None))
                        held += len(data) if with_payload else 100
                        if held > 4 << 20:
                            yield table(rows)
                            rows, held = [], 0
                yield table(rows)

    return archives.select("archive").mapInArrow(read, schema)
