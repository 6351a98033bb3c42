"""Web pages as WARC archives, and the ordered capture history of an archive.

Pages are written with Spark's own text writer, so any shared file system will do. When
an archive is read, every file gives a sorted run of captures; the runs are dealt out by
ranges of URL key and time, and each range merges its pieces with a tree of losers.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..session import run_dir
from ..tables import read_table

#: A record ends with two line breaks; the writer puts them after each row.
_RECORD_END = "\r\n\r\n"
_RFC_DIGITS, _CONV_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_CAPTURE = "url string, url_key string, captured_at string, page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
_CAPTURE_FIELDS = [(x.split()[0], pa.int64() if x.endswith("long") else pa.string()) for x in _CAPTURE.split(", ")]


def _base32_sha1(payload: Column) -> Column:
    """Base-32 SHA-1 of a text's UTF-8 bytes: every five hex digits make four of base 32."""
    digest = F.sha1(payload.cast("binary"))
    parts = (F.lpad(F.conv(F.substring(digest, k, 5), 16, 32), 4, "0") for k in range(1, 41, 5))
    return F.translate(F.concat(*parts), _CONV_DIGITS, _RFC_DIGITS)


def write_archive(pages: DataFrame, path: str, captured_at: Column, min_revisit_bytes: int = 0, records_per_file: int = 2000) -> None:
    """Write a WARC record for each row of ``pages`` (``page_id``, ``url``, ``html``) to a new folder.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes, the one with the
    largest ``page_id`` is stored in full; the others are revisit records that refer to it
    and keep the HTTP header only. A null ``html`` is an empty payload; a null ``url`` is
    empty and a null time is 1970. Rows that repeat the largest id are all stored in full.
    """
    clean = pages.select(
        F.col("page_id").cast("long"),
        F.regexp_replace(F.coalesce("url", F.lit("")), "[\\r\\n]+", "%0D%0A").alias("url"),
        F.coalesce("html", F.lit("")).alias("payload"),
        F.date_format(F.to_utc_timestamp(F.coalesce(captured_at, F.timestamp_seconds(F.lit(0))), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("at"),
    ).withColumn("digest", _base32_sha1(F.col("payload")))
    stored = (
        clean.where(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest").agg(F.max("page_id").alias("original"))
    )
    first = F.col("original").isNull() | F.col("page_id").eqNullSafe(F.col("original"))
    record_id = lambda page: F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("payload"), F.lit("\r\n\r\n")
    )
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(first, "response").otherwise("revisit"),
        F.lit("\r\nWARC-Record-ID: "), record_id(F.col("page_id")),
        F.lit("\r\nWARC-Date: "), F.col("at"),
        F.lit("\r\nWARC-Target-URI: "), F.col("url"),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.when(first, "").otherwise(F.concat(
            F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: "), record_id(F.col("original"))
        )),
        F.lit("\r\nContent-Type: application/http;msgtype=response\r\nContent-Length: "), F.octet_length("block"),
        F.lit("\r\n\r\n"), F.col("block"),
    )
    (
        clean.join(stored, "digest", "left")
        .withColumn("block", F.when(first, F.concat(http, "payload")).otherwise(http))
        .select(record.alias("value"))
        .write.option("lineSep", _RECORD_END).option("compression", "gzip").option("maxRecordsPerFile", records_per_file)
        .text(path)
    )


def url_key(url: str) -> str:
    """A URL as an index sorts it: host from right to left, without scheme and ``www``."""
    try:
        parts = urlsplit(url.strip().lower())
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return url
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.split('.')))}){parts.path or '/'}{query}"


def _page_of(record_id: str) -> int | None:
    """The page number in a record id written by ``write_archive``; None for other ids."""
    found = re.fullmatch("<urn:page:(-?[0-9]+)>", record_id)
    return int(found[1]) if found else None


def _headers(stream: BinaryIO) -> dict[str, str]:
    """The header lines up to the next empty one, with names in small letters."""
    lines = iter(lambda: stream.readline().rstrip(b"\r\n"), b"")
    pairs = (line.decode("utf-8", "replace").partition(":") for line in lines)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def read_records(content: bytes) -> Iterator[tuple]:
    """The captures of one WARC file, in the order of ``_CAPTURE``.

    The file may be plain, compressed as a whole, or compressed record by record, as archives
    usually are; one record is held in memory at a time. Records that are neither responses
    nor revisits are passed over.
    """
    source = io.BytesIO(content)
    stream = gzip.GzipFile(fileobj=source) if content[:2] == b"\x1f\x8b" else source
    while line := stream.readline():
        if not line.strip():
            continue
        head = _headers(stream)
        block, kind, url = stream.read(int(head["content-length"])), head["warc-type"], head.get("warc-target-uri", "")
        if kind not in ("response", "revisit"):
            continue
        inside = io.BytesIO(block)
        http = _headers(inside) if inside.readline().startswith(b"HTTP/") else {}
        digest = head.get("warc-payload-digest", "").removeprefix("sha1:") or None
        if kind == "response":
            payload = block[inside.tell() :] if http else block
            size, found = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
            # Digests of other kinds, and those of transfer-encoded payloads, are not checked.
            if digest and len(digest) == 32 and "transfer-encoding" not in http and found != digest:
                raise ValueError(f"record {head['warc-record-id']} has digest {found}, not {digest}")
            digest = digest or found
        else:
            size = int(http["content-length"]) if "content-length" in http else None
        page, original = _page_of(head.get("warc-record-id", "")), _page_of(head.get("warc-refers-to", ""))
        yield (url, url_key(url), head.get("warc-date", ""), page, size, digest, kind, original)


def _order(capture: tuple) -> tuple:
    return capture[1], capture[2], -1 if capture[3] is None else capture[3]


def merge_runs(runs: list[list]) -> Iterator:
    """Merge sorted lists with a tree of losers: one comparison per level for each item."""
    k = len(runs)
    if not k:
        return
    streams = [iter(run) for run in runs]
    heads = [next(s, None) for s in streams]

    def beats(a: int, b: int) -> bool:
        return heads[a] is not None and (heads[b] is None or (heads[a], a) < (heads[b], b))

    losers, winners = [0] * k, [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    best = winners[1] if k > 1 else 0
    while heads[best] is not None:
        yield heads[best]
        heads[best] = next(streams[best], None)
        node = (best + k) // 2
        while node:
            if beats(losers[node], best):
                best, losers[node] = losers[node], best
            node //= 2


def _merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put one range of captures in order: cut it into its ascending runs and merge those."""
    table = pa.Table.from_batches(list(batches), schema=pa.schema(_CAPTURE_FIELDS))
    runs: list[list] = []
    columns = (table[name].to_pylist() for name in ("url_key", "captured_at", "page_id"))
    for row, (key, at, page) in enumerate(zip(*columns)):
        item = (key, at, -1 if page is None else page, row)
        if runs and runs[-1][-1] < item:
            runs[-1].append(item)
        else:
            runs.append([item])
    if runs:
        yield from table.take(pa.array([x[-1] for x in merge_runs(runs)])).combine_chunks().to_batches(max_chunksize=10_000)


def capture_history(spark: SparkSession, path: str) -> DataFrame:
    """Every capture of an archive, ordered by URL key and time over all partitions.

    ``payload_bytes`` and ``payload_digest`` are those of the full payload, for revisits
    too; ``refers_to`` is the page that holds a revisit's payload. A stored payload that
    does not match its digest is an error. An archive without records has no rows.
    """

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows = sorted(read_records(content.as_py()), key=_order)
                yield pa.record_batch([pa.array(x, t) for x, (_, t) in zip(zip(*rows) if rows else [[]] * 8, _CAPTURE_FIELDS)], schema=pa.schema(_CAPTURE_FIELDS))

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    return files.mapInArrow(runs, _CAPTURE).repartitionByRange("url_key", "captured_at", "page_id").mapInArrow(_merge_partition, _CAPTURE)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the pages to an archive and return its capture history.

    The pages carry no capture time; their ids, as seconds, stand in for it.
    """
    path = run_dir(spark, "archive")
    write_archive(read_table(spark, tables_dir, "pages"), path, F.timestamp_seconds("page_id"))
    return capture_history(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at"
    )
