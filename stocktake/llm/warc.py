"""WARC archives with an index that comes first.

Writing gives one index row for each record: its archive, offset and length, its address and
the digest of its payload. Reading starts from index rows, which may be any selection. They
are sorted by place, neighbouring records are fetched as one byte range, and each record is
taken from it. Records are separate gzip members, so any WARC tool reads the archives too.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import re
import uuid
from collections.abc import Callable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktake.llm.storage import Scratch

INDEX = "page_id long, archive string, offset long, length long, url string, payload_digest string"
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
_ARCHIVE_BYTES = 1 << 30
_RANGE_BYTES = 8 << 20
_GAP_BYTES = 64 << 10
_BATCH_BYTES = 16 << 20


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page_id: int | None, url: str | None, payload: bytes, response: int | None, date: str) -> tuple[bytes, str]:
    """One record as a gzip member, and its payload's digest. ``response``: the page whose payload is the same."""
    digest, revisit = _digest(payload), response != page_id
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode() + (b"" if revisit else payload)
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {date}"]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%' + chr(39))}")
    if revisit:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{response}>"]
    head += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return gzip.compress("\r\n".join(head).encode() + block + b"\r\n\r\n", 6, mtime=0), digest


def _writer(folder: str) -> Callable:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _open(folder)
        date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        out, name, offset = None, "", 0
        try:
            for batch in batches:
                rows = []
                for page_id, url, html, response in zip(*(c.to_pylist() if k != 2 else c for k, c in enumerate(batch.columns))):
                    if out is None or offset >= _ARCHIVE_BYTES:
                        if out is not None:
                            out.close()
                        # a new name for each attempt: what a lost one leaves is in no index
                        name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                        out = system.open_output_stream(f"{root}/{name}", compression=None)
                    data, digest = _record(page_id, url, (html.as_py() or "").encode(), response, date)
                    out.write(data)
                    rows.append((page_id, f"{folder}/{name}", offset, len(data), url, digest))
                    offset += len(data)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 6, _INDEX_TYPES)], _INDEX_NAMES)
        finally:
            if out is not None:
                out.close()

    return write


_INDEX_NAMES = [c.split()[0] for c in INDEX.split(", ")]
_INDEX_TYPES = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()]
_RECORD_NAMES = [c.split()[0] for c in RECORDS.split(", ")]
_RECORD_TYPES = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Write one record for each row to archives in ``folder``, and return the stored index.

    The folder must be one that all executors share, given as a path or as a file, S3, GCS or
    HDFS address. Of rows with equal payloads, the one with the largest ``page_id`` is a
    response and the others are revisits of it; rows that repeat this ``page_id`` are
    responses too. A null text is an empty payload and a null URL is left out.
    """
    pages = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"), F.col(html).alias("html"))
    scratch = Scratch(pages, "warc-index")
    payload = F.sha1(F.coalesce("html", F.lit("")).cast("binary"))
    repeated = scratch.keep(pages.groupBy(payload.alias("same")).agg(F.max("page_id").alias("response"), F.count("*").alias("n")).where("n > 1").select("same", "response"))
    records = pages.withColumn("same", payload).join(repeated, "same", "left").select("page_id", "url", "html", F.coalesce("response", "page_id"))
    system, root = _open(folder)
    system.create_dir(root, recursive=True)
    return scratch.keep(records.mapInArrow(_writer(folder), INDEX))


def _parsed(page_id: int | None, url: str | None, data: bytes, with_payload: bool) -> tuple:
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    refers = fields.get("WARC-Refers-To")
    if refers is None:
        size, digest = len(payload), _digest(payload)
    else:
        size, digest = int(re.search(rb"Content-Length: (\d+)", http)[1]), fields["WARC-Payload-Digest"].removeprefix("sha1:")
    return page_id, url, fields["WARC-Type"], refers and int(refers[len("<urn:page:") : -1]), size, digest, payload if with_payload and refers is None else None


def _ranges(rows: Iterator[tuple]) -> Iterator[list[tuple]]:
    """Index rows, sorted by place, in runs that one read fetches."""
    run: list[tuple] = []
    for row in rows:
        if run and (row[1] != run[-1][1] or row[2] - run[-1][2] - run[-1][3] > _GAP_BYTES or row[2] + row[3] - run[0][2] > _RANGE_BYTES):
            yield run
            run = []
        run.append(row)
    if run:
        yield run


def _reader(with_payload: bool) -> Callable:
    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _RECORD_TYPES)], _RECORD_NAMES)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, file, rows, held = "", None, [], 0
        for run in _ranges(row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns))):
            if run[0][1] != opened:
                opened = run[0][1]
                system, path = _open(opened)
                file = system.open_input_file(path)
            low = run[0][2]
            data = file.read_at(run[-1][2] + run[-1][3] - low, low)
            for page_id, _, offset, length, url in run:
                rows.append(_parsed(page_id, url, data[offset - low : offset - low + length], with_payload))
                held += rows[-1][4]
                if held > _BATCH_BYTES or len(rows) >= 10_000:
                    yield batch_of(rows)
                    rows, held = [], 0
        if rows:
            yield batch_of(rows)

    return read


def read_archives(index: DataFrame, with_payload: bool = True) -> DataFrame:
    """The records behind index rows, each with what its archive says of it.

    ``refers_to`` is the response of a revisit; the payload's size and digest are those of the
    full payload. ``payload`` is null for a revisit, and for all rows if not asked for.
    """
    places = index.select("page_id", "archive", "offset", "length", "url").repartitionByRange("archive", "offset").sortWithinPartitions("archive", "offset")
    return places.mapInArrow(_reader(with_payload), RECORDS)
