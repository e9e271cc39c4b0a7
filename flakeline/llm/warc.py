"""WARC archives of web pages: written from a table, read back as a table of payload chunks.

Every Spark task writes one gzip archive with a compressed member per record. Payloads of at least
``REVISIT_BYTES`` that occur more than once are stored once: the record with the largest page id is the
response, and the others are revisit records that refer to it.

``read_chunks`` streams archives. However large a record is, memory holds one chunk of it: a payload
comes out as rows of record id and chunk number with the SHA-1 digest up to that chunk. The last chunk's
digest is the payload's, and an empty payload has one empty chunk.

A null page text is an empty payload. Pages without an id are written and read back without one; they are
never the response that others refer to. Rows that repeat an id repeat its record. An empty table gives no
archive and no rows.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flakeline.session import materialize, run_folder

REVISIT_BYTES = 1000
CHUNK_BYTES = 1 << 20

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ID = "urn:x-page:"
_CHUNKS = ("page_id long, record_type string, refers_to long, chunk long, data binary, payload_bytes long, "
           "payload_digest string, last boolean")


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path as Spark names it; a path without a scheme is a plain folder."""
    return fs.FileSystem.from_uri(path) if ":/" in path else (fs.LocalFileSystem(), path)


def _header(first: str, fields: dict[str, object]) -> bytes:
    lines = [first, *(f"{k}: {v}" for k, v in fields.items() if v is not None)]
    return ("\r\n".join(lines) + "\r\n\r\n").encode()


def _write_record(out, page_id: int | None, url: str | None, payload: memoryview, refers_to: int | None, date: str) -> None:
    digest = hashlib.sha1(payload).digest()
    http = _header("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=UTF-8", "Content-Length": len(payload)})
    body = payload if refers_to is None else payload[:0]
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{_ID}{page_id if page_id is not None else uuid.uuid4()}>",
        "WARC-Date": date,
        "WARC-Target-URI": "".join((url or "about:blank").split()),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(digest).decode(),
        "WARC-Profile": None if refers_to is None else _REVISIT_PROFILE,
        "WARC-Refers-To": None if refers_to is None else f"<{_ID}{refers_to}>",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(http) + len(body),
    }
    with gzip.GzipFile(fileobj=out, mode="wb", compresslevel=4, mtime=0) as member:
        member.write(_header("WARC/1.1", fields) + http)
        for i in range(0, len(body), CHUNK_BYTES):
            member.write(body[i:i + CHUNK_BYTES])
        member.write(b"\r\n\r\n")


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write page_id, url and html to new archives in ``folder``; returns their paths.

    Each attempt at a task writes a file of its own, and only paths of finished tasks are returned, so
    repeated tasks neither damage nor repeat records.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    keyed = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    large = F.octet_length("payload") >= REVISIT_BYTES
    first = (keyed.where(large).groupBy("digest").agg(F.count("*").alias("n"), F.max("page_id").alias("response_id"))
             .where("n > 1").select("digest", "response_id"))
    marked = keyed.join(first, "digest", "left").select(
        "page_id", "url", "payload",
        F.when(~F.col("page_id").eqNullSafe(F.col("response_id")), F.col("response_id")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
        out = None
        for batch in batches:
            for page_id, url, raw, refers_to in zip(*batch.columns):
                if out is None:
                    system, place = _open(path)
                    system.create_dir(place.rpartition("/")[0])
                    out = system.open_output_stream(place, compression=None)
                _write_record(out, page_id.as_py(), url.as_py(), memoryview(raw.as_buffer()), refers_to.as_py(), date)
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path]})

    return materialize(marked.mapInArrow(write, "path string"), "archives")


def _fields(stream: io.BufferedReader) -> tuple[dict[str, str], int]:
    """Header fields up to the empty line, by lower-case name, and the header's size in bytes."""
    fields, size = {}, 0
    while line := stream.readline():
        size += len(line)
        if not line.strip():
            break
        name, colon, value = line.decode().partition(":")
        if colon:
            fields[name.lower()] = value.strip()
    return fields, size


def _page(urn: str | None) -> int | None:
    number = (urn or "").strip("<>").removeprefix(_ID)
    return int(number) if number.lstrip("-").isdigit() else None


def _sha1(record: dict[str, str]) -> str | None:
    """The payload digest that a record states, as hex, if it is a SHA-1 in base 32."""
    kind, _, digest = record.get("warc-payload-digest", "").partition(":")
    return base64.b32decode(digest).hex() if kind == "sha1" and len(digest) == 32 else None


def _records(stream: io.BufferedReader, chunk_bytes: int, with_data: bool) -> Iterator[tuple]:
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        record, _ = _fields(stream)
        # Only some records hold an HTTP message; the payload of all others is their whole block.
        left = int(record["content-length"])
        http, taken = _fields(stream) if left and record.get("content-type", "").startswith("application/http") else ({}, 0)
        left -= taken
        kind, page_id, refers_to = record["warc-type"], _page(record.get("warc-record-id")), _page(record.get("warc-refers-to"))
        if kind == "revisit":
            size = http.get("content-length")
            yield page_id, kind, refers_to, 0, None, int(size) if size else None, _sha1(record), True
            while left:
                left -= len(_read(stream, min(left, chunk_bytes)))
            continue
        running, done, number = hashlib.sha1(), 0, 0
        while left or not number:
            data = _read(stream, min(left, chunk_bytes))
            running.update(data)
            left, done = left - len(data), done + len(data)
            yield page_id, kind, None, number, data if with_data else None, done, running.hexdigest(), not left
            number += 1


def _read(stream: io.BufferedReader, size: int) -> bytes:
    data = stream.read(size)
    if size and not data:
        raise EOFError("the archive ends within a record")
    return data


def read_chunks(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES, with_data: bool = True) -> DataFrame:
    """The chunks of every record in the archives whose ``path`` is given.

    ``payload_bytes`` and ``payload_digest`` cover the payload up to the chunk's end. A revisit has one
    row without data, with the size and digest of the payload it repeats, if the record states them.
    Records of other types, such as ``warcinfo``, are read too. Each archive is a task of its own.
    """
    names = [c.split()[0] for c in _CHUNKS.split(", ")]
    schema = pa.schema(list(zip(names, (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.string(), pa.bool_()))))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for path in (p for b in batches for p in b.column(0).to_pylist()):
            system, place = _open(path)
            with system.open_input_stream(place, compression=None) as raw, gzip.GzipFile(fileobj=raw) as plain:
                for row in _records(io.BufferedReader(plain), chunk_bytes, with_data):
                    rows.append(row)
                    size += 200 + len(row[4] or b"")
                    if size > 4 * CHUNK_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return archives.select("path").repartitionByRange(max(1, archives.count()), "path").mapInArrow(read, _CHUNKS)


def new_archive_folder(spark: SparkSession) -> str:
    """A fresh folder for archives that every executor can reach."""
    return run_folder(spark, "warc")
