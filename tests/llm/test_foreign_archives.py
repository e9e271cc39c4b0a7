"""Archives that other programs wrote, with record types of every kind; their content is made up."""

from __future__ import annotations

import gzip
import hashlib

from flakeline.llm import warc


def record(kind, block, content_type, **more):
    fields = {"WARC-Type": kind, "WARC-Record-ID": "<urn:uuid:made-up>", "Content-Type": content_type, "Content-Length": len(block), **more}
    head = "WARC/1.0\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n")


def test_all_record_types_are_read(spark, tmp_path):
    http, page = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n", b"<p>\r\n\r\nWARC/1.0 is only text here</p>"
    archive = (record("warcinfo", b"software: made-up\r\n", "application/warc-fields")
               + record("request", b"GET / HTTP/1.1\r\nHost: x\r\n\r\n", "application/http; msgtype=request")
               + record("response", http + page, "application/http; msgtype=response")
               + record("revisit", http + b"left over", "application/http; msgtype=response", **{"WARC-Payload-Digest": "md5:00"})
               + record("revisit", b"", "text/plain") + record("resource", page, "text/html") + record("metadata", b"", "text/plain"))
    paths = [str(tmp_path / f"{name}.warc.gz") for name in "ab"]
    for path in paths:
        with open(path, "wb") as out:
            out.write(archive)
    chunks = warc.read_chunks(spark.createDataFrame([(p,) for p in paths], "path string"), chunk_bytes=16)
    assert chunks.rdd.getNumPartitions() == 2
    rows = [tuple(r) for r in chunks.where("last").select("record_type", "payload_bytes", "payload_digest").collect()]
    sha = {b: hashlib.sha1(b).hexdigest() for b in (b"", page, b"software: made-up\r\n")}
    one = [("warcinfo", 19, sha[b"software: made-up\r\n"]), ("request", 0, sha[b""]), ("response", len(page), sha[page]),
           ("revisit", None, None), ("revisit", None, None), ("resource", len(page), sha[page]), ("metadata", 0, sha[b""])]
    assert rows == one * 2
