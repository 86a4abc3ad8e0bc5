"""Archives read back as they were written, record by record."""

import base64
import gzip
import hashlib
import io

import pytest
from pyarrow import fs

from behavio.llm import warc
from behavio.session import run_dir


def test_round_trip(spark, monkeypatch):
    monkeypatch.setattr(warc, "CHUNK", 100)
    big = "<p>é\r\n\r\n漢</p>" * 50_000
    rows = [(5, "http://a", "<p>one</p>"), (3, "http://b", "<p>one</p>"), (4, None, None), (1, "http://c\r\nX: y", ""), (2, "", big), (9, "u", big),
            (7, "u", "WARC/1.1\r\n\r\n"), (7, "u", "WARC/1.1\r\n\r\n"), (None, "n", "<p>one</p>"), (None, "n", "alone")]
    rows += [(i, f"http://{i}", "the same") for i in range(100, 300)]
    pages = spark.createDataFrame([(i, u, h, "x") for i, u, h in rows], "page_id long, url string, html string, record_type string").repartition(3)
    folder = run_dir(spark, "test")
    index = warc.normalise(warc.revisits(warc.write_archives(pages, folder)), folder)
    got = warc.read_records(index, folder).collect()

    want, first = [], {}
    for i, _, h in rows:
        first[h or ""] = min(first.get(h or "", 10**9), 10**9 if i is None else i)
    seen = set()
    for i, _, h in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        payload = (h or "").encode()
        repeat = (h or "") in seen
        seen.add(h or "")
        want.append((i, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(), "revisit" if repeat else "response", first[h or ""] if repeat else None))
        if not repeat:
            assert any(r.page_id == i and bytes(r.payload) == payload for r in got)
    assert sorted(map(str, want)) == sorted(str((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to)) for r in got)

    entry = index.first()
    system, path = fs.FileSystem.from_uri(f"file://{folder}" if folder.startswith("/") else folder)
    with system.open_input_file(f"{path}/{entry.file}") as file:
        member = file.read_at(entry.length, entry.offset)
    assert gzip.GzipFile(fileobj=io.BytesIO(member)).read().startswith(b"WARC/1.1\r\n")


def foreign(kind, number, block, content="application/http; msgtype=response"):
    """A made-up record as other crawlers write it."""
    head = f"WARC/1.0\r\nwarc-type: {kind}\r\nWARC-Record-ID: <urn:uuid:{number}>\r\nWARC-Target-URI:http://{number}/\r\nX-Note: one\r\n two\r\nContent-Type: {content}\r\n"
    return f"{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


@pytest.mark.parametrize("chunk", [7, 1 << 20])
def test_archives_from_elsewhere(spark, monkeypatch, chunk):
    monkeypatch.setattr(warc, "CHUNK", chunk)
    found = [foreign("warcinfo", 0, b"software: x\r\n", "application/warc-fields"), foreign("request", 1, b"GET / HTTP/1.1\r\n\r\n", "application/http; msgtype=request"),
             foreign("response", 2, b"HTTP/1.1 200 OK\r\nServer: y\r\n\r\n<p>two</p>"), foreign("resource", 3, b"", "text/plain"), foreign("response", 4, b"HTTP/1.1 200 OK\r\n\r\n")]
    folder = run_dir(spark, "test")
    system, path = warc.opened(folder)
    system.create_dir(path)
    members = b"".join(map(gzip.compress, found))
    for name, data in {"members": members, "stream": gzip.compress(b"".join(found)), "cut": members[:-9], "short": gzip.compress(b"".join(found)[:-30])}.items():
        with system.open_output_stream(f"{path}/{name}", compression=None) as out:
            out.write(data)
    for name in ("cut", "short"):
        with system.open_input_stream(f"{path}/{name}", compression=None) as source, pytest.raises(EOFError):
            list(warc.records(source))
    files = spark.createDataFrame([("members", None, None), ("stream", None, None)], "file string, number int, refers_to long")
    got = sorted((r.record_id, r.url, r.record_type, bytes(r.payload), r.payload_bytes, r.page_id) for r in warc.read_records(warc.normalise(files, folder), folder).collect())
    payloads = [("warcinfo", b"software: x\r\n"), ("request", b""), ("response", b"<p>two</p>"), ("resource", b""), ("response", b"")]
    assert got == sorted(2 * [(f"urn:uuid:{i}", f"http://{i}/", kind, payload, len(payload), None) for i, (kind, payload) in enumerate(payloads)])


def test_short_payloads_can_stay_responses(spark):
    entries = spark.createDataFrame([(1, 3, "A", "f", 0), (2, 3, "A", "f", 1), (3, 9, "B", "f", 2), (4, 9, "B", "g", 0)], warc.ENTRY)
    got = {(r.file, r.number): r.refers_to for r in warc.revisits(entries, least=5).collect()}
    assert got == {("f", 0): None, ("f", 1): None, ("f", 2): None, ("g", 0): 3}


def test_empty_table(spark):
    folder = run_dir(spark, "test")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_records(warc.normalise(warc.revisits(warc.write_archives(pages, folder)), folder), folder).count() == 0
