"""WARC archives of pages: writing, normalising and reading.

``write_archives`` writes files that are one gzip stream each, as some crawlers
do.  Such a file can only be read from its start.  ``normalise`` inflates each
file once and rewrites every record as its own gzip member, with an index of
offsets beside the archives, so that ``read_records`` can fetch any record
alone.  Records whose payload occurs elsewhere become revisits, which name the
record they repeat and keep no payload.

Archives hold a bounded number of records and are streamed, never held whole.
Their names are new in every attempt, and the index, which Spark commits with
a finished task, only names archives that are complete; what a lost executor
left behind is never read.

Archives from elsewhere can be normalised and read too, whether they are one
gzip stream or have a member for each record.  Their records have no page id,
but their own record id; a payload is what follows the HTTP headers, as it was
sent, or the whole block of a record that holds no HTTP message.  An archive
that ends within a record stops the job.

Defined results: a null page is an empty payload; repeated rows are records of
their own, of which one is kept; a null id is written as an empty one and read
back as null; an empty table gives empty archives and an empty result; columns
other than id, URL and page are ignored.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from itertools import batched

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from behavio.llm.tables import read_table
from behavio.session import run_dir

GZIP = 31  # zlib's window setting for gzip headers
PER_FILE = 2000
MOST_TASKS = 10_000  # of a pass over archives; beyond that a task takes several
CHUNK = 1 << 20
ENTRY = "page_id long, payload_bytes long, payload_digest string, file string, number int"
INDEX = "file string, offset long, length long"
RECORD = "record_id string, page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long"


def opened(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder's URI and the folder's path in it."""
    return fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")


def headers(first: str, fields: dict[str, object]) -> bytes:
    return (first + "\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n").encode()


def record(page_id: str, url: str, payload: bytes, digest: str, refers_to: int | None = None) -> bytes:
    """One WARC record, a revisit if ``refers_to`` is given; the page's own headers tell its full length."""
    http = headers("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    block = http if refers_to is not None else http + payload
    head = headers("WARC/1.1", {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Target-URI": url,
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Profile": None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    })
    return head + block + b"\r\n\r\n"


def fields(head: bytes) -> dict[str, str]:
    """Header fields by lower-case name; a line that begins with white space goes on with the one before."""
    lines = re.sub(r"\r?\n[ \t]+", " ", head.decode("utf-8", "replace")).splitlines()[1:]
    return {name.strip().lower(): value.strip() for name, colon, value in (line.partition(":") for line in lines) if colon}


def parsed(data: bytes) -> dict[str, object]:
    """Ids, URL, payload and declared facts of one record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    warc = fields(head)
    http, payload = b"", rest[: int(warc["content-length"])]
    if warc.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
    page = lambda name: int(found[1]) if (found := re.fullmatch(r"<urn:page:(-?\d+)>", warc.get(name, ""))) else None
    revisit = warc["warc-type"] == "revisit"
    length = fields(http).get("content-length", "") if revisit else ""  # a revisit keeps no payload, only its length
    digest = warc.get("warc-payload-digest")
    return {"record_id": warc.get("warc-record-id", "").strip("<>"), "page_id": page("warc-record-id"), "url": warc.get("warc-target-uri", "").strip("<>"), "payload": payload,
            "payload_bytes": int(length) if length.isdecimal() else len(payload), "payload_digest": digest and digest.removeprefix("sha1:"),
            "record_type": warc["warc-type"], "refers_to": page("warc-refers-to")}


def inflated(source: pa.NativeFile) -> Iterator[bytes]:
    """The content of a gzip file of one or more members, in pieces."""
    inflate = zlib.decompressobj(GZIP)
    while data := source.read(CHUNK):
        while data:
            if inflate.eof:
                inflate = zlib.decompressobj(GZIP)
            yield inflate.decompress(data)
            data = inflate.unused_data
    if not inflate.eof:
        raise EOFError("The archive ends within a gzip member.")


def records(source: pa.NativeFile) -> Iterator[bytes]:
    """The records of a compressed WARC file, inflated once from its start."""
    held, need = bytearray(), 0  # bytes of the next record, 0 while its header is incomplete
    for data in inflated(source):
        held += data
        while not need and (end := held.find(b"\r\n\r\n")) >= 0 or need and len(held) >= need:
            if need:
                yield bytes(held[:need])
                del held[:need]
                need = 0
            else:
                need = end + 4 + int(fields(bytes(held[:end]))["content-length"]) + 4
    if held.strip():
        raise EOFError("The archive ends within a record.")


def by_file(rows: DataFrame) -> DataFrame:
    """``rows`` dealt out by file, with as many tasks as files up to a bound: their few bytes stand for whole archives."""
    return rows.repartition(min(MOST_TASKS, max(1, rows.select("file").distinct().count())), "file")


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write pages as WARC files, each one gzip stream; return an entry for each record."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        system, path = opened(folder)
        system.create_dir(path)
        rows = (row for batch in batches for row in zip(*(batch.column(i) for i in range(3)), strict=True))
        for some in batched(rows, PER_FILE):
            name, entries, deflate = f"crawl-{uuid.uuid4().hex}.warc.gz", [], zlib.compressobj(1, wbits=GZIP)
            with system.open_output_stream(f"{path}/{name}", compression=None) as out:
                for number, (page_id, url, page) in enumerate(some):
                    payload = page.as_py() or b""
                    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                    page_id = page_id.as_py()
                    out.write(deflate.compress(record("" if page_id is None else str(page_id), " ".join((url.as_py() or "").split()), payload, digest)))
                    entries.append((page_id, len(payload), digest, name, number))
                out.write(deflate.flush())
            yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*entries, strict=True), kinds, strict=True)],
                                             ["page_id", "payload_bytes", "payload_digest", "file", "number"])

    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int32()]
    entries = f"{folder}/entries"
    pages.select(F.col("page_id").cast("long"), "url", F.col("html").cast("binary")).mapInArrow(run, ENTRY).write.parquet(entries)
    return pages.sparkSession.read.parquet(entries)


def revisits(entries: DataFrame, least: int = 0) -> DataFrame:
    """Add ``refers_to``: for a payload of at least ``least`` bytes, the smallest id with it, unless it is the record's own.

    Of several records with that id the one stored first is kept.
    """
    place = F.struct(F.col("page_id").isNull(), "page_id", "file", "number")
    firsts = entries.where(F.col("payload_bytes") >= least).groupBy("payload_digest").agg(F.min(place).alias("kept"), F.count("*").alias("records"))
    found = entries.join(firsts.where("records > 1").drop("records"), "payload_digest", "left")
    repeats = (F.col("payload_bytes") >= least) & F.col("kept.page_id").isNotNull() & (place != F.col("kept"))
    return found.select("file", "number", F.when(repeats, F.col("kept.page_id")).alias("refers_to"))


def normalise(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite archives record by record; return the index ``file, offset, length``, stored beside them.

    ``archives`` has ``file``, ``number`` and ``refers_to`` of each record; a
    task takes one file and the few facts about its records.  For archives from
    elsewhere, one row with the name of each file and nulls is enough.
    """

    def run(key: tuple[str], facts: pd.DataFrame) -> pd.DataFrame:
        system, path = opened(folder)
        known = {int(n): int(to) for n, to in zip(facts.number, facts.refers_to, strict=True) if pd.notna(to)}
        name, index, offset = f"pages-{uuid.uuid4().hex}.warc.gz", [], 0
        with system.open_input_stream(f"{path}/{key[0]}", compression=None) as source, system.open_output_stream(f"{path}/{name}", compression=None) as out:
            for number, data in enumerate(records(source)):
                if number in known:
                    old = parsed(data)
                    data = record("" if old["page_id"] is None else str(old["page_id"]), old["url"], old["payload"], old["payload_digest"], known[number])
                member = zlib.compress(data, 6, wbits=GZIP)
                out.write(member)
                index.append((name, offset, len(member)))
                offset += len(member)
        return pd.DataFrame(index, columns=["file", "offset", "length"])

    facts = archives.select("file", "number", F.col("refers_to").cast("string"))
    by_file(facts).groupBy("file").applyInPandas(run, INDEX).write.parquet(f"{folder}/index")
    return archives.sparkSession.read.parquet(f"{folder}/index")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that an index lists, each fetched alone by its offset."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, path = opened(folder)
        for batch in batches:
            for name, spans in batch.groupby("file", sort=False):
                with system.open_input_file(f"{path}/{name}") as source:
                    for some in batched(zip(spans.offset, spans.length, strict=True), 256):
                        found = [parsed(zlib.decompress(source.read_at(length, offset), wbits=GZIP)) for offset, length in some]
                        yield pd.DataFrame(found).astype({"page_id": "Int64", "refers_to": "Int64"})

    return by_file(index).mapInPandas(run, RECORD)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, normalise the archives and report what they hold."""
    folder = run_dir(spark, "warc")
    entries = write_archives(read_table(spark, data_dir, "pages"), folder)
    index = normalise(revisits(entries), folder)
    return read_records(index, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
