"""Write web pages to WARC archives and put their records together again.

Pages are stored as HTTP responses with chunked transfer framing. A long one is
split into a first record and continuation records. Pages whose payload another
page has become revisit records that name that page.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardrobe.llm.storage import file_system, published_file, read_table
from wardrobe.session import fresh_work_dir, ship_package

RECORD_SCHEMA = (
    "origin string, segment int, total_length long, record_type string, refers_to string,"
    " payload_digest string, block binary"
)
PAGE_SCHEMA = (
    "page_id long, payload binary, payload_bytes long, payload_digest string, record_type string,"
    " refers_to long, complete boolean"
)
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
BATCH_BYTES = 1 << 24


def digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes, size: int) -> bytes:
    """``payload`` in chunked transfer framing."""
    parts = []
    for i in range(0, len(payload), size):
        part = payload[i : i + size]
        parts += [b"%x\r\n" % len(part), part, b"\r\n"]
    return b"".join([*parts, b"0\r\n\r\n"])


def unchunked(body: bytes) -> bytes | None:
    """The payload in a chunked ``body``, or None if its framing is broken."""
    parts, at = [], 0
    while (end := body.find(b"\r\n", at)) >= 0:
        try:
            size = int(body[at:end].split(b";")[0], 16)
        except ValueError:
            return None
        at = end + 2
        if size == 0:
            return b"".join(parts)
        if size < 0 or body[at + size : at + size + 2] != b"\r\n":
            return None
        parts.append(body[at : at + size])
        at += size + 2
    return None


def _record(kind: str, headers: dict[str, object], block: bytes) -> bytes:
    lines = ["WARC/1.1", f"WARC-Type: {kind}"]
    lines += [f"{name}: {value}" for name, value in headers.items() if value is not None]
    head = "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode()
    return gzip.compress(head + block + b"\r\n\r\n", 1, mtime=0)


def page_records(row: dict, name: str, date: str, segment_bytes: int, chunk_bytes: int) -> Iterator[bytes]:
    """The page's records, each a member of its own in a gzip file."""
    payload = (row["html"] or "").encode()
    headers = {
        "WARC-Record-ID": f"<{name}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if row["url"] is None else quote(row["url"], safe=":/?#[]@!$&'()*+,;=%~"),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "Content-Type": "application/http;msgtype=response",
    }
    if row["revisits"] is not None:
        headers["WARC-Refers-To"] = f"<{row['revisits']}>"
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        yield _record("revisit", headers, HTTP + b"Content-Length: %d\r\n\r\n" % len(payload))
        return
    block = HTTP + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload, chunk_bytes)
    if len(block) <= segment_bytes:
        yield _record("response", headers, block)
        return
    yield _record("response", headers | {"WARC-Segment-Number": 1}, block[:segment_bytes])
    for number, at in enumerate(range(segment_bytes, len(block), segment_bytes), 2):
        more = {
            "WARC-Record-ID": f"<{name}:{number}>",
            "WARC-Date": date,
            "WARC-Segment-Origin-ID": f"<{name}>",
            "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": len(block) if at + segment_bytes >= len(block) else None,
        }
        yield _record("continuation", more, block[at : at + segment_bytes])


def write_archives(
    pages: DataFrame,
    folder: str,
    least_revisit_bytes: int = 0,
    segment_bytes: int = 1 << 13,
    chunk_bytes: int = 1 << 11,
    date: str = "1970-01-01T00:00:00Z",
) -> list[str]:
    """Write ``page_id, url, html`` to WARC files in ``folder`` and return their paths.

    Of pages with equal payloads of at least ``least_revisit_bytes``, the one
    with the largest id is stored and the others revisit it. Null html is empty,
    a null url is left out, null ids come before all others, and repeated rows
    of a stored page are all stored. Which pages revisit others is decided on ids
    and digests alone, so a payload that very many pages share is not gathered.
    """
    ship_package(pages.sparkSession)
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html", F.sha1(payload).alias("sha1"))
    name = F.concat_ws(":", F.lit("urn:page"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.hex(F.xxhash64("url", "sha1")))
    pages = pages.select(F.struct(name.alias("name"), "page_id", "url", "sha1").alias("page"), "html")
    counts = pages.groupBy("page").agg(F.count("*").alias("copies"), F.max(F.octet_length(payload)).alias("size"))
    stored = (
        counts.where(F.col("size") >= least_revisit_bytes)
        .groupBy(F.col("page.sha1").alias("sha1"))
        .agg(F.max(F.struct("page.page_id", "page.name")).alias("stored"), F.sum("copies").alias("n"))
        .where("n > 1")
    )
    other = F.col("stored").isNotNull() & ~F.col("page.page_id").eqNullSafe(F.col("stored.page_id"))
    marks = counts.join(stored, F.col("page.sha1") == stored["sha1"], "left").select(
        "page", "copies", F.when(other, F.concat("stored.name", F.lit(":0"))).alias("revisits")
    )
    marked = pages.groupBy("page").agg(F.first("html").alias("html")).join(marks, "page")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, count = f"{folder}/part-{TaskContext.get().partitionId():05d}.warc.gz", 0
        with published_file(path) as out:
            for batch in batches:
                for i in range(len(batch)):
                    row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                    for copy in range(row["copies"]):
                        for record in page_records(row, f"{row['name']}:{copy}", date, segment_bytes, chunk_bytes):
                            out.write(record)
                    count += 1
        if count:
            yield pa.RecordBatch.from_pydict({"path": [path]})

    marked = marked.select("page.name", "page.url", "html", "copies", "revisits")
    return [row.path for row in marked.mapInArrow(write, "path string").collect()]


def records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers, by lower-case name, and block of each record."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        headers = {}
        while (line := stream.readline().strip()):
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        yield headers, stream.read(int(headers["content-length"]))


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        [("origin", pa.string()), ("segment", pa.int32()), ("total_length", pa.int64()), ("record_type", pa.string()),
         ("refers_to", pa.string()), ("payload_digest", pa.string()), ("block", pa.binary())]
    )
    for batch in batches:
        for path in batch.column("path").to_pylist():
            store, target = file_system(path)
            rows, size = [], 0
            with store.open_input_stream(target, compression=None) as raw, gzip.open(raw) as stream:
                for headers, block in records(io.BufferedReader(stream, 1 << 16)):
                    total = headers.get("warc-segment-total-length")
                    rows.append(
                        {
                            "origin": headers.get("warc-segment-origin-id", headers["warc-record-id"]),
                            "segment": int(headers.get("warc-segment-number", 0)),
                            "total_length": None if total is None else int(total),
                            "record_type": headers["warc-type"],
                            "refers_to": headers.get("warc-refers-to"),
                            "payload_digest": headers.get("warc-payload-digest", "").removeprefix("sha1:"),
                            "block": block,
                        }
                    )
                    size += len(block)
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)


def _page(segments: list[dict]) -> dict:
    first = segments[0]
    block = b"".join(x["block"] for x in segments)
    numbers = [x["segment"] for x in segments]
    total = segments[-1]["total_length"]
    whole = numbers == [0] or (numbers == list(range(1, len(numbers) + 1)) and total == len(block))
    head, _, body = block.partition(b"\r\n\r\n")
    payload, size = None, None
    if first["record_type"] == "revisit":
        size = int(head.rpartition(b"Content-Length: ")[2])
    elif whole:
        payload = unchunked(body)
        whole = payload is not None and digest(payload) == first["payload_digest"]
        size = len(payload) if payload is not None else None
    number = lambda name: int(name.strip("<>").split(":")[2]) if name and name.strip("<>").split(":")[2] else None
    return {
        "page_id": number(first["origin"]),
        "payload": payload,
        "payload_bytes": size,
        "payload_digest": first["payload_digest"],
        "record_type": first["record_type"],
        "refers_to": number(first["refers_to"]),
        "complete": whole,
    }


def _reassemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        [("page_id", pa.int64()), ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
         ("record_type", pa.string()), ("refers_to", pa.int64()), ("complete", pa.bool_())]
    )
    for batch in batches:
        for i in range(0, len(batch), 256):
            pages = [_page(x) for x in batch.column("segments")[i : i + 256].to_pylist()]
            yield pa.RecordBatch.from_pylist(pages, schema)


def read_archives(spark: SparkSession, paths: list[str]) -> DataFrame:
    """One row for each page in the WARC files, whose segments may lie in different files.

    Segments are grouped by the record that they continue and joined in order.
    Records in one piece are read where they lie, so the files are read twice
    but only segments are shuffled.
    ``complete`` is false, and ``payload`` null, if one is missing, the length or
    digest is not as stated, or the chunked framing is broken. Revisits have no
    payload but state its size and digest.
    """
    ship_package(spark)
    files = spark.createDataFrame([(path,) for path in paths], "path string")
    if paths:
        files = files.repartition(len(paths), "path")
    segment = F.struct("segment", "total_length", "record_type", "refers_to", "payload_digest", "block", "origin")
    found = files.mapInArrow(_parse, RECORD_SCHEMA)
    whole = found.where("segment = 0").select(F.array(segment).alias("segments"))
    joined = found.where("segment > 0").groupBy("origin").agg(F.sort_array(F.collect_list(segment)).alias("segments"))
    return whole.union(joined.select("segments")).mapInArrow(_reassemble, PAGE_SCHEMA)


def archive_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to archives and report what reading these back gives."""
    folder = fresh_work_dir(spark, "warc")
    paths = write_archives(read_table(spark, tables_dir, "pages"), folder)
    return read_archives(spark, paths).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
