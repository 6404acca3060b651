"""Web archives (WARC 1.1) with an index, written and read by Spark.

Every task writes gzip archives of its own, one member per record, and the index gets a row
per record: file, offset, length, URL and digest. Readers start from the index: the selected
rows are sorted by place and neighbouring records are fetched by one request, so picking a
few pages out of many archives costs few, short reads.

Pages with equal payloads are stored once: the page with the smallest id is a response, the
others are revisits that refer to it. An archive of a lost task is never listed in the index.

Defined results: a null html is an empty payload; a null URL is left out of the record; a
null id is always a response; rows that repeat an id and payload are all responses. An
empty table gives an empty result.
"""

from __future__ import annotations

import base64
import hashlib
import math
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.workspace import run_dir, write_table

ARCHIVE_BYTES = 256 << 20
# Records this near to each other are fetched together, up to the size of one request.
MAX_GAP, MAX_REQUEST = 64 << 10, 8 << 20
# Archive bytes read by one task: at most, and at least while there are idle cores.
MOST_READ, LEAST_READ = 64 << 20, 1 << 20
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: str, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """One WARC record: the page as an HTTP response, or a revisit without its body."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http + payload if refers_to is None else http
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{quote(page_id)}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else re.sub(r"[\s\x00-\x1f]", lambda m: quote(m[0]), url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": None if refers_to is None else REVISIT,
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{quote(refers_to)}>",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(body),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + body + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], int, bytes]:
    """A record's header fields, the payload's full length, and the payload (empty for a revisit)."""
    head, _, block = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = int(re.search(rb"\r\nContent-Length: (\d+)", http)[1])
    if fields["WARC-Type"] == "response" and f"sha1:{sha1_base32(payload)}" != fields["WARC-Payload-Digest"]:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return fields, length, payload


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Write every page to archives in ``folder`` and return the index of their records.

    Index: page_id, url, digest, record_type, refers_to, file, offset, length.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), F.coalesce(html, F.lit("")).alias("html"))
    payloads = pages.select("page_id", F.sha1("html").alias("digest"))
    firsts = payloads.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last"))
    copies = payloads.join(firsts.where("refers_to <> last").drop("last"), "digest").where("page_id <> refers_to")
    copies = write_table(copies.select("page_id", "refers_to", "digest"), f"{folder}/revisits")
    # The digest, too: an id that is repeated with another payload is no revisit.
    pages = pages.withColumn("digest", F.sha1("html")).join(copies, ["page_id", "digest"], "left")
    kind = pages.schema["page_id"].dataType.simpleString()
    schema = (
        f"page_id {kind}, url string, digest string, record_type string, refers_to {kind}, file string, offset long, length long"
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = pyarrow.fs.FileSystem.from_uri(f"{folder}/archives")
        files.create_dir(path, recursive=True)
        out, name, place, index = None, "", 0, []
        for batch in batches:
            for row in batch.select(["page_id", "url", "html", "refers_to"]).to_pylist():
                if out is None:
                    name, place = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = files.open_output_stream(f"{path}/{name}", compression=None)
                payload, refers_to = row["html"].encode(), row["refers_to"]
                digest = sha1_base32(payload)
                data = record(str(row["page_id"]), row["url"], payload, digest, None if refers_to is None else str(refers_to), date)
                packer = zlib.compressobj(wbits=31)
                data = packer.compress(data) + packer.flush()
                out.write(data)
                kind = "response" if refers_to is None else "revisit"
                index.append((row["page_id"], row["url"], digest, kind, refers_to, name, place, len(data)))
                place += len(data)
                if place >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield rows_of(index)
                    index = []
        if out is not None:
            out.close()
            yield rows_of(index)

    names = ["page_id", "url", "digest", "record_type", "refers_to", "file", "offset", "length"]
    ids = pa.int64() if kind == "bigint" else pa.int32() if kind == "int" else pa.string()
    types = [ids, pa.string(), pa.string(), pa.string(), ids, pa.string(), pa.int64(), pa.int64()]

    def rows_of(index: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*index), types)], names)

    return write_table(pages.mapInArrow(write, schema), f"{folder}/index")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Fetch the records of the given index rows from the archives in ``folder``.

    Returns page_id, refers_to, and from the archive record_type, payload_digest,
    payload_bytes (also for revisits) and html (null for revisits).
    """
    kind = index.schema["page_id"].dataType.simpleString()
    schema = f"page_id {kind}, refers_to {kind}, record_type string, payload_digest string, payload_bytes long, html string"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = pyarrow.fs.FileSystem.from_uri(f"{folder}/archives")
        for batch in batches:
            wanted = batch.select(["file", "offset", "length"]).to_pylist()
            for first, last in requests(wanted):
                begin = wanted[first]["offset"]
                with files.open_input_file(f"{path}/{wanted[first]['file']}") as file:
                    data = file.read_at(wanted[last]["offset"] + wanted[last]["length"] - begin, begin)
                records = []
                for row in wanted[first : last + 1]:
                    at = row["offset"] - begin
                    fields, length, payload = parse_record(zlib.decompress(data[at : at + row["length"]], wbits=31))
                    html = payload.decode() if fields["WARC-Type"] == "response" else None
                    records.append((fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:"), length, html))
                rows = batch.slice(first, last + 1 - first)
                columns = [pa.array(c, t) for c, t in zip(zip(*records), [pa.string(), pa.string(), pa.int64(), pa.string()])]
                yield pa.RecordBatch.from_arrays(
                    [rows["page_id"], rows["refers_to"], *columns],
                    ["page_id", "refers_to", "record_type", "payload_digest", "payload_bytes", "html"],
                )

    places = index.select("page_id", "refers_to", "file", "offset", "length")
    size = places.agg(F.sum("length")).first()[0] or 0
    # By the size of the archives: the index itself is so small that Spark would read it in one task.
    tasks = max(1, math.ceil(size / MOST_READ), min(index.sparkSession.sparkContext.defaultParallelism, size // LEAST_READ))
    return places.repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset").mapInArrow(read, schema)


def requests(places: list[dict]) -> Iterator[tuple[int, int]]:
    """First and last row of each request for records that are sorted by file and offset."""
    first = 0
    for i in range(1, len(places) + 1):
        if i < len(places):
            last, new = places[i - 1], places[i]
            near = new["file"] == last["file"] and new["offset"] - last["offset"] - last["length"] <= MAX_GAP
            if near and new["offset"] + new["length"] - places[first]["offset"] <= MAX_REQUEST:
                continue
        if places:
            yield first, i - 1
        first = i


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read every record back, and return what the archives say of it."""
    folder = run_dir(spark, "warc")
    index = write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), folder)
    return read_records(index, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
