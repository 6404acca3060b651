"""Pages come back from their archives as they were; the pages are made up for the test."""

from __future__ import annotations

import gzip
from pathlib import Path

from pyspark.sql import functions as F

from ratingflow.llm.warc import MAX_GAP, MAX_REQUEST, read_records, requests, sha1_base32, write_archives


def test_round_trip(spark, scratch):
    html = [None, "", "<p>é 日本\r\n\r\nWARC/1.1\r\n</p>", "same", "x" * 300_000, "same", "same", "\x00 odd ퟿"] + [
        f"<b>{i}</b>" for i in range(200)
    ]
    urls = [None, "http://a/ b\r\nWARC-Type: x"] + [f"http://host/{i}" for i in range(2, len(html))]
    pages = spark.createDataFrame(
        [(i, u, h, "x") for i, (u, h) in enumerate(zip(urls, html))], "page_id long, url string, html string, digest string"
    ).repartition(5)
    index = write_archives(pages, scratch)
    found = {r.page_id: r for r in read_records(index, scratch).collect()}
    assert sorted(found) == list(range(len(html)))
    for i, h in enumerate(html):
        first = next(j for j, other in enumerate(html) if (other or "") == (h or ""))
        r = found[i]
        assert (r.payload_bytes, r.payload_digest) == (len((h or "").encode()), sha1_base32((h or "").encode()))
        assert (r.record_type, r.refers_to) == (("response", None) if first == i else ("revisit", first))
        assert r.html == ((h or "") if first == i else None)
    some = read_records(index.where(F.col("page_id") % 50 == 3), scratch).collect()
    assert sorted(r.page_id for r in some) == [3, 53, 103, 153, 203]
    assert {r.page_id: r.url for r in index.collect()} == dict(enumerate(urls))
    whole = b"".join(gzip.decompress(p.read_bytes()) for p in Path(scratch, "archives").iterdir())
    assert whole.count(b"\r\nWARC-Record-ID: ") == len(html)


def test_large_archives_are_read_by_many_tasks(spark, scratch):
    pages = spark.range(40).selectExpr(
        "id AS page_id", "'u' AS url", "concat_ws('', transform(sequence(1, 4000), i -> sha2(concat(id, '-', i), 256))) AS html"
    )
    records = read_records(write_archives(pages, scratch), scratch)
    tasks = {r.task for r in records.select(F.spark_partition_id().alias("task")).collect()}
    assert len(tasks) >= min(4, spark.sparkContext.defaultParallelism)


def test_requests_join_near_records():
    at = lambda file, offset, length: {"file": file, "offset": offset, "length": length}
    places = [at("a", 0, 10), at("a", 10, 10), at("a", 21 + MAX_GAP, 10), at("b", 0, MAX_REQUEST), at("b", MAX_REQUEST, 1)]
    assert list(requests(places)) == [(0, 1), (2, 2), (3, 3), (4, 4)]
    assert list(requests([])) == []


def test_no_rows(spark, scratch):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_records(write_archives(pages, scratch), scratch).count() == 0
