"""Archives: exact round trips, revisits against a plain rule, and the order of the index, on made-up pages."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from lakestrata.llm import warc
from lakestrata.session import new_work_dir

PAGES = "page_id long, url string, html string, first_page int, seen timestamp"


def made_up_pages() -> list[tuple]:
    """Pages that try to look like record ends and headers, with copies, nulls and a very long one."""
    rng = random.Random(4)
    tricky = ["", None, "\r\n\r\n", "x\r\n", "é" * 50, "a" * 99, "a" * 100, "WARC/1.1\r\nWARC-Type: response\r\n\r\n" * 9,
              "WARC/1.1\r\nWARC-Warcinfo-ID: <urn:uuid:", "\n\r" * 70, "long ß " * 40_000]
    bodies = [rng.choice(tricky) if rng.random() < 0.5 else "<p>" + str(rng.random()) * rng.randrange(1, 12) for _ in range(300)]
    urls = [None, "no address", "http://a.org", "https://www.b.net/x?y=1#z", "http://a.org/two\nlines", "HTTP://B.net/é: 1"]
    return [(i, rng.choice(urls), b, 0, None) for i, b in zip(rng.sample(range(10_000), 300), bodies)]


@pytest.fixture(scope="module")
def pages() -> list[tuple]:
    return made_up_pages()


@pytest.fixture(scope="module")
def records(spark, pages):
    path = new_work_dir(spark, "archive-test")
    frame = spark.createDataFrame(pages, PAGES).repartition(5)
    warc.write_archive(frame, path, captured_at=F.timestamp_seconds(F.pmod("page_id", F.lit(7)) * 1000 + 0.25))
    return warc.read_archive(spark, path)


def test_what_is_written_is_read(spark, pages, records):
    first: dict[str, int] = {}
    for i, _, html, *_ in sorted(pages):
        first.setdefault(html or "", i)
    limit = spark.conf.get("spark.sql.files.maxPartitionBytes")
    for size in ("50000", limit):  # records are whole wherever the files are cut
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        got = {int(r.record_id[len("<urn:page:"):-1]): r for r in records.collect()}
        assert len(got) == len(pages)
        for i, url, html, *_ in pages:
            body, r = html or "", got[i]
            again = first[body] != i and len(body.encode()) >= warc.LEAST_BYTES
            assert r.record_type == ("revisit" if again else "response")
            assert r.refers_to == (f"<urn:page:{first[body]}>" if again else None)
            assert r.payload == ("" if again else body)
            assert (r.payload_bytes, r.payload_digest) == (len(body.encode()), hashlib.sha256(body.encode()).hexdigest())
            assert r.url == (url and url.replace("\n", "%0A"))


def test_files_are_whole_records(spark, records):
    """A reader that only follows the stated lengths finds the same records."""
    for row in spark.read.format("binaryFile").load(records.inputFiles()).collect():
        data = bytes(row.content)
        while data:
            head, data = data.split(b"\r\n\r\n", 1)
            fields = dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])
            size = int(fields[b"Content-Length"])
            assert head.startswith(b"WARC/1.1\r\n") and data[size : size + 4] == b"\r\n\r\n"
            data = data[size + 4 :]


def test_index_is_in_order(spark, records):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so that there are several ranges
    try:
        rows = warc.capture_index(records).withColumn("part", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    keys = [(r.url_key, r.captured_at, r.record_id) for r in rows]
    assert keys == sorted(keys) and len(keys) == 300 and len({r.part for r in rows}) > 1
    assert {r.intact for r in rows if r.record_type == "response"} == {True}
    assert {"org,a)", "net,b,www)/x?y=1#z", "org,a)/two%0Alines", "net,b)/é: 1", ")"} == {r.url_key for r in rows}


def test_merge_equals_sort():
    rng = random.Random(9)
    for count in (0, 1, 2, 3, 7, 16):
        runs = [sorted(rng.randrange(20) for _ in range(rng.randrange(9))) for _ in range(count)]
        assert [runs[r][i] for r, i in warc.merged(runs)] == sorted(x for run in runs for x in run)


def test_missing_and_repeated_ids_and_empty_table(spark):
    body = "same " * 40
    rows = [(None, "http://a.org/", body, 0, None), (5, None, body, 0, None), (5, None, body, 0, None), (6, None, body, 0, None)]
    path = new_work_dir(spark, "archive-test")
    warc.write_archive(spark.createDataFrame(rows, PAGES), path)
    got = warc.capture_index(warc.read_archive(spark, path))
    got = got.select(warc.page_of(F.col("record_id")), "record_type", warc.page_of(F.col("refers_to")))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        [(None, "revisit", "5"), ("5", "response", None), ("5", "response", None), ("6", "revisit", "5")], key=str
    )
    path = new_work_dir(spark, "archive-test")
    warc.write_archive(spark.createDataFrame([], PAGES), path)
    assert warc.capture_index(warc.read_archive(spark, path)).count() == 0
