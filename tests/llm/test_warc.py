import gzip
import hashlib
import base64
import os

from pyspark.sql import functions as F

from yardstar.llm.common import shared_folder
from yardstar.llm.warc import read_archives, write_archives

SCHEMA = "page_id long, url string, html string, file int"
PAGES = [(1, "http://a/ b", "same", 0), (5, "http://a/é", "same", 0), (3, None, "same", 0), (4, "u", None, 0),
         (6, "u", "", 0), (7, "u", "<p>\r\n\r\nWARC/1.1\r\n</p>", 0), (8, "u", "é" * 100_000, 0)]


def test_pages_come_back_from_their_archives(spark):
    folder = shared_folder(spark, "test-archives")
    index = write_archives(spark.createDataFrame(PAGES, SCHEMA), folder)
    got = {r.page_id: r for r in read_archives(index, folder).collect()}
    latest = {}
    for page, _, html, _ in PAGES:
        latest[html or ""] = max(page, latest.get(html or "", 0))
    for page, _, html, _ in PAGES:
        row, payload = got[page], (html or "").encode()
        response = latest[html or ""]
        assert row.payload_bytes == len(payload)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (row.record_type, row.refers_to) == (
            ("response", None) if page == response else ("revisit", response))
        assert row.payload is None if page != response else bytes(row.payload) == payload
    few = read_archives(index.filter(F.col("page_id").isin(4, 8)), folder)
    assert sorted(r.page_id for r in few.collect()) == [4, 8]


def test_files_are_gzipped_warc_records(spark):
    folder = shared_folder(spark, "test-archives")
    index = write_archives(spark.createDataFrame(PAGES, SCHEMA), folder, min_bytes=10).collect()
    assert {r.record_type for r in index} == {"response"}
    for r in index:
        with open(os.path.join(folder.removeprefix("file:"), r.file), "rb") as f:
            f.seek(r.offset)
            assert gzip.decompress(f.read(r.length)).startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")


def test_odd_ids_and_empty_table(spark):
    folder = shared_folder(spark, "test-archives")
    index = write_archives(spark.createDataFrame([(2, "u", "x", 0)] * 2 + [(None, "u", "x", 0)], SCHEMA), folder)
    got = sorted((str(r.page_id), r.record_type) for r in read_archives(index, folder).collect())
    assert got == [("2", "response"), ("2", "response"), ("None", "revisit")]
    assert write_archives(spark.createDataFrame([], SCHEMA), shared_folder(spark, "none")).collect() == []
