from __future__ import annotations

import base64
import glob
import hashlib

import zstandard

from menucast.llm import warc_bundles
from menucast.llm.warc_bundles import page_bundles, read_bundles, read_records, write_bundles

PAGES = [
    (1, "http://a.org/", "<p>é\r\n\r\nWARC/1.1</p>"), (2, None, "<p>é\r\n\r\nWARC/1.1</p>"), (3, "http://b.org/\r\nX: 1", None),
    (4, "", ""), (5, "http://c.org/", "x" * 3_000_000), (6, "http://d.org/", "solo"),
]


def expected(pages):
    largest = {}
    for page_id, html in pages:
        largest[html or ""] = max(largest.get(html or "", page_id), page_id)
    out = {}
    for page_id, html in pages:
        payload, first = (html or "").encode(), largest[html or ""]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        out[page_id] = (len(payload), digest, *(("response", None) if first == page_id else ("revisit", first)))
    return out


def test_round_trip(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").selectExpr("*", "1 as digest", "2 as response")
    path = str(tmp_path / "pages")
    write_bundles(pages, path)
    rows = {r["page_id"]: r for r in read_bundles(spark, path).collect()}
    assert {i: (r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) for i, r in rows.items()} == expected(
        [(i, h) for i, _, h in PAGES])
    assert {i: bytes(r["payload"]).decode() for i, r in rows.items() if r["payload"] is not None} == {
        2: PAGES[1][2], 4: "", 5: PAGES[4][2], 6: "solo"}


def test_bundles_are_plain_zstandard_with_a_seek_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc_bundles, "FRAME_BYTES", 2000)
    path = str(tmp_path / "pages")
    write_bundles(spark.range(50).selectExpr("id as page_id", "'u' as url", "repeat(id, 100) as html").coalesce(1), path)
    files = glob.glob(f"{path}/bundles/*")
    stream = b"".join(zstandard.ZstdDecompressor().stream_reader(open(f, "rb"), read_across_frames=True).read() for f in files)
    assert stream.count(b"WARC/1.1\r\n") == 50
    index = spark.read.parquet(f"{path}/index")
    assert index.select("frame").distinct().count() > 5
    assert [r["payload"] for r in read_records(index.where("page_id = 33"), path).collect()] == [b"33" * 100]


def test_empty_table(spark, tmp_path):
    write_bundles(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "pages"))
    assert read_bundles(spark, str(tmp_path / "pages")).count() == 0


def test_pages_match_direct_grouping(spark, odd):
    pages = [tuple(r) for r in spark.read.parquet(f"{odd}/pages.parquet").select("page_id", "html").collect()]
    assert {r["page_id"]: tuple(r)[1:] for r in page_bundles(spark, odd).collect()} == expected(pages)


def test_object_store_paths_reach_the_store(monkeypatch):
    import types

    import pyarrow.fs

    from menucast.llm.common import open_folder

    monkeypatch.setattr(pyarrow.fs, "FileSystem", types.SimpleNamespace(from_uri=lambda uri: uri))
    assert open_folder("s3a://bucket/pages") == open_folder("s3://bucket/pages") == "s3://bucket/pages"
    assert open_folder("hdfs://name/pages") == "hdfs://name/pages" and open_folder("/tmp/pages") == "file:///tmp/pages"
