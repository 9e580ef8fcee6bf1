"""Web archives: what was written is read back whole, through the index."""

import gzip
import hashlib
from pathlib import Path

from tablero.llm import web_archive
from tablero.llm.web_archive import find_captures, read_records, url_key, write_archives

PAGES = "page_id long, url string, html string, archive string"


def expected(pages):
    """Type and reference of every page, worked out row by row."""
    first = {}
    for page_id, _, html, _ in pages:
        if page_id is not None:
            first[html] = min(page_id, first.get(html, page_id))
    rows = []
    for page_id, _, html, _ in pages:
        data = (html or "").encode()
        again = page_id is not None and len(data) >= 100 and first[html] < page_id
        rows.append((page_id, len(data), hashlib.sha256(data).hexdigest(), "revisit" if again else "response", first[html] if again else None))
    return sorted(rows, key=str)


def test_round_trip_over_many_blocks(spark, scratch, monkeypatch):
    monkeypatch.setattr(web_archive, "BLOCK_ENTRIES", 7)
    long, short, edge = "<p>årti cle</p>" * 20, "<p>short</p>", "x" * 100
    html = [None, "", long, short, edge, "x" * 99, "\r\n\r\nWARC/1.1\r\n\r\n" * 9, "é" * 300_000]
    urls = [None, "", "no host", "http://A.example.org/x y#part", "https://b.example.org/é?q=1\r\n", "http://b.example.org", "http://[bad/"]
    pages = [(1000 - n, urls[n % 7], html[n % 8], "clash") for n in range(300)] + [(None, "http://c.example", long, None)] * 2 + [(5, None, long, None)] * 3
    table = spark.createDataFrame(pages, PAGES).repartition(6)
    write_archives(table, scratch)
    found = read_records(find_captures(table, scratch), scratch)
    rows = found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()
    assert sorted(map(tuple, rows), key=str) == expected(pages)
    stored = {r["page_id"]: r["payload"] for r in found.where("record_type = 'response'").collect()}
    assert all(bytes(stored[p]) == (h or "").encode() for p, _, h, _ in pages if p in stored)

    some = spark.createDataFrame([("http://a.example.org/x y",), ("http://b.example.org",), ("http://b.example",)], "url string")
    by_url = read_records(find_captures(some, scratch), scratch).select("page_id").collect()
    assert sorted(r[0] for r in by_url) == sorted(p for p, u, _, _ in pages if u in (urls[3], urls[5]))


def test_archives_are_plain_warc_files(spark, scratch):
    write_archives(spark.createDataFrame([(1, "http://a.example/", "<p>text</p>", None)], PAGES), scratch)
    data = b"".join(gzip.decompress(path.read_bytes()) for path in Path(scratch, "archives").glob("*.warc.gz"))
    assert data.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n") and data.endswith(b"\r\n\r\n<p>text</p>\r\n\r\n")


def test_no_pages(spark, scratch):
    none = spark.createDataFrame([], PAGES)
    write_archives(none, scratch)
    assert read_records(find_captures(none, scratch), scratch).count() == 0


def test_url_keys(spark):
    urls = spark.createDataFrame([("HTTPS://www.Example.org/a?b#c",), ("plain text",), (None,)], "url string")
    assert [r[0] for r in urls.select(url_key(urls["url"])).collect()] == ["org,example,www)/a?b", ")plain%20text", ")"]
