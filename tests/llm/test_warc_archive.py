"""Archives read back: payloads, revisits and the order of the history."""

from __future__ import annotations

import base64
import datetime
import glob
import gzip
import hashlib
import random

from quarry.llm.warc_archive import capture_history, merge_order, merge_runs, page_captures, write_archives
from quarry.sources.tables import read_table


def plain(pages: dict) -> dict:
    by_payload: dict = {}
    for key, html in pages.items():
        by_payload.setdefault((html or "").encode(), []).append(key)
    return {key: (len(p), base64.b32encode(hashlib.sha1(p).digest()).decode(), "response" if key == max(keys) else "revisit",
                  None if key == max(keys) else max(keys)) for p, keys in by_payload.items() for key in keys}


def test_pages(spark, odd_dir):
    pages = {r.page_id: r.html for r in read_table(spark, odd_dir, "pages").collect()}
    got = page_captures(spark, odd_dir).collect()
    assert len(got) == len(pages)
    assert {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got} == plain(pages)
    order = [(r.url_key, r.captured_at, r.page_id) for r in got]
    assert order == sorted(order)


def test_odd_pages(spark, scratch):
    when = datetime.datetime(2020, 1, 2)
    html = {1: "a\r\n\r\nWARC/1.1\r\n", 2: None, 3: "", 4: "é" * 300_000, 5: "é" * 300_000, None: "no id", 7: "é"}
    rows = [(k, "http://[broken" if k == 4 else None if k == 7 else f"https://a.b.org/x y\n{k}", v, when, "x") for k, v in html.items()]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, captured_at timestamp, size string")
    write_archives(df, scratch + "/a")
    got = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in capture_history(spark, scratch + "/a").collect()}
    assert got.pop(None)[0] == 5
    del html[None]
    assert got == plain(html)
    write_archives(df, scratch + "/b", min_revisit_bytes=10)
    assert {r.page_id for r in capture_history(spark, scratch + "/b").collect() if r.record_type == "revisit"} == {4}
    assert all(gzip.open(f).read(8) == b"WARC/1.1" for f in glob.glob(scratch + "/a/*.gz"))
    write_archives(df.limit(0), scratch + "/c")
    assert capture_history(spark, scratch + "/c").count() == 0


def test_merge_equals_sort():
    rng = random.Random(7)
    for count in range(9):
        runs = [sorted(((rng.choice("abc"), str(rng.randrange(5)), rng.choice([None, 1, 2])) for _ in range(rng.randrange(12))), key=merge_order)
                for _ in range(count)]
        assert [merge_order(e) for e in merge_runs(runs)] == sorted(merge_order(e) for r in runs for e in r)
