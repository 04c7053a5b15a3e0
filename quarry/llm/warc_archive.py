"""WARC archives of web pages, read back as one ordered capture history.

Pages are written as WARC records, equal payloads only once. Reading gives a run of index entries
per archive, sorted by URL key and time. Ranges of keys go to the tasks, where the runs' parts are
merged by a loser tree, so the whole history is in order.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import materialised
from quarry.sources.tables import fresh_output_dir, read_table

LINE, RECORD_END = "\r\n", "\r\n\r\n"
#: Records per archive file, so that one task can hold an archive when it reads it.
ARCHIVE_RECORDS = 10_000
ENTRY = ("url_key string, captured_at string, page_id long, record_type string, refers_to long, "
         "payload_bytes long, payload_digest string, url string")


def first_captures(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """``(page_id, refers_to)`` for the pages whose payload another page with a larger id has too."""
    keyed = pages.select("page_id", F.sha1("html").alias("sha"), F.octet_length("html").alias("size")).where(F.col("size") >= min_revisit_bytes)
    shared = keyed.groupBy("sha", "size").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("least")).where("least < refers_to")
    revisits = keyed.join(shared, ["sha", "size"]).where("page_id < refers_to")
    return revisits.groupBy("page_id").agg(F.max("refers_to").alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> None:
    """Write a WARC record for every row of ``pages(page_id, url, html, captured_at)``.

    Of the pages with equal payloads of at least ``min_revisit_bytes`` the one with the largest id
    is a response; the others are revisits that refer to it and carry no payload. A null html is an
    empty payload. Pages without an id are responses; rows with equal ids are one page and must not
    differ in their html. A null url leaves the record without a target.
    """
    pages = pages.select("page_id", F.coalesce("html", F.lit("")).alias("html"),
                         F.regexp_replace("url", r"[\x00-\x20\x7F]", "").alias("url"), "captured_at")
    of = first_captures(pages, min_revisit_bytes).withColumnRenamed("page_id", "of")
    rows = pages.join(of, F.col("page_id") == F.col("of"), "left").drop("of")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [record(**row) for row in batch.to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.string())], names=["value"])

    rows.mapInArrow(records, "value string").write.option("lineSep", RECORD_END).option("compression", "gzip").option(
        "maxRecordsPerFile", ARCHIVE_RECORDS).text(folder)


def record(page_id: int | None, html: str, url: str | None, captured_at, refers_to: int | None) -> str:
    """One WARC record without the two empty lines that end it."""
    payload = html.encode()
    body = html if refers_to is None else ""
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": captured_at.strftime("%Y-%m-%dT%H:%M:%SZ"),
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Profile": None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Payload-Length": len(payload),
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(body.encode()),
    }
    return LINE.join(["WARC/1.1", *(f"{k}: {v}" for k, v in head.items() if v is not None), "", body])


def url_key(url: str) -> str:
    """The URL with its host turned round, so that a site's pages sort together."""
    try:
        parts = urlsplit(url)
        host = ",".join(reversed((parts.hostname or "").split(".")))
    except ValueError:
        return url
    return f"{host}){parts.path or '/'}{'?' + parts.query if parts.query else ''}".lower()


def read_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and content of every record of a gzip-compressed archive."""
    stream = io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(archive)))
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {version[:40]!r}")
        head = dict(line.decode().rstrip(LINE).split(": ", 1) for line in iter(stream.readline, b"\r\n"))
        content = stream.read(int(head["Content-Length"]))
        stream.read(len(RECORD_END))
        yield head, content


def index_entry(head: dict[str, str], content: bytes) -> tuple:
    """The index entry of a record, in the order of ENTRY; a response's payload must fit its digest."""
    digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
    if head["WARC-Type"] == "response" and base64.b32encode(hashlib.sha1(content).digest()).decode() != digest:
        raise ValueError(f"payload of {head['WARC-Record-ID']} does not fit its digest")
    number = lambda name: int(head[name][10:-1]) if len(head.get(name, "")) > 11 else None
    url = head.get("WARC-Target-URI")
    return (url_key(url or ""), head["WARC-Date"], number("WARC-Record-ID"), head["WARC-Type"], number("WARC-Refers-To"),
            int(head["Payload-Length"]), digest, url)


def merge_order(entry: tuple) -> tuple:
    return entry[0], entry[1], -1 if entry[2] is None else entry[2]


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: each entry costs one comparison per level."""
    count = len(runs)
    sources = [iter(r) for r in runs]
    heads = [next(s, None) for s in sources]
    losers = [-1] * max(count, 1)  # inner nodes 1 to count - 1; the winner at 0

    def wins(a: int, b: int) -> bool:
        if heads[a] is None or heads[b] is None:
            return heads[b] is None and (heads[a] is not None or a < b)
        return (merge_order(heads[a]), a) < (merge_order(heads[b]), b)

    def play(run: int) -> None:
        node = (run + count) // 2
        while node > 0:
            if losers[node] < 0:  # while the tree is built: wait for the other side
                losers[node] = run
                return
            if wins(losers[node], run):
                losers[node], run = run, losers[node]
            node //= 2
        losers[0] = run

    for run in range(count):
        play(run)
    while count and heads[losers[0]] is not None:
        run = losers[0]
        yield heads[run]
        heads[run] = next(sources[run], None)
        play(run)


def capture_history(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the archives in ``folder``, ordered by URL key, time and page over all partitions."""
    names = [f.split()[0] for f in ENTRY.split(", ")]

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                entries = sorted((index_entry(*r) for r in read_records(batch.column("content")[i].as_py())), key=merge_order)
                columns = [list(c) for c in zip(*entries)] or [[] for _ in names]
                types = [pa.int64() if f.endswith("long") else pa.string() for f in ENTRY.split(", ")]
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(c, t) for c, t in zip(columns, types)), pa.array([batch.column("path")[i].as_py()] * len(entries), pa.string())],
                    names=[*names, "run"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs: dict[str, list[tuple]] = {}
        schema = None
        for batch in batches:
            schema = batch.schema
            for *entry, run in zip(*(c.to_pylist() for c in batch.columns)):
                runs.setdefault(run, []).append(tuple(entry))
        for run in runs.values():
            run.sort(key=merge_order)  # in order already, unless parts of a run arrived out of turn
        if schema is not None:
            merged = [list(c) for c in zip(*merge_runs([runs[r] for r in sorted(runs)]))]
            yield pa.RecordBatch.from_arrays([pa.array(c, schema.field(n).type) for c, n in zip(merged, names)], names=names)

    archives = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("path", "content")
    entries = materialised(archives.mapInArrow(index, ENTRY + ", run string"), "capture_index")
    return entries.repartitionByRange("url_key", "captured_at", "page_id").mapInArrow(merge, ENTRY)


def page_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and return the capture history.

    The table has no capture times; seconds counted by the page id stand in for them.
    """
    pages = read_table(spark, data_dir, "pages").select(
        "page_id", "url", "html", F.timestamp_seconds(F.pmod(F.coalesce("page_id", F.lit(0)), F.lit(10**9))).alias("captured_at"))
    folder = fresh_output_dir(spark, "warc")
    write_archives(pages, folder)
    return capture_history(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at")
