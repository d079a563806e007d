"""Web archives: writing pages as WARC records, and normalising archives for access to single records.

Crawlers often write one archive as a single gzip stream, in which no record can be read without inflating all
that stands before it. The normaliser inflates such a file once from start to end, rewrites every record as a
gzip member of its own, and writes an index of the members' places beside the new file. A record whose payload
another record holds becomes a short ``revisit`` record that refers to it.

Archives lie in a folder that all executors share, through any file system that pyarrow can open. File names
carry the number of the task attempt, and later steps read only files that a finished attempt has named.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import json
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.exact_dedup import merge_runs
from landfall.llm.storage import stored
from landfall.plans.workspace import new_workspace

GZIP = zlib.MAX_WBITS | 16
RECORDS_PER_BATCH = 2000
HTTP_LINES = re.compile(rb"(?:[^\r\n]+\r\n)*\r\n")

WRITTEN = "file string, record long, page_id long, payload_digest string, payload_bytes long"
INDEXED = "file string, start long, length long"
READ = "page_id long, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"


class Record(NamedTuple):
    headers: dict[str, str]
    block: bytes

    def to_bytes(self) -> bytes:
        lines = [f"{k}: {v}\r\n" for k, v in (self.headers | {"Content-Length": str(len(self.block))}).items()]
        return b"".join([b"WARC/1.1\r\n", "".join(lines).encode(), b"\r\n", self.block, b"\r\n\r\n"])


def read_record(stream: BinaryIO) -> Record | None:
    """The next record of an inflated archive, or None at its end."""
    if not stream.readline():
        return None
    headers = {}
    while (line := stream.readline().rstrip(b"\r\n")):
        name, _, value = line.decode().partition(": ")
        headers[name] = value
    block = stream.read(int(headers["Content-Length"]))
    stream.read(4)
    return Record(headers, block)


def page_urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def urn_page(urn: str | None) -> int | None:
    number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def response(page_id: int | None, url: str | None, payload: bytes, date: str) -> Record:
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    headers = {
        "WARC-Type": "response", "WARC-Record-ID": page_urn(page_id), "WARC-Date": date, "WARC-Target-URI": target,
        "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http;msgtype=response",
    }
    return Record(headers, http.encode() + payload)


def revisit(record: Record, refers_to: int) -> Record:
    """``record`` without its payload, which is that of page ``refers_to``; the HTTP lines keep its length."""
    headers = record.headers | {
        "WARC-Type": "revisit", "WARC-Refers-To": page_urn(refers_to),
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
    }
    return Record(headers, HTTP_LINES.match(record.block)[0])


def write_archives(pages: DataFrame, folder: str, id_col: str, url_col: str, html_col: str) -> DataFrame:
    """Write the pages of every partition as one gzip stream of ``response`` records; returns ``WRITTEN`` rows."""
    date = dt.datetime.now(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, store = TaskContext.get(), fs.FileSystem.from_uri(folder)
        name = f"crawl-{task.partitionId():06d}-{task.taskAttemptId()}.warc.gz"
        store[0].create_dir(store[1], recursive=True)
        number = 0
        with store[0].open_output_stream(f"{store[1]}/{name}", compression=None) as out:
            stream = zlib.compressobj(1, zlib.DEFLATED, GZIP)
            for batch in batches:
                rows = []
                for page_id, url, html in zip(*batch.columns, strict=True):
                    payload = (html.as_py() or "").encode()
                    record = response(page_id.as_py(), url.as_py(), payload, date)
                    out.write(stream.compress(record.to_bytes()))
                    digest = record.headers["WARC-Payload-Digest"].removeprefix("sha1:")
                    rows.append((name, number, page_id.as_py(), digest, len(payload)))
                    number += 1
                if rows:
                    yield pa.RecordBatch.from_pandas(pd.DataFrame(rows, columns=["file", "record", "page_id", "payload_digest", "payload_bytes"]).astype({"page_id": "Int64"}), preserve_index=False)
            out.write(stream.flush())

    return pages.select(F.col(id_col).cast("long"), F.col(url_col), F.col(html_col)).mapInArrow(write, WRITTEN)


def normalise_archives(records: DataFrame, source: str, target: str) -> DataFrame:
    """Rewrite archives of ``source`` into ``target`` with one gzip member a record and an index beside each file.

    ``records`` names every record to rewrite by ``file`` and ``record`` (its number in the file), with the page
    its payload ``refers_to`` or null. The index of ``x.warc.gz`` is ``x.index.jsonl``, a line for each member with
    its place, length and record id. Returns the places as rows too. The records of one file are one group, so a
    group is as large as one archive file.
    """

    def rewrite(group: pd.DataFrame) -> pd.DataFrame:
        old, name = group["file"].iloc[0], f"{group['file'].iloc[0].removesuffix('.warc.gz')}-{TaskContext.get().taskAttemptId()}"
        refers_to = dict(zip(group["record"], group["refers_to"], strict=True))
        (store, read_from), (_, write_to) = fs.FileSystem.from_uri(source), fs.FileSystem.from_uri(target)
        store.create_dir(write_to, recursive=True)
        places, at, number = [], 0, 0
        with (
            store.open_input_stream(f"{read_from}/{old}", compression=None) as raw,
            gzip.GzipFile(fileobj=raw) as stream,
            store.open_output_stream(f"{write_to}/{name}.warc.gz", compression=None) as out,
            store.open_output_stream(f"{write_to}/{name}.index.jsonl", compression=None) as index,
        ):
            while (record := read_record(stream)) is not None:
                page = refers_to[number]
                member = gzip.compress((record if page is None else revisit(record, int(page))).to_bytes(), 6, mtime=0)
                out.write(member)
                place = {"id": record.headers["WARC-Record-ID"], "start": at, "length": len(member)}
                index.write(json.dumps(place).encode() + b"\n")
                places.append((f"{name}.warc.gz", at, len(member)))
                at, number = at + len(member), number + 1
        return pd.DataFrame(places, columns=["file", "start", "length"])

    partitions = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return records.select("file", "record", F.col("refers_to").cast("string")).repartition(partitions, "file").groupBy("file").applyInPandas(rewrite, INDEXED)


def read_archives(places: DataFrame, folder: str) -> DataFrame:
    """Read single records of normalised archives by their places; returns ``READ`` rows, payloads null for revisits."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        schema = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])
        name, archive = None, None
        for batch in batches:
            for first in range(0, batch.num_rows, RECORDS_PER_BATCH):
                rows = []
                for file, start, length in zip(*(c.to_pylist() for c in batch.slice(first, RECORDS_PER_BATCH).columns), strict=True):
                    if file != name:
                        name, archive = file, store.open_input_file(f"{root}/{file}")
                    archive.seek(start)
                    with gzip.GzipFile(fileobj=pa.BufferReader(archive.read(length))) as stream:
                        rows.append(parse(read_record(stream)))
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

    partitions = int(places.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = places.select("file", "start", "length").repartitionByRange(partitions, "file", "start")
    return ordered.sortWithinPartitions("file", "start").mapInArrow(read, READ)


def parse(record: Record) -> tuple:
    headers, http = record.headers, HTTP_LINES.match(record.block)[0]
    whole = headers["WARC-Type"] == "response"
    return (
        urn_page(headers["WARC-Record-ID"]), headers["WARC-Type"], urn_page(headers.get("WARC-Refers-To")),
        headers["WARC-Payload-Digest"].removeprefix("sha1:"), int(re.search(rb"Content-Length: (\d+)", http)[1]),
        record.block[len(http) :] if whole else None,
    )


def archive_pages(
    pages: DataFrame, smallest_revisit: int = 0, folder: str | None = None,
    id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
) -> DataFrame:
    """Archive every page, normalise the archives and read all records back from them.

    Of pages with equal payloads of at least ``smallest_revisit`` bytes, the one with the largest id is written in
    full and the others refer to it. Returns ``page_id``, ``record_type`` (response or revisit), ``refers_to``,
    ``payload_digest`` (SHA-1 in base32), ``payload_bytes`` and ``payload`` (null for a revisit), one row per input
    row. A null page is an empty payload. Pages without an id never serve as the target of a revisit unless the
    whole group has none; then each is written in full, as is a row repeated with the same id. An empty table gives
    an empty result; other columns are ignored. ``folder`` keeps the archives; by default they lie in a fresh
    folder of the session's shared storage.
    """
    folder = folder or new_workspace(pages.sparkSession, "archives")
    written = stored(write_archives(pages, f"{folder}/crawl", id_col, url_col, html_col), "archive-records")
    repeats = ~F.col("page_id").eqNullSafe(F.col("keep_id")) & (F.col("payload_bytes") >= smallest_revisit)
    records = merge_runs(written, ["payload_digest"], "page_id").withColumn("refers_to", F.when(repeats, F.col("keep_id")))
    places = stored(normalise_archives(records, f"{folder}/crawl", f"{folder}/archive"), "archive-index")
    return read_archives(places, f"{folder}/archive")
