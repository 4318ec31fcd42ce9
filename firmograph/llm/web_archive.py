"""Web archives (WARC) with a two-level index of captures for reading single records.

Every page becomes one record of a ``.warc.gz`` file, compressed by itself. Of equal payloads
of ``LEAST_SHARED`` bytes or more, the page with the smallest id is stored and the others
refer to it. The index sorts captures by reversed host and path; each index file holds
compressed blocks of ``BLOCK_LINES`` captures and, at its end, a directory of the blocks'
first keys. A lookup searches the directory, then one block, and reads just the bytes of
the record.

Null payloads are empty, null addresses have an empty key, and rows with equal or null ids
are written one by one. Files go to a folder that all executors share; names are new in each
attempt, and only files that a finished task named are ever read.
"""

from __future__ import annotations

import bisect
import functools
import gzip
import hashlib
import json
import uuid
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_SHARED = 100
BLOCK_LINES = 1_000
ROWS_A_STEP = 500


def capture_key(url: str | None, page: int | None) -> str:
    """Reversed host, path and id, so that a site's captures are neighbours."""
    url = url or ""
    try:
        parts = urlsplit(url.strip())
        host = ",".join(reversed((parts.hostname or "").split(".")))
        place = f"{host}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")
    except ValueError:
        place = url
    return f"{quote(place, safe='/:=&?~#+!$,;@()*%')} {'-' if page is None else f'{page:020d}'}"


def record(page: int | None, url: str | None, html: str | None, first: int | None, date: str) -> bytes:
    """A response record, or a revisit of page ``first``."""
    payload = (html or "").encode("utf-8", "surrogatepass")
    digest = f"sha256:{hashlib.sha256(payload).hexdigest()}"
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    again = first is not None
    body = http if again else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if again else 'response'}", f"WARC-Record-ID: <urn:page:{'' if page is None else page}>",
            f"WARC-Date: {date}", f"WARC-Payload-Digest: {digest}", f"Payload-Length: {len(payload)}"]
    if url:
        head.append(f"WARC-Target-URI: {quote(url, safe='/:=&?~#+!$,;@()*%[]')}")
    if again:
        head += [f"WARC-Refers-To: <urn:page:{first}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def parse(raw: bytes) -> dict:
    """Fields of one record and, for a response, its payload, checked against its digest."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    number = lambda name: int(x) if (x := fields.get(name, "<urn:page:>")[10:-1]) else None
    out = {"page": number("WARC-Record-ID"), "type": fields["WARC-Type"], "first": number("WARC-Refers-To"),
           "size": int(fields["Payload-Length"]), "digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"), "payload": None}
    if out["type"] == "response":
        out["payload"] = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
        if len(out["payload"]) != out["size"] or hashlib.sha256(out["payload"]).hexdigest() != out["digest"]:
            raise ValueError(f"record of page {out['page']} is damaged")
    return out


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", html: str = "html",
                   date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write all pages; returns each capture's key, file, offset and length, which are written too."""
    spark = pages.sparkSession
    rows = pages.select(F.col(key).cast("long").alias("page"), F.col(url).cast("string").alias("url"), F.col(html).cast("string").alias("html"))
    rows = rows.withColumn("digest", F.sha2(F.col("html").cast("binary"), 256))
    shared = (rows.where(F.octet_length("html") >= LEAST_SHARED).groupBy("digest")
              .agg(F.count("*").alias("n"), F.min("page").alias("first")).where("n > 1").select("digest", "first"))
    first = F.when(~F.col("page").eqNullSafe(F.col("first")), F.col("first"))
    rows = rows.join(shared, "digest", "left").select("page", "url", "html", first.alias("first"))

    def write(batches):
        store, root = fs.FileSystem.from_uri(folder)
        name, at = f"{root}/{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(name, compression=None) as out:
            for batch in (x.slice(i, ROWS_A_STEP) for x in batches for i in range(0, len(x), ROWS_A_STEP)):
                found = []
                for row in zip(*[column.to_pylist() for column in batch.columns], strict=True):
                    member = gzip.compress(record(*row, date), 3, mtime=0)
                    out.write(member)
                    found.append((capture_key(row[1], row[0]), name, at, len(member)))
                    at += len(member)
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*found, strict=True))), names=["key", "file", "offset", "length"])

    rows.mapInArrow(write, "key string, file string, offset long, length long").write.parquet(f"{folder}/captures")
    return spark.read.parquet(f"{folder}/captures")


def write_index(captures: DataFrame, folder: str) -> DataFrame:
    """Sort captures into index files; returns each file's first key and name, which are written too."""
    spark = captures.sparkSession

    def write(batches):
        store, root = fs.FileSystem.from_uri(folder)
        name, at, block, directory = f"{root}/{uuid.uuid4().hex}.index", 0, [], []
        rows = (row for batch in batches for row in zip(*[column.to_pylist() for column in batch.columns], strict=True))
        with store.open_output_stream(name, compression=None) as out:
            def close():
                nonlocal at
                packed = gzip.compress("\n".join(json.dumps(x) for x in block).encode(), 3, mtime=0)
                directory.append((block[0][0], at, out.write(packed) or len(packed)))
                at += len(packed)
                block.clear()

            for row in rows:
                # Captures with one key stay in one block, or the search would miss some.
                if len(block) >= BLOCK_LINES and row[0] != block[-1][0]:
                    close()
                block.append(row)
            if block:
                close()
            end = gzip.compress(json.dumps(directory).encode(), 3, mtime=0)
            out.write(end + len(end).to_bytes(8, "little"))
        if directory:
            yield pa.RecordBatch.from_arrays([pa.array([directory[0][0]]), pa.array([name])], names=["first", "index"])

    ordered = captures.repartitionByRange("key").sortWithinPartitions("key").select("key", "file", "offset", "length")
    ordered.mapInArrow(write, "first string, index string").write.parquet(f"{folder}/indexes")
    return spark.read.parquet(f"{folder}/indexes")


class IndexFile:
    """The directory of one index file, and the block that was read last."""

    def __init__(self, store: fs.FileSystem, name: str):
        self.file = store.open_input_file(name)
        size = self.file.size()
        end = int.from_bytes(self.file.read_at(8, size - 8), "little")
        self.directory = json.loads(gzip.decompress(self.file.read_at(end, size - 8 - end)))
        self.starts, self.at = [x[0] for x in self.directory], -1

    def find(self, key: str) -> list[list]:
        at = bisect.bisect_right(self.starts, key) - 1
        if at < 0:
            return []
        if at != self.at:
            _, offset, length = self.directory[at]
            self.block = [json.loads(x) for x in gzip.decompress(self.file.read_at(length, offset)).decode().split("\n")]
            self.keys, self.at = [x[0] for x in self.block], at
        return self.block[bisect.bisect_left(self.keys, key):bisect.bisect_right(self.keys, key)]


def read_captures(wanted: DataFrame, indexes: DataFrame, folder: str, key: str = "page_id", url: str = "url",
                  payload: bool = False) -> DataFrame:
    """The records of the pages that ``wanted`` names by address and id, found through the index.

    Returns page, type, first (the page that a revisit refers to), size, digest and, if asked
    for, the payload of responses. Of the index only its files' names and first keys reach
    the driver.
    """
    files = sorted((r["first"], r["index"]) for r in indexes.collect())
    firsts = [x[0] for x in files]
    schema = "page long, type string, first long, size long, digest string" + ", payload binary" * payload

    def route(batches):
        for batch in batches:
            keys = [capture_key(*row) for row in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), pa.array([bisect.bisect_right(firsts, x) - 1 for x in keys], pa.int32())], names=["key", "at"])

    def read(batches):
        store, _ = fs.FileSystem.from_uri(folder)
        opened = functools.lru_cache(32)(store.open_input_file)
        index = functools.lru_cache(1)(lambda at: IndexFile(store, files[at][1]))
        for batch in (x.slice(i, ROWS_A_STEP) for x in batches for i in range(0, len(x), ROWS_A_STEP)):
            hits = [hit for name, at in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True) if at >= 0 for hit in index(at).find(name)]
            found = [parse(gzip.decompress(opened(file).read_at(length, offset))) for _, file, offset, length in hits]
            columns = [("page", pa.int64()), ("type", pa.string()), ("first", pa.int64()), ("size", pa.int64()), ("digest", pa.string())] + [("payload", pa.binary())] * payload
            yield pa.RecordBatch.from_arrays([pa.array([x[n] for x in found], t) for n, t in columns], names=[n for n, _ in columns])

    keys = wanted.select(F.col(url).cast("string"), F.col(key).cast("long")).distinct().mapInArrow(route, "key string, at int")
    return keys.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(read, schema)
