"""WARC archives with a two-level capture index.

Archives hold one gzip member per record.  The index sorts captures by
reversed-host URL key into shards of compressed blocks; each shard ends with a
sparse directory of the first key of every block.  A look-up searches the
shards, then the directory, reads one block and then only the record's bytes.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumage.llm.storage import NewFile, RangeReader
from plumage.llm.tables import written
from plumage.llm.url_parts import sort_key_of
from plumage.session import scratch_path

REVISIT_MIN_BYTES = 100
BLOCK_LINES = 2000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_ENTRY = "key string, file string, at bigint, size bigint"
_ENTRY_NAMES = ["key", "file", "at", "size"]


def mark_revisits(pages: DataFrame, min_bytes: int = REVISIT_MIN_BYTES) -> DataFrame:
    """``page_id, url, html, refers_to``: the smallest page id with the same payload, else null.

    Payloads under ``min_bytes`` bytes never refer to another page.
    """
    payload = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    digests = pages.select("page_id", F.sha2(payload, 256).alias("digest"), F.octet_length(payload).alias("n"))
    digests = digests.where(F.col("n") >= min_bytes)
    firsts = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("copies"))
    firsts = firsts.where("copies > 1").drop("copies")
    revisits = digests.join(firsts, "digest").where("page_id <> refers_to").select("page_id", "refers_to").distinct()
    return pages.select("page_id", "url", "html").join(revisits, "page_id", "left")


def capture_key(url="url", page_id="page_id"):
    """The index key: URL key and capture id, so each capture of a URL has its own."""
    return F.concat(sort_key_of(F.col(url)), F.lit(" "), F.format_string("%020d", F.col(page_id)))


def _record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    body = http + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:capture:{page_id}>", "WARC-Date": date,
        "WARC-Target-URI": "%20".join((url or "about:blank").split()),
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}",
        "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(body))}
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:capture:{refers_to}>", "WARC-Profile": PROFILE}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return gzip.compress(head.encode() + body + b"\r\n\r\n", 6, mtime=0)


def write_archives(pages: DataFrame, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record per page with ``page_id, url, html, refers_to``; returns index entries.

    A null payload is empty, a null URL is written as ``about:blank``.
    """
    folder = scratch_path(pages.sparkSession, "archives")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = None
        for batch in batches:
            rows = []
            for key, page_id, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                out = out or NewFile(folder, ".warc.gz")
                data = _record(page_id, url, (html or "").encode(), refers_to, date)
                rows.append((key, out.uri, out.append(data), len(data)))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], _ENTRY_NAMES)
        if out:
            out.close()

    records = pages.select(capture_key().alias("key"), "page_id", "url", "html", "refers_to")
    return written(records.mapInArrow(write, _ENTRY), "captures")


def build_index(entries: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Write the sorted index; returns its shards: ``file, first_key, directory_at, directory_size``."""
    folder = scratch_path(entries.sparkSession, "capture-index")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, directory, block = None, [], []

        def flush():
            data = zlib.compress(json.dumps(block).encode())
            directory.append((block[0][0], out.append(data), len(data)))

        for batch in batches:
            for entry in zip(*(c.to_pylist() for c in batch.columns)):
                out = out or NewFile(folder, ".index")
                # Equal keys stay in one block, so a look-up reads just one.
                if len(block) >= block_lines and entry[0] != block[-1][0]:
                    flush()
                    block = []
                block.append(entry)
        if out:
            flush()
            data = zlib.compress(json.dumps(directory).encode())
            shard = {"file": out.uri, "first_key": directory[0][0], "directory_at": out.append(data),
                     "directory_size": len(data)}
            out.close()
            yield pa.RecordBatch.from_pylist([shard])

    ordered = entries.select(*_ENTRY_NAMES).repartitionByRange("key").sortWithinPartitions("key")
    return written(ordered.mapInArrow(
        write, "file string, first_key string, directory_at bigint, directory_size bigint"), "index-shards")


def find_captures(shards: DataFrame, keys: DataFrame) -> DataFrame:
    """Index entries of the captures whose ``key`` is asked for; unknown keys give no row.

    The shard list (one row per task that built the index) goes to every task.
    Keys are sorted first, so a task reads each block at most once.
    """
    known = sorted((r.first_key, r.file, r.directory_at, r.directory_size) for r in shards.collect())
    firsts = [shard[0] for shard in known]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, shard_at, block_at = RangeReader(), None, None
        directory, starts, block, names = [], [], [], []
        for batch in batches:
            rows = []
            for key in batch.column(0).to_pylist():
                shard = bisect_right(firsts, key) - 1
                if shard < 0:
                    continue
                if shard != shard_at:
                    _, file, at, size = known[shard]
                    directory = json.loads(zlib.decompress(reader.read(file, at, size)))
                    starts, shard_at, block_at = [d[0] for d in directory], shard, None
                entry = bisect_right(starts, key) - 1
                if entry != block_at:
                    _, at, size = directory[entry]
                    block = json.loads(zlib.decompress(reader.read(known[shard][1], at, size)))
                    names, block_at = [line[0] for line in block], entry
                rows += block[bisect_left(names, key):bisect_right(names, key)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], _ENTRY_NAMES)
        reader.close()

    asked = keys.select("key").distinct().repartitionByRange("key").sortWithinPartitions("key")
    return asked.mapInArrow(find, _ENTRY)


def _parse(record: bytes) -> dict:
    head, body = gzip.decompress(record).split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, payload = body[: int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
    size = int(http.rsplit(b"Content-Length: ", 1)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    number = lambda value: int(value.strip("<>").rsplit(":", 1)[1])
    return {"page_id": number(fields["WARC-Record-ID"]), "url": fields["WARC-Target-URI"], "payload_bytes": size,
            "payload_digest": digest, "record_type": fields["WARC-Type"],
            "refers_to": number(fields["WARC-Refers-To"]) if revisit else None,
            "payload": None if revisit else payload}


def read_captures(entries: DataFrame, *, with_payload: bool = True) -> DataFrame:
    """Read the records of index entries by byte range and check their digests.

    A revisit has no payload of its own; its size and digest are those of the
    response it refers to.
    """
    fields = [("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
              ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())]
    fields += [("payload", pa.binary())] * with_payload

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = RangeReader()
        for batch in batches:
            places = zip(*(batch.column(n).to_pylist() for n in ("file", "at", "size")))
            for _, part in groupby(enumerate(places), lambda x: x[0] // 256):
                rows = [_parse(reader.read(*place)) for _, place in part]
                yield pa.RecordBatch.from_pylist(rows, pa.schema(fields))
        reader.close()

    schema = ("page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, "
              "refers_to bigint" + ", payload binary" * with_payload)
    return entries.repartitionByRange("file", "at").sortWithinPartitions("file", "at").mapInArrow(read, schema)
