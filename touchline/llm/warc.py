"""Web archives (WARC) with a two-level capture index.

Every page becomes one record, compressed by itself, so a record can be read
without the rest of its file.  A payload of at least 1000 bytes that occurs
several times is stored once; the other captures are revisit records.

The index sorts captures by URL key (host parts reversed, so that a site's
pages lie together) into compressed blocks.  A sparse directory holds the
first capture of each block: about 150 bytes for every 3000 captures.  A lookup
searches the directory, reads one block, and then only the bytes of the
records it needs.

Archives lie in any store that Spark and Arrow both reach (file, hdfs, s3, gs).
"""

from __future__ import annotations

import base64
import bisect
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.session import checkpoint_root

LEAST_REVISIT_BYTES = 1000
BLOCK_CAPTURES = 3000
FILE_BYTES = 1 << 30
_LEVEL = 3

_PLACE = "url_key string, page_id long, file string, offset long, length long"
# The first four place the block among all captures; a key may fill several blocks in several files.
_BLOCK = ("first_key string, first_page long, first_file string, first_offset long, "
          "file string, offset long, length long")
_RECORD = ("page_id long, record_type string, target_uri string, refers_to long, payload_digest string, "
           "payload_bytes long, payload binary")


def url_key(url: Column) -> Column:
    """``com,example,www)/path?query`` for ``http://www.example.com/path?query``; an empty key for null."""
    parts = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#]*)([^#]*)"
    host = F.array_join(F.reverse(F.split(F.lower(F.regexp_extract(url, parts, 1)), r"\.")), ",")
    key = F.when(url.rlike(parts), F.concat(host, F.lit(")"), F.regexp_extract(url, parts, 2))).otherwise(url)
    return F.regexp_replace(F.coalesce(key, F.lit("")), r"[\x00-\x20]", "%20")


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", folder))


def _schema(ddl: str) -> pa.Schema:
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in map(str.split, ddl.split(", "))])


def _rows(rows: list[tuple], ddl: str) -> pa.RecordBatch:
    schema = _schema(ddl)
    columns = zip(*rows) if rows else [[]] * len(schema)
    return pa.record_batch([pa.array(c, type=f.type) for c, f in zip(columns, schema)], schema=schema)


def _block_order(entry: tuple) -> tuple:
    """Sorts directory entries as Spark sorts the captures: by key, page (null first), file and offset."""
    key, page, file, offset = entry[:4]
    return key, page is not None, page or 0, file, offset


def record_bytes(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None,
                 date: str) -> bytes:
    """One compressed record: a response, or a revisit of another page's equal payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    uri = re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m.group()):02X}", url or "")
    revisit = "" if refers_to is None else (
        "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"
        f"WARC-Refers-To: <urn:page:{refers_to}>\r\n")
    head = (f"WARC/1.1\r\nWARC-Type: {'response' if refers_to is None else 'revisit'}\r\n"
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>\r\nWARC-Date: {date}\r\n"
            f"WARC-Target-URI: {uri}\r\n"
            f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}\r\n{revisit}"
            f"Content-Type: application/http; msgtype=response\r\nContent-Length: {len(block)}\r\n\r\n")
    return gzip.compress(head.encode() + block + b"\r\n\r\n", _LEVEL, mtime=0)


def parse_record(data: bytes) -> tuple:
    """The fields of ``_RECORD`` from one compressed record."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: next((int(x) for x in re.findall(r"<urn:page:(-?\d+)>", fields.get(name, ""))), None)
    if fields["WARC-Type"] == "response":
        digest, size = hashlib.sha1(payload).hexdigest(), len(payload)
    else:
        digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
        size, payload = int(re.search(rb"Content-Length: (\d+)", http)[1]), None
    return (number("WARC-Record-ID"), fields["WARC-Type"], fields["WARC-Target-URI"], number("WARC-Refers-To"),
            digest, size, payload)


def write_archive(pages: DataFrame, folder: str, date: str = "2000-01-01T00:00:00Z") -> None:
    """Write ``pages`` (page_id, url, html) as archive files with their index below ``folder``, which must be new.

    Of equal payloads, the one with the largest page_id is kept; pages that
    share a page_id but not a payload each keep their own.  A null
    payload is empty; a null URL has an empty key.  A task that is run again
    writes a new file; only files named in the index are ever read.
    """
    payload = F.coalesce(F.encode("html", "utf-8"), F.lit(b""))
    pages = pages.select("page_id", "url", payload.alias("payload"))
    facts = pages.where(F.length("payload") >= LEAST_REVISIT_BYTES).select("page_id", F.sha1("payload").alias("digest"))
    kept = facts.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    revisits = (facts.join(kept, "digest").where("page_id != refers_to")
                .select("page_id", "digest", "refers_to").distinct())
    records = (pages.withColumn("digest", F.sha1("payload")).join(revisits, ["page_id", "digest"], "left")
               .select("page_id", "url", "payload", "digest", "refers_to",
                       url_key(F.col("url")).alias("url_key")))

    def write_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = _store(folder)
        file = out = None
        for batch in batches:
            places = []
            for page_id, url, data, digest, refers_to, key in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None or out.tell() > FILE_BYTES:
                    if out is not None:
                        out.close()
                    file = f"records-{uuid.uuid4()}.warc.gz"
                    out = store.open_output_stream(f"{top}/{file}", compression=None)
                record = record_bytes(page_id, url, data, digest, refers_to, date)
                places.append((key, page_id, file, out.tell(), len(record)))
                out.write(record)
            yield _rows(places, _PLACE)
        if out is not None:
            out.close()

    _store(folder)[0].create_dir(_store(folder)[1])
    records.mapInArrow(write_records, _PLACE).write.parquet(f"{folder}/captures")
    spark = pages.sparkSession
    sorted_captures = (spark.read.schema(_PLACE).parquet(f"{folder}/captures")
                       .repartitionByRange("url_key", "page_id", "file", "offset")
                       .sortWithinPartitions("url_key", "page_id", "file", "offset"))

    def write_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = _store(folder)
        file, at, out, first, lines = f"index-{uuid.uuid4()}.gz", 0, None, None, []

        def close_block():
            nonlocal at, out
            out = out or store.open_output_stream(f"{top}/{file}", compression=None)
            data = gzip.compress("".join(lines).encode(), _LEVEL, mtime=0)
            out.write(data)
            entry = (*first, file, at, len(data))
            at += len(data)
            lines.clear()
            return _rows([entry], _BLOCK)

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if not lines:
                    first = row[:4]
                lines.append(" ".join(map(str, row)) + "\n")
                if len(lines) == BLOCK_CAPTURES:
                    yield close_block()
        if lines:
            yield close_block()
        if out is not None:
            out.close()

    sorted_captures.mapInArrow(write_blocks, _BLOCK).write.parquet(f"{folder}/directory")


def find_captures(keys: DataFrame, folder: str) -> DataFrame:
    """Where the captures of the given URL keys (column ``url_key``) lie: url_key, page_id, file, offset, length."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = _store(folder)
        directory, held, lines = None, None, []
        for batch in batches:
            if directory is None:
                table = pq.read_table(f"{top}/directory", filesystem=store, schema=_schema(_BLOCK))
                directory = sorted(zip(*(c.to_pylist() for c in table.columns)), key=_block_order)
                firsts = [d[0] for d in directory]
            for key in batch["url_key"].to_pylist():
                # The key's captures may begin in the block before the first one that starts with it.
                block = max(0, bisect.bisect_left(firsts, key) - 1)
                while block < len(directory) and firsts[block] <= key:
                    if held != block:
                        file, offset, length = directory[block][4:]
                        with store.open_input_file(f"{top}/{file}") as source:
                            lines = gzip.decompress(source.read_at(length, offset)).decode().split("\n")[:-1]
                        held = block
                    found = []
                    for line in lines[bisect.bisect_left(lines, key + " "):]:
                        own, page_id, file, offset, length = line.split(" ")
                        if own != key:
                            break
                        found.append((own, None if page_id == "None" else int(page_id), file, int(offset), int(length)))
                    if found:
                        yield _rows(found, _PLACE)
                    block += 1

    wanted = keys.select("url_key").distinct().repartitionByRange("url_key").sortWithinPartitions("url_key")
    return wanted.mapInArrow(search, _PLACE)


def read_records(places: DataFrame, folder: str) -> DataFrame:
    """The records at the given places, each read by its byte range.

    Columns: page_id, record_type, target_uri, refers_to, payload_digest,
    payload_bytes and payload (null for revisits, whose payload is that of
    the page they refer to).
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = _store(folder)
        held, source = None, None
        for batch in batches:
            records = []
            for file, offset, length in zip(*(batch[c].to_pylist() for c in ("file", "offset", "length"))):
                if file != held:
                    if source is not None:
                        source.close()
                    held, source = file, store.open_input_file(f"{top}/{file}")
                records.append(parse_record(source.read_at(length, offset)))
                if len(records) == 256:
                    yield _rows(records, _RECORD)
                    records = []
            if records:
                yield _rows(records, _RECORD)
        if source is not None:
            source.close()

    return places.repartitionByRange("file", "offset").sortWithinPartitions("file", "offset").mapInArrow(read, _RECORD)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, then find and read every capture again through the index."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url", "html")
    folder = f"{checkpoint_root(spark)}/archive-{uuid.uuid4()}"
    write_archive(pages, folder)
    places = find_captures(pages.select(url_key(F.col("url")).alias("url_key")), folder)
    return read_records(places, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
