"""Write pages as WARC archives with a two-level capture index, and read them back through it."""

from __future__ import annotations

import base64
import bisect
import gzip
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorplan.llm.storage import stored
from sensorplan.session import run_dir

LINES = 500  # index lines in one compressed block
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INDEX = "file string, keys array<string>, offsets array<long>, lengths array<long>"
_RECORD = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def _member(data: bytes) -> bytes:
    return gzip.compress(data, compresslevel=4, mtime=0)


def _record(row: dict) -> bytes:
    """One WARC record, dated when it is written.  A revisit names its response's page and digest and carries no payload."""
    payload = (row["html"] or "").encode()
    revisit = row["refers_to"] is not None
    digest = base64.b32encode(bytes.fromhex(row["sha1"])).decode()
    url = (row["url"] or "").encode("unicode_escape").decode()
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"),
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "X-Page-ID": "" if row["page_id"] is None else row["page_id"],
        "X-Payload-Length": len(payload),
        "Content-Length": 0 if revisit else len(payload),
    }
    if revisit:
        headers |= {"WARC-Profile": IDENTICAL_PAYLOAD, "X-Refers-To-Page": row["refers_to"]}
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + (b"" if revisit else payload) + b"\r\n\r\n"


def _parsed(data: bytes) -> dict:
    head, _, rest = data.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    number = lambda name: int(value) if (value := headers.get(name)) else None
    return {
        "page_id": number("X-Page-ID"),
        "url": headers["WARC-Target-URI"].encode().decode("unicode_escape"),
        "payload_bytes": int(headers["X-Payload-Length"]),
        "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha1:"),
        "record_type": headers["WARC-Type"],
        "refers_to": number("X-Refers-To-Page"),
        "payload": rest[: int(headers["Content-Length"])],
    }


def _appended(folder: str, kind: str):
    """A new file in the shared folder.  Each attempt of a task has its own, so a lost one leaves no half result."""
    system, path = fs.FileSystem.from_uri(f"{folder}/{kind}")
    system.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}.gz"
    return f"{folder}/{kind}/{name}", system.open_output_stream(f"{path}/{name}", compression=None)


def _write_records(folder: str):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, out, at = None, None, 0
        for batch in batches:
            entries = []
            for row in batch.to_pylist():
                if out is None:
                    name, out = _appended(folder, "records")
                member = _member(_record(row))
                out.write(member)
                entries.append({"key": row["key"], "page_id": row["page_id"], "file": name, "offset": at, "length": len(member)})
                at += len(member)
            schema = pa.schema([("key", pa.string()), ("page_id", pa.int64()), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])
            yield pa.RecordBatch.from_pylist(entries, schema)
        if out:
            out.close()

    return work


def _write_index(folder: str):
    """Write sorted entries as compressed blocks and return the file's sparse directory: one key a block."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        name, out, at, block = None, None, 0, []
        directory: dict[str, list] = {"keys": [], "offsets": [], "lengths": []}

        def close_block() -> None:
            nonlocal at
            member = _member("".join("\t".join(map(str, line)) + "\n" for line in block).encode())
            out.write(member)
            for column, value in zip(directory.values(), (block[0][0], at, len(member)), strict=True):
                column.append(value)
            at += len(member)
            block.clear()

        for row in rows:
            if out is None:
                name, out = _appended(folder, "index")
            block.append((row["key"], row["file"], row["offset"], row["length"]))
            if len(block) == LINES:
                close_block()
        if block:
            close_block()
        if out:
            out.close()
            kinds = (pa.list_(pa.string()), pa.list_(pa.int64()), pa.list_(pa.int64()))
            lists = [pa.array([column], kind) for column, kind in zip(directory.values(), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array([name]), *lists], names=["file", *directory])

    return work


def capture_key(url: str = "url"):
    """The URL with its host's labels reversed, so that a site's captures sort together: ``com,example)/en/1``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.lower(F.regexp_extract(rest, r"^[^/?#]*", 0))
    key = F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), F.regexp_replace(rest, r"^[^/?#]*", ""))
    return F.regexp_replace(key, r"[\t\r\n]", " ")


def write_archive(pages: DataFrame) -> DataFrame:
    """Write one record per page and return the index directory, one row per index file.

    Of pages with equal payloads the one with the largest id is written in full, and the others
    refer to it.  A null html is an empty payload.  Repeated rows give repeated records; pages
    without an id refer to one that has an id, if there is one.
    """
    folder = run_dir(pages.sparkSession, "archive")
    rows = pages.select("page_id", "url", "html", F.sha1(F.coalesce("html", F.lit(""))).alias("sha1"), capture_key().alias("key"))
    largest = rows.groupBy("sha1").agg(F.max("page_id").alias("largest"))
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("largest")), F.col("largest"))
    written = rows.join(largest, "sha1").withColumn("refers_to", refers).drop("largest")
    entries = stored(written.mapInArrow(_write_records(folder), "key string, page_id long, file string, offset long, length long"), "entries")
    parts = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = entries.repartitionByRange(parts, "key", "page_id", "offset").sortWithinPartitions("key", "page_id", "offset")
    return stored(dealt.mapInArrow(_write_index(folder), _INDEX), "directory")


def _blocks(low: str, high: str | None):
    """Search each directory for the blocks that can hold keys from ``low`` up to, not including, ``high``."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                encoded = [key.encode() for key in row["keys"]]
                first = max(bisect.bisect_left(encoded, low.encode()) - 1, 0)
                last = len(encoded) if high is None else bisect.bisect_left(encoded, high.encode())
                found = [{"file": row["file"], "offset": row["offsets"][k], "length": row["lengths"][k]} for k in range(first, last)]
                yield pa.RecordBatch.from_pylist(found, pa.schema([("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())]))

    return work


def _range(opened: dict, file: str, offset: int, length: int) -> bytes:
    if file not in opened:
        if len(opened) >= 64:
            opened.pop(next(iter(opened))).close()
        system, path = fs.FileSystem.from_uri(file)
        opened[file] = system.open_input_file(path)
    return gzip.decompress(opened[file].read_at(length, offset))


def _read(low: str, high: str | None):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened: dict = {}
        kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary())
        schema = pa.schema(list(zip((part.split()[0] for part in _RECORD.split(", ")), kinds, strict=True)))
        for batch in batches:
            for block in batch.to_pylist():
                lines = [line.split("\t") for line in _range(opened, block["file"], block["offset"], block["length"]).decode().split("\n")[:-1]]
                wanted = [x for x in lines if x[0].encode() >= low.encode() and (high is None or x[0].encode() < high.encode())]
                records = []
                for _, file, offset, length in sorted(wanted, key=lambda x: (x[1], int(x[2]))):
                    records.append(_parsed(_range(opened, file, int(offset), int(length))))
                    if len(records) == 100:
                        yield pa.RecordBatch.from_pylist(records, schema)
                        records = []
                yield pa.RecordBatch.from_pylist(records, schema)

    return work


def read_archive(directory: DataFrame, low: str = "", high: str | None = None) -> DataFrame:
    """Read the records whose capture keys lie from ``low`` up to, not including, ``high``.

    A binary search in each sparse directory picks the index blocks, the blocks give the
    records' places, and only those byte ranges of the archives are read.
    """
    parts = int(directory.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = directory.mapInArrow(_blocks(low, high), "file string, offset long, length long").repartition(parts)
    return blocks.mapInArrow(_read(low, high), _RECORD)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the archive of all ``pages`` says about each page when it is read back."""
    directory = write_archive(spark.read.parquet(f"{tables_dir}/pages.parquet"))
    return read_archive(directory).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
