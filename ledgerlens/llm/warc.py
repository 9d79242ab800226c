"""Web archives: one gzip member per record, written by Spark and read back record by record.

Archives go through Spark's text writer, so that its commit protocol covers lost
tasks and any file system works. That writer ends every row with a separator.
A gzip member ends with its length as four little-endian bytes, the last of
which is zero below 16 MB; so the separator is that zero byte, and the row is
the member without it. A larger member is followed by an empty one, which ends
in a zero byte as well.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.storage import join_measured, stored
from ledgerlens.session import run_folder

RECORDS_PER_FILE = 2_000
READ_BYTES = 1 << 16
_DATE = "2024-01-01T00:00:00Z"
_RECORD = "<urn:page:{}>"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as archives state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _member(data: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def encode_record(record_id: int, url: str, payload: bytes, refers_to: int | None) -> bytes:
    """One record as a gzip member; a revisit holds the HTTP header but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    clean = url.translate({13: "%0D", 10: "%0A"})
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {_RECORD.format(record_id)}",
            f"WARC-Date: {_DATE}", f"WARC-Target-URI: {clean}", f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        head[4:4] = [f"WARC-Refers-To: {_RECORD.format(refers_to)}",
                     "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    data = "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"
    return _member(data) + (_member(b"") if len(data) >= 1 << 24 else b"")


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), 500):
            rows = batch.slice(start, 500).to_pydict()
            records = [encode_record(i, u or "", (h or "").encode(), r)[:-1]
                       for i, u, h, r in zip(rows["id"], rows["url"], rows["html"], rows["refers_to"])]
            yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["record"])


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   min_revisit_bytes: int = 0) -> None:
    """Write one record per page to archives in the new folder ``path``.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes, the one
    with the smallest id is a response and the others are revisits that refer to
    it. A null payload is empty; a null URL is written as empty. Ids must not be
    null; rows that repeat an id and a payload are all written as responses if theirs is the smallest id.
    """
    payload = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    sizes = pages.where(F.octet_length(payload) >= min_revisit_bytes)
    digests = stored(sizes.select(F.col(id_col).cast("long").alias("id"), F.unhex(F.sha1(payload)).alias("digest")), "page-digests")
    groups = digests.groupBy("digest").agg(F.min("id").alias("refers_to"), F.max("id").alias("last")).where("last > refers_to")
    firsts = stored(groups.select("digest", "refers_to"), "page-copies")
    revisits = stored(
        join_measured(digests, firsts, "digest", "inner", 48).where("id > refers_to").select("id", "digest", "refers_to").distinct(),
        "page-revisits",
    )
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    rows = rows.withColumn("digest", F.unhex(F.sha1(F.coalesce("html", F.lit("")).cast("binary"))))
    records = join_measured(rows, revisits, ["id", "digest"], "left", 64).select("id", "url", "html", "refers_to")
    (records.mapInArrow(_encode, "record binary").select(F.col("record").cast("string").alias("value"))
     .write.option("lineSep", "\0").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def read_members(data: bytes | memoryview, step: int = READ_BYTES) -> Iterator[bytes]:
    """The contents of each gzip member in turn, decompressed ``step`` bytes at a time."""
    view, place = memoryview(data), 0
    while place < len(view):
        unpacker, parts = zlib.decompressobj(31), []
        while not unpacker.eof:
            if place >= len(view):
                raise ValueError("the archive ends inside a record")
            piece = view[place : place + step]
            parts.append(unpacker.decompress(piece))
            place += len(piece) - len(unpacker.unused_data)
        if content := b"".join(parts):
            yield content


def parse_record(record: bytes) -> dict:
    """Headers, payload length and reference of one record; its length and digest are verified."""
    head, _, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    fields = {name.lower(): value.strip() for name, _, value in (x.partition(":") for x in lines)}
    size = int(fields["content-length"])
    if not version.startswith("WARC/") or rest[size:] != b"\r\n\r\n":
        raise ValueError(f"broken frame in record {fields.get('warc-record-id')}")
    http, _, payload = rest[:size].partition(b"\r\n\r\n")
    length = next(int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:"))
    stated, revisit = fields["warc-payload-digest"].removeprefix("sha1:"), fields["warc-type"] == "revisit"
    if not revisit and (len(payload) != length or payload_digest(payload) != stated):
        raise ValueError(f"wrong payload in record {fields['warc-record-id']}")
    number = lambda name: int(fields[name].removeprefix("<urn:page:").removesuffix(">")) if name in fields else None
    return {"record_id": number("warc-record-id"), "url": fields["warc-target-uri"], "payload": None if revisit else payload,
            "payload_bytes": length, "payload_digest": stated, "record_type": fields["warc-type"], "refers_to": number("warc-refers-to")}


_READ_SCHEMA = pa.schema([("record_id", pa.int64()), ("url", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()),
                          ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """One row per record of all archives in a folder; a broken frame or digest raises an error.

    ``payload`` is null for revisits, and for all records unless ``with_payload``.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for record in read_members(content.as_buffer()):
                    row = parse_record(record)
                    rows.append(row if with_payload else row | {"payload": None})
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_pylist(rows, _READ_SCHEMA)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, _READ_SCHEMA)

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(read, "record_id bigint, url string, payload binary, payload_bytes bigint, payload_digest string, "
                                  "record_type string, refers_to bigint")


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Write all pages to new archives and list their records as read back."""
    path = run_folder(pages.sparkSession, "archives")
    write_archives(pages, path)
    return read_archives(pages.sparkSession, path, with_payload=False)
