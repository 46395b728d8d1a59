"""Write and read WARC archives in Zstandard form: a dictionary frame, then one frame per record.

The dictionary lies in a skippable frame at the start of each archive, so every archive can be read alone.
Archives are written by Spark's own file writer and therefore reach any store that Spark reaches, with
its commit protocol: a lost executor leaves no half archive. That writer ends each row with a separator;
an empty skippable frame serves as one, which any Zstandard reader passes over.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwatch.llm.common import table, written
from lendwatch.session import shared_dir

FRAME_MAGIC = 0xFD2FB528
DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE = range(0x184D2A50, 0x184D2A60)
SEPARATOR = struct.pack("<II", 0x184D2A50, 0).decode("ascii")
DICTIONARY_BYTES = 32_768
SAMPLE_BYTES = 2_000_000  # of an archive's first records, to train its dictionary
PAGE_ID = "urn:page:"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None = None) -> bytes:
    """One WARC record. With ``refers_to`` it is a revisit: HTTP headers only, the payload is in that record."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    uri = "".join(c if c > " " else f"%{ord(c):02X}" for c in url or "about:blank")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{PAGE_ID}{'' if page_id is None else page_id}>",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Target-URI: {uri}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        head[2:2] = [f"WARC-Refers-To: <{PAGE_ID}{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def frames(records: Iterator[bytes]) -> Iterator[bytes]:
    """The archive of the records, frame by frame. The first records train the dictionary."""
    first: list[bytes] = []
    held = 0
    for item in records:
        first.append(item)
        held += len(item)
        if held >= SAMPLE_BYTES:
            break
    if not first:
        return
    try:
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, first)
    except zstandard.ZstdError:  # too few or too short records to learn from
        dictionary = zstandard.ZstdCompressionDict(b"".join(first)[:DICTIONARY_BYTES], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    data = dictionary.as_bytes()
    yield struct.pack("<II", DICTIONARY_MAGIC, len(data)) + data
    packer = zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_checksum=True)
    for group in (first, records):
        for item in group:
            yield packer.compress(item)


def unpack(data: bytes) -> Iterator[bytes]:
    """The records of an archive. Raises ValueError for anything but whole frames after a dictionary."""
    at, reader = 0, None
    view = memoryview(data)
    while at < len(data):
        if at + 8 > len(data):
            raise ValueError(f"archive ends inside a frame header at byte {at}")
        magic, size = struct.unpack_from("<II", data, at)
        if magic in SKIPPABLE:
            if at + 8 + size > len(data):
                raise ValueError(f"skippable frame at byte {at} is cut off")
            if magic == DICTIONARY_MAGIC and reader is None:
                content = bytes(view[at + 8 : at + 8 + size])
                if content[:4] == struct.pack("<I", FRAME_MAGIC):  # the dictionary itself may be compressed
                    content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
                reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))
            at += 8 + size
        elif magic == FRAME_MAGIC:
            one = (reader or zstandard.ZstdDecompressor()).decompressobj()
            parts = []
            while not one.eof:
                if at >= len(data):
                    raise ValueError("the last frame is cut off")
                chunk = view[at : at + 65_536]
                parts.append(one.decompress(chunk))
                at += len(chunk) - len(one.unused_data)
            yield b"".join(parts)
        else:
            raise ValueError(f"no frame starts at byte {at}")


def parse(data: bytes) -> tuple[dict[str, str], bytes]:
    """Headers (lower-case names) and block of one record, with version, header form and lengths checked."""
    head, found, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.split(b"\r\n")
    if not found or not version.startswith(b"WARC/1."):
        raise ValueError("not a WARC record")
    headers = {}
    for line in lines:
        name, colon, value = line.decode("utf-8").partition(":")
        if not colon or not name.strip():
            raise ValueError(f"bad header line {line[:80]!r}")
        headers[name.strip().lower()] = value.strip()
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - headers.keys()
    if missing:
        raise ValueError(f"record without {', '.join(sorted(missing))}")
    length = int(headers["content-length"])
    if length != len(rest) - 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"block of {len(rest) - 4} bytes, {length} announced")
    return headers, rest[:length]


def _page_id(value: str | None) -> int | None:
    number = (value or "").strip("<>").removeprefix(PAGE_ID)
    return int(number) if number else None


def describe(data: bytes) -> tuple:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to, target_uri), the payload checked."""
    headers, block = parse(data)
    if "warc-payload-digest" not in headers:
        raise ValueError(f"{headers['warc-record-id']} has no payload digest")
    http, _, payload = block.partition(b"\r\n\r\n")
    size = next((int(line.split(b":")[1]) for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")), len(payload))
    digest = headers["warc-payload-digest"].removeprefix("sha1:")
    if headers["warc-type"] == "response" and (len(payload) != size or payload_digest(payload) != digest):
        raise ValueError(f"payload of {headers['warc-record-id']} differs from its headers")
    return _page_id(headers["warc-record-id"]), size, digest, headers["warc-type"], _page_id(headers.get("warc-refers-to")), headers.get("warc-target-uri")


def write_archives(pages: DataFrame, path: str) -> None:
    """Write one archive per partition of ``pages`` (page_id, url, html) below ``path``.

    Of pages with equal payloads the one with the largest page_id is stored in full, the others as
    revisits of it. A null html is an empty payload. Rows with that same page_id and payload are all stored in
    full, and so are rows without a page_id if no equal row has one. Other columns are ignored.
    """
    pages = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"))
    digests = pages.select("page_id", F.sha1("html").alias("digest"))
    latest = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    # Only repeated payloads are in this table; by its written size Spark sends it out or shuffles.
    latest = written(latest.select("digest", "refers_to"), "warc-repeated")
    rows = pages.withColumn("digest", F.sha1("html")).join(latest, "digest", "left")
    rows = rows.select("page_id", "url", "html", F.when(~F.col("page_id").eqNullSafe(F.col("refers_to")), F.col("refers_to")).alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (record(page, url, html.encode(), other) for batch in batches for page, url, html, other in zip(*(c.to_pylist() for c in batch.columns)))
        for frame in frames(records):
            yield pa.RecordBatch.from_arrays([pa.array([frame], pa.binary())], ["frame"])

    rows.mapInArrow(run, "frame binary").select(F.col("frame").cast("string").alias("value")).write.option("lineSep", SEPARATOR).text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives below ``path``; a damaged archive fails with its position."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string())
        names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "target_uri"]
        for batch in batches:
            for content in batch.column(0):
                rows = [describe(item) for item in unpack(content.as_py())]
                columns = list(zip(*rows)) or [[]] * len(names)
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, target_uri string"
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, schema)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the pages table as archives in the shared folder and return the index read back from them."""
    path = f"{shared_dir(spark)}/lendwatch-llm/archives-{uuid.uuid4().hex}"
    write_archives(table(spark, data_dir, "pages"), path)
    return read_archives(spark, path)
