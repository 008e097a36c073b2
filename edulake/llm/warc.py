"""Web archives: WARC records in Zstandard files, one frame per record, with a shared dictionary.

A file starts with a skippable frame that holds the dictionary; every record
is a frame of its own, so records can be decoded one by one.  Pages with equal
payloads are stored once: the others become ``revisit`` records.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edulake.llm.common import PAGES, file_rows, output_folder, stored, write_file
from edulake.sources.tables import read_table

VERSION = b"WARC/1.1"
DICTIONARY_FRAME = 0x184D2A5D
_FRAME = struct.Struct("<II")
_ZSTD_FRAME = b"\x28\xb5\x2f\xfd"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_URI = "urn:page:"
# Pages that the dictionary is trained on, and the longest of them.
SAMPLE_PAGES = 500
SAMPLE_BYTES = 50_000


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def train_dictionary(samples: list[bytes], size: int = 32_768) -> bytes:
    """A Zstandard dictionary for similar records; empty if the samples are too few to train one."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes() if len(samples) > 7 else b""
    except zstandard.ZstdError:
        return b""


def record_bytes(headers: dict[str, str], block: bytes) -> bytes:
    """One WARC record; Content-Length is added."""
    lines = [VERSION, *(f"{k}: {v}".encode() for k, v in headers.items()), b"Content-Length: %d" % len(block)]
    return b"\r\n".join(lines) + b"\r\n\r\n" + block + b"\r\n\r\n"


def archive_bytes(records: list[bytes], dictionary: bytes) -> bytes:
    """A Zstandard archive of whole records."""
    head = _FRAME.pack(DICTIONARY_FRAME, len(dictionary)) + dictionary if dictionary else b""
    using = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    compress = zstandard.ZstdCompressor(level=3, dict_data=using, write_checksum=True).compress
    return head + b"".join(map(compress, records))


def read_archive(raw: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The records of an archive as (headers, block); raises ValueError where one is damaged.

    Header names are lower-cased.  A dictionary may itself be compressed.
    """
    raw, at, using = memoryview(raw), 0, None
    while at < len(raw):
        magic = int.from_bytes(raw[at:at + 4], "little")
        if magic >> 4 == 0x184D2A5:
            size = _FRAME.unpack_from(raw, at)[1]
            held = bytes(raw[at + 8:at + 8 + size])
            if len(held) < size:
                raise ValueError("the archive ends inside a skippable frame")
            if magic == DICTIONARY_FRAME and at == 0:
                held = zstandard.decompress(held) if held[:4] == _ZSTD_FRAME else held
                using = zstandard.ZstdCompressionDict(held)
            at += 8 + size
            continue
        frame, parts = zstandard.ZstdDecompressor(dict_data=using).decompressobj(), []
        while not frame.eof:
            piece = raw[at:at + 65_536]
            if not piece:
                raise ValueError("the archive ends inside a record")
            try:
                parts.append(frame.decompress(piece))
            except zstandard.ZstdError as error:
                raise ValueError(f"a record cannot be decoded: {error}") from error
            at += len(piece) - len(frame.unused_data)
        yield parse_record(b"".join(parts))


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Split one record and check its version, header lines, length and end."""
    head, found, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.split(b"\r\n")
    if not found or not version.startswith(b"WARC/1."):
        raise ValueError("not a WARC record")
    headers = {}
    for line in lines:
        name, colon, value = line.decode("utf-8").partition(":")
        if not colon:
            raise ValueError(f"not a header line: {name[:50]}")
        headers[name.strip().lower()] = value.strip()
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - headers.keys()
    if missing:
        raise ValueError(f"headers are missing: {sorted(missing)}")
    size = headers["content-length"]
    if not size.isdigit() or len(rest) != int(size) + 4 or not rest.endswith(b"\r\n\r\n"):
        raise ValueError("the record's length is wrong")
    return headers, rest[:-4]


def page_record(page_id: int | None, url: str | None, html: str, kept: int | None, date: str) -> bytes:
    """The record of one page: a response, or a revisit of the page ``kept``."""
    payload = html.encode("utf-8", "surrogatepass")
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    own = f"<{PAGE_URI}{page_id}>" if page_id is not None else f"<{uuid.uuid5(uuid.NAMESPACE_URL, html).urn}>"
    headers = {"WARC-Type": "response" if kept is None else "revisit", "WARC-Record-ID": own, "WARC-Date": date,
               "WARC-Target-URI": quote(url or "about:blank", safe=":/?#[]@!$&'()*+,;=%~"),
               "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}", "Content-Type": "application/http;msgtype=response"}
    if kept is not None:
        headers |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<{PAGE_URI}{kept}>"}
    return record_bytes(headers, http + payload * (kept is None))


def write_archives(pages: DataFrame, folder: str, date: str = "2000-01-01T00:00:00Z", file_bytes: int = 32_000_000,
                   least_bytes: int = 0) -> None:
    """Write (page_id, url, html) as archives of about ``file_bytes`` payload bytes each.

    Of equal payloads of at least ``least_bytes``, the largest page_id is kept
    and the others refer to it; rows that repeat that page_id are kept too.
    A null html is an empty page; a null page_id refers to a numbered page of
    the same payload if there is one.  An empty table writes nothing.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), html.alias("html"))
    digest = F.sha1(F.encode("html", "utf-8"))
    size = F.octet_length("html")
    dictionary = train_dictionary([r[0].encode() for r in rows.where(size.between(1, SAMPLE_BYTES))
                                   .select("html").limit(SAMPLE_PAGES).collect()])
    kept = stored(rows.where(size >= least_bytes).select("page_id", digest.alias("digest"))
                  .groupBy("digest").agg(F.max("page_id").alias("kept")), "kept-pages")
    joined = rows.withColumn("digest", digest).join(kept, "digest", "left")
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("kept")) & (size >= least_bytes), F.col("kept"))

    def write(batches: Iterator) -> Iterator:
        part, number, records, held = TaskContext.get().partitionId(), 0, [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                records.append(page_record(*row, date))
                held += len(records[-1])
                if held >= file_bytes:
                    write_file(folder, f"pages-{part:06d}-{number:06d}.warc.zst", archive_bytes(records, dictionary))
                    number, records, held = number + 1, [], 0
        if records:
            write_file(folder, f"pages-{part:06d}-{number:06d}.warc.zst", archive_bytes(records, dictionary))
            number += 1
        yield pa.record_batch([pa.array([number])], ["files"])

    written = joined.select("page_id", "url", "html", refers.alias("refers_to")).mapInArrow(write, "files long")
    stored(written, "archive-files")


def _page_number(uri: str | None) -> int | None:
    number = (uri or "").strip("<>").removeprefix(PAGE_URI)
    return int(number) if number.lstrip("-").isdigit() else None


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per page record: page_id, payload_bytes, payload_digest, record_type, refers_to, url, payload.

    A response whose payload does not match its digest or length raises an error.
    ``payload`` is null for a revisit.
    """
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "payload"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary()]

    def read(batches: Iterator) -> Iterator:
        for batch in batches:
            for content in batch["content"]:
                rows, held = [], 0
                for headers, block in read_archive(content.as_py()):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    size = int(http.rpartition(b"Content-Length: ")[2])
                    digest, kind = headers["warc-payload-digest"].removeprefix("sha1:"), headers["warc-type"]
                    if kind == "response" and (size, digest) != (len(payload), payload_digest(payload)):
                        raise ValueError(f"the payload of {headers['warc-record-id']} is damaged")
                    rows.append((_page_number(headers["warc-record-id"]), size, digest, kind,
                                 _page_number(headers.get("warc-refers-to")), headers["warc-target-uri"],
                                 payload if kind == "response" else None))
                    held += len(payload)
                    if held > 8_000_000:
                        yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                        rows, held = [], 0
                if rows:
                    yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return file_rows(spark, folder).mapInArrow(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, "
              "payload binary")


def archived_pages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and report each page's payload and record type."""
    folder = output_folder(spark, "archives")
    pages = read_table(spark, input_dir, PAGES)
    write_archives(pages, folder)
    return read_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
