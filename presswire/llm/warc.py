"""WARC archives compressed record by record with a shared Zstandard dictionary.

Web pages resemble each other, so a dictionary trained on some records makes
even single compressed records small, while each can still be read on its own.
Every archive starts with a skippable frame that holds the dictionary and is
readable without anything else. Pages whose payload another page repeats are
stored as revisits, without the payload.

Archives are written and read through ``pyarrow.fs``, which takes any folder
that it has a file system for (``file``, ``hdfs``, ``s3``, ``gs``).
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswire.llm.common import broadcast_if_small, limit_text_batches, stored, work_folder

#: First bytes of the skippable frame that holds a dictionary.
DICTIONARY_FRAME = 0x184D2A5D
_ID = "urn:x-page:"
_READ = 1 << 20


def train_dictionary(pages: DataFrame, size: int = 112_640, max_records: int = 1000, max_bytes: int = 65_536) -> bytes:
    """A dictionary from at most ``max_records`` payloads of ``max_bytes`` or less, chosen by hash of ``page_id``.

    Empty if there are too few records to train on; archives then do without.
    """
    sample = (
        pages.where(F.octet_length("html").between(1, max_bytes))
        .select(F.xxhash64("page_id").alias("place"), "html")
        .orderBy("place", "html")
        .limit(max_records)
        .collect()
    )
    try:
        return zstandard.train_dictionary(size, [r["html"].encode("utf-8", "surrogatepass") for r in sample]).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def with_revisits(pages: DataFrame, least_bytes: int) -> DataFrame:
    """``page_id, url, html`` and ``refers_to``, the page that stores an equal payload of ``least_bytes`` or more.

    Of the pages with equal payloads the one with the largest ``page_id``
    stores it; if that row is repeated, so is the payload. A null payload
    counts as empty. If all their ids are null, each page stores its own.
    """
    payloads = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn(
        "digest", F.sha1("html")
    )
    large = payloads.where(F.octet_length("html") >= least_bytes).select("page_id", "digest")
    newest = (
        large.groupBy("digest")
        .agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n"))
        .where("n > 1 and refers_to is not null")
        .drop("n")
    )
    revisits = stored(
        large.join(newest, "digest")
        .where(~F.col("page_id").eqNullSafe(F.col("refers_to")))
        .select(F.col("page_id").alias("_page"), F.col("digest").alias("_digest"), "refers_to")
        .distinct(),
        "revisits",
    )
    same = payloads["page_id"].eqNullSafe(revisits["_page"]) & (payloads["digest"] == revisits["_digest"])
    return payloads.join(broadcast_if_small(revisits), same, "left").select("page_id", "url", "html", "refers_to")


def encode_record(page_id: str | None, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One WARC record: a response with the payload, or a revisit of page ``refers_to`` without it."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    block = http if revisit else http + payload
    name = page_id or ""
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <{_ID}{name}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {' '.join((url or '').split()) or f'{_ID}{name}'}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if revisit:
        head[2:2] = [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: <{_ID}{refers_to}>",
        ]
    return "\r\n".join(head).encode("utf-8", "surrogatepass") + b"\r\n\r\n" + block + b"\r\n\r\n"


def decode_record(record: bytes) -> tuple[int | None, int, str, str, int | None]:
    """``page_id, payload_bytes, payload_digest, record_type, refers_to`` of a record.

    A payload that does not match the record's length or digest is an error.
    """
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    n = int(http.rpartition(b": ")[2])
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    if fields["WARC-Type"] == "response" and (len(payload), hashlib.sha1(payload).hexdigest()) != (n, digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")

    def page(name: str) -> int | None:
        number = fields.get(name, "").strip("<>").removeprefix(_ID)
        return int(number) if number else None

    return page("WARC-Record-ID"), n, digest, fields["WARC-Type"], page("WARC-Refers-To")


def write_archives(
    pages: DataFrame,
    folder: str,
    least_revisit_bytes: int = 1000,
    date: str = "2026-01-01T00:00:00Z",
    level: int = 3,
    archive_bytes: int = 1 << 30,
) -> DataFrame:
    """Write ``page_id, url, html`` rows as archives in ``folder``; returns ``archive, records``, one row each.

    Every task writes its own files and begins another after ``archive_bytes``.
    The returned list names the files of tasks that succeeded; a file that a
    lost or repeated task left behind isn't in it.
    """
    limit_text_batches(pages.sparkSession)
    dictionary = train_dictionary(pages, max_records=1000)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = arrow_fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        packer = zstandard.ZstdCompressor(level=level, dict_data=shared)
        out, name, records = None, "", 0
        for batch in batches:
            for page_id, url, html, target in zip(batch["page_id"], batch["url"], batch["html"], batch["refers_to"]):
                if out is None:
                    name = f"{uuid.uuid4().hex}.warc.zst"
                    out, records = store.open_output_stream(f"{root}/{name}", compression=None), 0
                    if dictionary:
                        out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
                payload = html.encode("utf-8", "surrogatepass")
                out.write(packer.compress(encode_record(page_id, url, payload, target, date)))
                records += 1
                if out.tell() >= archive_bytes:
                    out.close()
                    out = None
                    yield pd.DataFrame({"archive": [f"{folder}/{name}"], "records": [records]})
        if out is not None:
            out.close()
            yield pd.DataFrame({"archive": [f"{folder}/{name}"], "records": [records]})

    # ids travel as text: pandas would turn a column of numbers and nulls into floats
    rows = with_revisits(pages, least_revisit_bytes).select(
        F.col("page_id").cast("string"), "url", "html", F.col("refers_to").cast("string")
    )
    return stored(rows.mapInPandas(write, "archive string, records bigint"), "archives")


def records_of(archive: str) -> Iterator[bytes]:
    """The records of an archive one by one, decompressed with its own dictionary."""
    store, path = arrow_fs.FileSystem.from_uri(archive)
    with store.open_input_stream(path, compression=None) as file:
        data = file.read(8)
        shared = None
        if len(data) == 8 and struct.unpack("<II", data)[0] == DICTIONARY_FRAME:
            shared = zstandard.ZstdCompressionDict(file.read(struct.unpack("<II", data)[1]))
            data = b""
        unpacker = zstandard.ZstdDecompressor(dict_data=shared)
        while data := data or file.read(_READ):
            frame, parts = unpacker.decompressobj(), []
            while not frame.eof:
                parts.append(frame.decompress(data))
                data = frame.unused_data if frame.eof else file.read(_READ)
                if not data and not frame.eof:
                    raise ValueError(f"{archive} ends within a record")
            yield b"".join(parts)


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of the listed archives: ``page_id, payload_bytes, payload_digest, record_type, refers_to``."""
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive in batch["archive"]:
                rows = []
                for record in records_of(archive):
                    rows.append(decode_record(record))
                    if len(rows) == 10_000:
                        yield _frame(rows, columns)
                        rows = []
                yield _frame(rows, columns)

    n = max(archives.count(), 1)
    return (
        archives.select("archive")
        .repartition(n)
        .mapInPandas(
            read,
            "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint",
        )
    )


def _frame(rows: list[tuple], columns: list[str]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=columns).astype({"page_id": "Int64", "refers_to": "Int64"})


def archive_and_read(pages: DataFrame) -> DataFrame:
    """Archive the pages in a new shared folder and list what the archives hold."""
    return read_archives(write_archives(pages, work_folder(pages.sparkSession, "warc")))
