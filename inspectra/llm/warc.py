"""Web archives (WARC): pages written as records, and a sequential reader for them.

Every record is a gzip member of its own, so a reader can start at any record's
offset.  Archives are reached through Arrow's file systems, which executors can
open by the URL of the shared folder (local, HDFS, S3, GCS).
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inspectra.llm.tables import stored, table
from inspectra.session import fresh_location

READ_BYTES = 1 << 16
ARCHIVE_DATE = "1970-01-01T00:00:00Z"

RECORD = (
    "archive string, position long, page_id long, url string, record_type string, "
    "refers_to long, payload_digest string, payload_bytes long, payload binary"
)


class DamagedArchive(ValueError):
    """An archive whose framing, lengths or digests do not hold."""


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(
    page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str = ARCHIVE_DATE
) -> bytes:
    """One gzip member with a response record, or a revisit of the page ``refers_to`` without payload."""
    kind = "response" if refers_to is None else "revisit"
    digest = _digest(payload)
    head = [
        "WARC/1.1",
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: <urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {url}')}>",
        f"WARC-Date: {date}",
        "WARC-Target-URI: " + "".join((url or "").split()),
        f"WARC-Payload-Digest: sha1:{digest}",
        f"Page-ID: {'' if page_id is None else page_id}",
        f"Page-Length: {len(payload)}",
        "Content-Type: text/html; charset=utf-8",
    ]
    block = payload
    if kind == "revisit":
        head += [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"Page-Refers-To: {refers_to}",
        ]
        block = b""
    head.append(f"Content-Length: {len(block)}")
    raw = "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 16 + zlib.MAX_WBITS)
    return packer.compress(raw) + packer.flush()


def _members(stream) -> Iterator[tuple[int, bytes]]:
    """(position, content) of each gzip member, decompressed as the stream is read."""
    held, start, at = b"", 0, 0
    while True:
        unpacker, parts = zlib.decompressobj(16 + zlib.MAX_WBITS), []
        while not unpacker.eof:
            held = held or stream.read(READ_BYTES)
            if not held:
                if parts or at > start:
                    raise DamagedArchive(f"the archive ends within the record at {start}")
                return
            try:
                parts.append(unpacker.decompress(held))
            except zlib.error as error:
                raise DamagedArchive(f"no gzip member at {start}: {error}") from error
            at += len(held) - len(unpacker.unused_data)
            held = unpacker.unused_data
        yield start, b"".join(parts)
        start = at


def _number(fields: dict[str, str], name: str) -> int | None:
    return int(fields[name]) if fields.get(name) else None


def read_records(stream, archive: str = "") -> Iterator[dict]:
    """The records of one archive in order, each checked against its length and digest."""
    for position, raw in _members(stream):
        head, _, rest = raw.partition(b"\r\n\r\n")
        lines = head.decode().split("\r\n")
        fields = {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}
        if not lines[0].startswith("WARC/") or "content-length" not in fields:
            raise DamagedArchive(f"{archive}: no record head at {position}")
        length = int(fields["content-length"])
        block = rest[:length]
        if rest[length:] != b"\r\n\r\n" or len(block) != length:
            raise DamagedArchive(f"{archive}: the record at {position} does not have {length} bytes")
        digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
        revisit = fields["warc-type"] == "revisit"
        if not revisit and digest and digest != _digest(block):
            raise DamagedArchive(f"{archive}: the payload at {position} does not match its digest")
        yield {
            "archive": archive,
            "position": position,
            "page_id": _number(fields, "page-id"),
            "url": fields.get("warc-target-uri"),
            "record_type": fields["warc-type"],
            "refers_to": _number(fields, "page-refers-to"),
            "payload_digest": digest,
            "payload_bytes": _number(fields, "page-length") if revisit else length,
            "payload": None if revisit else block,
        }


def _open(url: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(url if "://" in url or url.startswith("file:") else f"file://{url}")


def write_archives(pages: DataFrame, folder: str, row: str | None = None) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives into ``folder``; returns (archive, records).

    Of pages with equal payloads, that with the least page_id is written as a
    response and the others as revisits that refer to it; among repeated rows of
    one page the first read counts.  NULL html is an empty payload, a NULL
    page_id sorts last, and a table without rows gives no archive.  Each task
    writes one archive under a passing name and renames it when complete, so a
    repeated task replaces its file and a lost one leaves none that readers see.

    ``row`` names a column of ``pages`` that tells all rows apart.  Without one
    the pages are numbered and stored first, since rows that come out of a
    shuffle can have another order each time they are read.
    """
    sent = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.col("url").cast("string").alias("url"),
        F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8").alias("payload"),
        (F.col(row) if row else F.monotonically_increasing_id()).alias("row"),
    ).withColumn("digest", F.sha1("payload"))
    if row is None:
        sent = stored(sent, "pages-to-archive")
    place = F.struct(F.col("page_id").isNull().alias("last"), "page_id", "row")
    firsts = sent.groupBy("digest").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    sent = sent.join(firsts, "digest", "left").select(
        "page_id", "url", "payload", F.when(F.col("row") != F.col("first.row"), F.col("first.page_id")).alias("refers_to")
    )

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        store, root = _open(folder)
        context = TaskContext.get()
        name = f"{root}/pages-{context.partitionId():06d}.warc.gz"
        passing = f"{name}.{context.taskAttemptId()}.part"
        out, records = None, 0
        for batch in batches:
            for page_id, url, payload, refers_to in batch.itertuples(index=False):
                out = out or store.open_output_stream(passing, compression=None)
                records += 1
                out.write(record_bytes(_whole(page_id), url, bytes(payload), _whole(refers_to)))
        if out:
            out.close()
            store.move(passing, name)
            yield pd.DataFrame({"archive": [name.rpartition("/")[2]], "records": [records]})

    _make_folder(folder)
    return sent.mapInPandas(write, "archive string, records long")


def _whole(value) -> int | None:
    return None if pd.isna(value) else int(value)


def _make_folder(folder: str) -> None:
    store, root = _open(folder)
    store.create_dir(root, recursive=True)


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Every record of the archives in ``folder``; without ``payloads`` that column is NULL."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder).select("path")
    # One row per archive: spread them, as a reader handles one archive from start to end.
    files = files.repartition(max(1, min(files.count(), 10_000)), "path")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                store, name = _open(path)
                held, size = [], 0
                with store.open_input_stream(name, compression=None) as stream:
                    for record in read_records(stream, name.rpartition("/")[2]):
                        size += len(record["payload"] or b"")
                        held.append(record if payloads else record | {"payload": None})
                        if size > 8_000_000 or len(held) >= 5_000:
                            yield _frame(held)
                            held, size = [], 0
                if held:
                    yield _frame(held)

    return files.mapInPandas(read, RECORD)


def _frame(records: list[dict]) -> pd.DataFrame:
    frame = pd.DataFrame(records)
    return frame.astype({"page_id": "Int64", "refers_to": "Int64"})


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, then read the archives back: the verified index of their records."""
    target = fresh_location(spark, "archives")
    write_archives(table(spark, folder, "pages"), target, row="page_id").agg(F.sum("records")).collect()
    return read_archives(spark, target, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "archive", "position"
    )
