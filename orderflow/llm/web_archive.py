"""Web archives in seekable Zstandard files, with repeated payloads stored once.

Pages become WARC records. Of pages with the same payload, the one with the
smallest id keeps it (a response record) and the others refer to it (revisit
records). Records are grouped into frames that decompress on their own. A seek
table at the end of the file, in a skippable frame as the seekable Zstandard
format has it, tells where each frame starts. The index names, for each record,
its file, its frame and its place inside the frame.

Null pages have an empty payload. Rows that repeat a page id and payload are all
responses. A page without an id only keeps a payload that no page with an id has.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.batches import read_table, short_batches, text_bytes
from orderflow.llm.files import new_file, open_storage, read_range
from orderflow.session import run_root

#: Bytes of records in a frame, and in a file.
FRAME_BYTES = 1 << 19
FILE_BYTES = 1 << 28
#: Magic numbers of the seekable format: the skippable frame, and the end of its table.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
INDEX = "record string, path string, frame long, frame_size long, at long, size long"
RECORDS = ("page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, "
           "payload binary")


class FrameWriter:
    """Writes records to one seekable file."""

    def __init__(self, folder: str):
        self.address = new_file(folder, ".warc.zst")
        storage, path = open_storage(self.address)
        storage.create_dir(os.path.dirname(path), recursive=True)
        self.file = storage.open_output_stream(path, compression=None)
        self.compressor = zstandard.ZstdCompressor(level=3)
        self.records: list[tuple[str, bytes]] = []
        self.held = self.written = 0
        self.sizes: list[tuple[int, int]] = []

    def add(self, record: str, content: bytes) -> list[tuple]:
        """Take in a record; returns index rows if this completed a frame."""
        self.records.append((record, content))
        self.held += len(content)
        return self.end_frame() if self.held >= FRAME_BYTES else []

    def end_frame(self) -> list[tuple]:
        """Compress the records held as one frame; returns their index rows."""
        if not self.records:
            return []
        start = self.file.tell()
        frame = self.compressor.compress(b"".join(content for _, content in self.records))
        self.file.write(frame)
        self.sizes.append((len(frame), self.held))
        rows, at = [], 0
        for record, content in self.records:
            rows.append((record, self.address, start, len(frame), at, len(content)))
            at += len(content)
        self.written += self.held
        self.records, self.held = [], 0
        return rows

    def close(self) -> list[tuple]:
        """End the last frame and append the seek table."""
        rows = self.end_frame()
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.sizes)
        table += struct.pack("<IBI", len(self.sizes), 0, SEEKABLE)
        self.file.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.file.close()
        return rows


def read_seek_table(address: str) -> list[tuple[int, int]]:
    """Offset and compressed size of each frame of a file."""
    storage, path = open_storage(address)
    end = storage.get_file_info(path).size
    count, _, magic = struct.unpack("<IBI", read_range(storage, path, end - 9, 9))
    if magic != SEEKABLE:
        raise ValueError(f"{address} has no seek table")
    places, offset = [], 0
    for size, _ in struct.iter_unpack("<II", read_range(storage, path, end - 9 - 8 * count, 8 * count)):
        places.append((offset, size))
        offset += size
    return places


def record_name(page_id: int | None) -> str:
    """The record identifier of a page."""
    return f"<urn:page:{'' if page_id is None else page_id}>"


def page_of(record: str) -> int | None:
    """The page id in a record identifier."""
    number = record[len("<urn:page:"):-1]
    return int(number) if number else None


def build_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None,
                 date: str) -> bytes:
    """A response record, or a revisit record if it refers to another page."""
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", record_name(page_id)),
              ("WARC-Date", date), ("WARC-Payload-Digest", f"sha1:{digest}"), ("WARC-Payload-Length", str(len(payload))),
              ("Content-Type", "application/http; msgtype=response")]
    if url:
        fields.append(("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url)))
    if refers_to is not None:
        fields += [("WARC-Refers-To", record_name(refers_to)),
                   ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    block = HTTP_HEAD % len(payload) + (payload if refers_to is None else b"")
    fields.append(("Content-Length", str(len(block))))
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def parse_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and payload of each record."""
    at = 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        fields = dict(line.split(": ", 1) for line in content[at:end].decode().split("\r\n")[1:])
        start, size = end + 4, int(fields["Content-Length"])
        payload = content.index(b"\r\n\r\n", start, start + size) + 4
        yield fields, content[payload: start + size]
        at = start + size + 4


def with_first_page(pages: DataFrame, *, page_id: str = "page_id", payload: str = "html",
                    least_bytes: int = 0) -> DataFrame:
    """Pages as (page_id, url, payload, digest, refers_to): the smallest page id with the same payload, or null.

    Only payloads that occur more than once are joined back. Spark broadcasts
    them if they are few, and splits the rows of a very frequent one otherwise.
    """
    url = F.col("url").cast("string") if "url" in pages.columns else F.lit(None).cast("string")
    rows = pages.select(F.col(page_id).alias("page_id"), url.alias("url"), text_bytes(payload).alias("payload"))
    rows = rows.withColumn("digest", F.unhex(F.sha1("payload")))
    repeated = (rows.where(F.length("payload") >= least_bytes).groupBy("digest")
                .agg(F.min("page_id").alias("first"), F.count("*").alias("times")).where("times > 1 and first is not null")
                .select("digest", "first"))
    refers = F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first"))
    return rows.join(repeated, "digest", "left").select("page_id", "url", "payload", "digest", refers.alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, *, date: str = "1970-01-01T00:00:00Z", **columns) -> DataFrame:
    """Write a record for each page to archives in the folder; returns the index of all records.

    The index (record, path, frame, frame_size, at, size) is stored in the folder
    too, so reading it again doesn't write archives again.
    """
    names = [field.split()[0] for field in INDEX.split(", ")]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = None
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                writer = writer or FrameWriter(f"{folder}/archives")
                digest = base64.b32encode(row["digest"]).decode()
                rows += writer.add(record_name(row["page_id"]), build_record(
                    row["page_id"], row["url"], row["payload"], digest, row["refers_to"], date))
                if writer.written >= FILE_BYTES:
                    rows += writer.close()
                    writer = None
            yield _index_rows(rows, names)
        if writer:
            yield _index_rows(writer.close(), names)

    short_batches(with_first_page(pages, **columns)).mapInArrow(write, INDEX).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.parquet(f"{folder}/index")


def _index_rows(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    text = {"record", "path"}
    return pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], pa.string() if name in text else pa.int64())
                                       for i, name in enumerate(names)], names)


def read_record(index_row) -> tuple[dict[str, str], bytes]:
    """Header fields and payload of one record, by its index row; reads only its frame."""
    storage, path = open_storage(index_row["path"])
    frame = zstandard.ZstdDecompressor().decompress(read_range(storage, path, index_row["frame"], index_row["frame_size"]))
    return next(parse_records(frame[index_row["at"]: index_row["at"] + index_row["size"]]))


def read_archives(index: DataFrame) -> DataFrame:
    """All records of the indexed archives, found through the files' own seek tables and checked.

    Payloads of revisits are empty. A payload that doesn't fit its digest stops the job.
    """
    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for address in batch.column(0).to_pylist():
                places = read_seek_table(address)
                yield pa.RecordBatch.from_arrays([pa.array([address] * len(places)), pa.array([p[0] for p in places]),
                                                  pa.array([p[1] for p in places])], ["path", "frame", "frame_size"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for place in batch.to_pylist():
                storage, path = open_storage(place["path"])
                content = zstandard.ZstdDecompressor().decompress(
                    read_range(storage, path, place["frame"], place["frame_size"]))
                yield _record_rows(content)

    places = index.select("path").distinct().mapInArrow(frames, "path string, frame long, frame_size long")
    tasks = max(1, index.sparkSession.sparkContext.defaultParallelism,
                int(index.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return places.repartition(tasks, "path", "frame").mapInArrow(read, RECORDS)


def _record_rows(content: bytes) -> pa.RecordBatch:
    rows = []
    for fields, payload in parse_records(content):
        kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:")
        if kind == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"payload of {fields['WARC-Record-ID']} doesn't fit its digest")
        refers = page_of(fields["WARC-Refers-To"]) if kind == "revisit" else None
        rows.append((page_of(fields["WARC-Record-ID"]), int(fields["WARC-Payload-Length"]), digest, kind, refers, payload))
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*rows, strict=True), kinds, strict=True)],
                                      [field.split()[0] for field in RECORDS.split(", ")])


def archive_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to archives and read them back: size, digest, kind and reference of each record."""
    index = write_archives(read_table(spark, folder, "pages"), run_root(spark, "archives"))
    return read_archives(index).drop("payload")
