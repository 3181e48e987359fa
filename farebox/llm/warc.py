"""Web pages in WARC archives that can be read from the middle.

Records are gathered into groups of about a megabyte, each compressed as a
Zstandard frame of its own, and a last frame lists the sizes of all others, in the
seekable format that Zstandard's own tools read.  An index says for every record in which
frame it lies and where in it, so one page is read by unpacking one frame.

A payload is stored once: other records with the same bytes refer to it.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.session import checkpoint_dir, join_path, output_root
from farebox.sources.store import new_run_id, publish

FRAME_BYTES = 1 << 20     # records share a frame until it has so many bytes
ARCHIVE_BYTES = 1 << 30   # and an archive until it has so many, before compression
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1  # first number of the seek table's frame, and its last one
ROWS = 200                # records given back at a time

PLACE = "archive string, frame_at long, frame_size long, at long, size long"


def _name(key: str | None) -> str:
    return f"<urn:page:{quote(key or '', safe='')}>"


def record_bytes(row, date: str) -> bytes:
    """One WARC record; a revisit has the HTTP header of its page but not the payload."""
    digest = base64.b32encode(bytes.fromhex(row.sha1)).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row.payload_bytes}\r\n\r\n".encode()
    header = {"WARC-Type": "response" if row.refers_to is None else "revisit",
              "WARC-Record-ID": _name(row.key), "WARC-Date": date,
              "WARC-Target-URI": re.sub(r"\s", lambda m: quote(m[0]), row.url or ""),
              "WARC-Payload-Digest": f"sha1:{digest}"}
    if row.refers_to is not None:
        header |= {"WARC-Refers-To": _name(row.refers_to),
                   "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    payload = row.payload if row.refers_to is None else b""
    header |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(http) + len(payload))}
    lines = "".join(f"{name}: {value}\r\n" for name, value in header.items())
    return b"".join([b"WARC/1.1\r\n", lines.encode(), b"\r\n", http, payload, b"\r\n\r\n"])


def read_record(record: bytes) -> tuple:
    """Record id, type, url, digest, bytes of the full payload, the id it refers to, and the payload (None for a revisit)."""
    head, _, content = record.partition(b"\r\n\r\n")
    header = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = content[:int(header["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = header["WARC-Payload-Digest"].removeprefix("sha1:")
    if header["WARC-Type"] == "revisit":
        payload = None
    elif len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"record {header['WARC-Record-ID']} is damaged")
    record, refers_to = (unquote(header.get(field, "")[len("<urn:page:"):-1]) or None
                         for field in ("WARC-Record-ID", "WARC-Refers-To"))
    return record, header["WARC-Type"], header["WARC-Target-URI"], digest, size, refers_to, payload


class Archive:
    """An archive being written: frames one after the other, then their seek table."""

    def __init__(self, folder: str):
        self.path = join_path(folder, f"{uuid.uuid4().hex}.warc.zst")
        files, path = fs.FileSystem.from_uri(self.path)
        self.out, self.packer = files.open_output_stream(path, compression=None), zstandard.ZstdCompressor(level=3)
        self.frames: list[tuple[int, int]] = []
        self.at = self.taken = 0

    def add(self, records: list[bytes]) -> tuple[int, int]:
        """Write a frame; returns where it starts and its compressed size."""
        packed = self.packer.compress(content := b"".join(records))
        self.out.write(packed)
        self.frames.append((len(packed), len(content)))
        self.at, self.taken = self.at + len(packed), self.taken + len(content)
        return self.at - len(packed), len(packed)

    def close(self) -> None:
        table = b"".join(struct.pack("<II", *frame) for frame in self.frames) + struct.pack(
            "<IBI", len(self.frames), 0, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.out.close()


def seek_table(archive: str) -> Iterator[tuple[int, int]]:
    """Start and compressed size of every frame, from the end of the file."""
    files, path = fs.FileSystem.from_uri(archive)
    with files.open_input_file(path) as content:
        end = content.size()
        frames, flags, magic = struct.unpack("<IBI", content.read_at(9, end - 9))
        if magic != SEEKABLE:
            raise ValueError(f"{archive} has no seek table")
        entry = 12 if flags & 0x80 else 8  # a checksum may follow the two sizes
        table, at = content.read_at(frames * entry, end - 9 - frames * entry), 0
    for i in range(frames):
        size = struct.unpack_from("<I", table, i * entry)[0]
        yield at, size
        at += size


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", payload: str = "html",
                   min_bytes: int = 0, date: dt.datetime | None = None) -> DataFrame:
    """Write a record per row into archives in ``folder``; returns the index: key, archive, frame_at, frame_size, at, size.

    Of rows with equal payloads of at least ``min_bytes`` bytes, that with the largest key
    holds the payload and the others refer to it.  NULL payloads count as
    empty; rows that repeat the largest key, or have no key to refer to, hold
    theirs.  A task that is repeated writes new archives, and the index names only
    those of the attempt that counts.
    """
    spark = pages.sparkSession
    shared = checkpoint_dir(spark)
    content = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(key).alias("key"), F.col(url).cast("string").alias("url"), content.alias("payload")).withColumns(
        {"sha1": F.sha1("payload"), "payload_bytes": F.length("payload")})
    # As a written table, whose size Spark knows: payloads are only shuffled if many repeat.
    repeated = spark.read.parquet(publish(
        rows.where(F.col("payload_bytes") >= min_bytes).groupBy("sha1")
        .agg(F.max("key").alias("last"), F.count("*").alias("n")).where("n > 1").select("sha1", "last"), shared, "repeated_payloads"))
    refers = F.when(~F.col("last").eqNullSafe(F.col("key")), F.col("last")).cast("string")
    records = rows.join(repeated, "sha1", "left").withColumn("refers_to", refers).select(
        F.col("key").cast("string").alias("key"), "url", "sha1", "payload_bytes", "refers_to",
        F.when(F.col("refers_to").isNull(), F.col("payload")).alias("payload"))
    files, path = fs.FileSystem.from_uri(folder)
    files.create_dir(path, recursive=True)
    day = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        archive, keys, records = None, [], []

        def frame() -> pd.DataFrame:
            start, packed = archive.add(records)
            sizes = pd.Series([len(r) for r in records], dtype="int64")
            done = pd.DataFrame({"key": keys, "archive": archive.path, "frame_at": start, "frame_size": packed,
                                 "at": sizes.cumsum() - sizes, "size": sizes})
            keys.clear()
            records.clear()
            return done

        waiting = 0
        for batch in batches:
            for row in batch.astype({"refers_to": object, "key": object}).itertuples(index=False):
                archive = archive or Archive(folder)
                keys.append(row.key)
                records.append(record_bytes(row, day))
                waiting += len(records[-1])
                if waiting >= FRAME_BYTES:
                    yield frame()
                    waiting = 0
                    if archive.taken >= ARCHIVE_BYTES:
                        archive.close()
                        archive = None
        if records:
            yield frame()
        if archive:
            archive.close()

    index = records.mapInPandas(write, f"key string, {PLACE}")
    index = index.withColumn("key", F.col("key").cast(pages.schema[key].dataType)).withColumnRenamed("key", key)
    return spark.read.parquet(publish(index, folder, "index"))


RECORD = ("record string, record_type string, url string, payload_digest string, payload_bytes long, "
          "refers_to string, payload binary")


def _unpack(frames: Iterator[pd.DataFrame], whole: bool) -> Iterator[pd.DataFrame]:
    """Records of frames, all of them or those that start at ``at``."""
    unpacker = zstandard.ZstdDecompressor()
    for batch in frames:
        for archive, some in batch.groupby("archive"):
            files, path = fs.FileSystem.from_uri(archive)
            with files.open_input_file(path) as content:
                for (start, packed), wanted in some.groupby(["frame_at", "frame_size"]):
                    frame = unpacker.decompress(content.read_at(packed, start))
                    places = _places(frame) if whole else zip(wanted["at"], wanted["size"])
                    found = [read_record(frame[at:at + size]) for at, size in places]
                    for top in range(0, len(found), ROWS):
                        yield pd.DataFrame(found[top:top + ROWS], columns=[f.split()[0] for f in RECORD.split(", ")])


def _places(frame: bytes) -> Iterator[tuple[int, int]]:
    """Start and size of each record in a frame, by the lengths in their headers."""
    at = 0
    while at < len(frame):
        head = frame.index(b"\r\n\r\n", at) + 4
        size = int(re.findall(rb"\r\nContent-Length: (\d+)\r\n", frame[at:head])[-1])
        yield at, head + size + 4 - at
        at = head + size + 4


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of the archives named in column ``archive``: record, record_type, url, payload_digest,
    payload_bytes, refers_to, payload.

    Frames are found by the archives' own seek tables and read by separate tasks.
    Each response's payload is checked against its digest.
    """
    def frames(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive in batch["archive"]:
                yield pd.DataFrame([(archive, *frame) for frame in seek_table(archive)],
                                   columns=["archive", "frame_at", "frame_size"])

    found = archives.select("archive").distinct().mapInPandas(frames, "archive string, frame_at long, frame_size long")
    return found.repartition("archive", "frame_at").mapInPandas(lambda b: _unpack(b, whole=True), RECORD)


def read_pages(index: DataFrame) -> DataFrame:
    """The records that rows of an index stand for, unpacking only their frames."""
    places = index.select(*[c.split()[0] for c in PLACE.split(", ")])
    return places.repartition("archive", "frame_at").mapInPandas(lambda b: _unpack(b, whole=False), RECORD)


def page_archive_records(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Archive all pages, read the archives back and list their records."""
    pages = spark.read.parquet(f"{base_dir}/pages.parquet").select("page_id", "url", "html")
    folder = join_path(out_dir or output_root(spark), "page_archives", f"run={new_run_id()}")
    number: Column = F.col("record").cast(pages.schema["page_id"].dataType)
    return read_archives(write_archives(pages, folder)).select(
        number.alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(pages.schema["page_id"].dataType).alias("refers_to"))
