"""Web archives in seekable Zstandard bundles.

Each task writes its pages as WARC records into one bundle.  Records are
grouped into frames that are compressed on their own; a table at the end of
the file gives the frames' sizes.  An index has the frame of every record
and its place in it, so one record is read by decompressing one frame.
"""

from __future__ import annotations

import re
import struct
from base64 import b16encode, b32decode, b32encode
from collections.abc import Iterator
from datetime import datetime, timezone
from hashlib import sha1
from itertools import groupby
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, functions as F

from sortfloor.llm.common import read_table, stored
from sortfloor.session import new_run_dir

#: The seekable format's skippable frame, and the number that ends its table.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1

INDEX = "page_id long, path string, frame int, offset long, length long"
RECORD = "page_id long, record_type string, url string, refers_to long, payload_bytes long, payload_digest string, payload binary"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def with_earlier_copies(pages: DataFrame, least: int) -> DataFrame:
    """``page_id``, ``url``, ``html`` and ``refers_to``: the largest page with the same payload, if that is another one.

    Payloads under ``least`` bytes refer to nothing.
    """
    html = F.coalesce("html", F.lit(""))
    marks = stored(pages.where(F.octet_length(html) >= least).select("page_id", F.unhex(F.sha1(html)).alias("digest")), "payload-digests")
    largest = stored(marks.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1"), "repeated-payloads")
    copies = marks.join(largest, "digest").where("page_id < refers_to").select("page_id", "refers_to").distinct()
    return pages.select("page_id", "url", html.alias("html")).join(copies, "page_id", "left")


def record(page_id: int | None, url: str | None, html: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a page that refers to another has no payload of its own."""
    payload = html.encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    address = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url or "")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": address,
        "WARC-Payload-Digest": f"sha1:{b32encode(sha1(payload).digest()).decode()}",
        "WARC-Refers-To": "" if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Profile": "" if refers_to is None else SAME_PAYLOAD,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def parse(data: bytes) -> tuple:
    """The columns of ``RECORD`` from one WARC record; those of a revisit's payload are as its headers state them."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(found[1]) if (found := re.search(r":(-?\d+)>", fields.get(name, ""))) else None
    revisit = fields["WARC-Type"] == "revisit"
    digest = b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")) if revisit else sha1(payload).digest()
    size = int(re.search(rb"Content-Length: (\d+)", http)[1]) if revisit else len(payload)
    return (number("WARC-Record-ID"), fields["WARC-Type"], fields.get("WARC-Target-URI"), number("WARC-Refers-To"), size,
            b16encode(digest).decode().lower(), None if revisit else payload)


def write_bundles(pages: DataFrame, folder: str, frame_bytes: int = 1 << 20, least: int = 1000) -> DataFrame:
    """Write a record for every row of ``pages`` (``page_id``, ``url``, ``html``) and return the index of all records.

    Of equal payloads of at least ``least`` bytes, only the page with the
    largest id keeps its payload; the others are revisits of it.  Rows that
    repeat that id keep theirs too.  A null ``html`` is an empty payload.
    The index names only bundles that were finished, so a task that is run
    again leaves no record twice.  ``folder`` is any place that pyarrow's
    file systems and all executors reach.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from zstandard import ZstdCompressor

        files, top = FileSystem.from_uri(folder)
        files.create_dir(top, recursive=True)
        name = f"pages-{uuid4().hex}.warc.zst"
        zstd, sizes, index = ZstdCompressor(level=3), [], []
        frame: list[bytes] = []
        filled = 0
        with files.open_output_stream(f"{top}/{name}", compression=None) as out:
            def close() -> None:
                packed = zstd.compress(b"".join(frame))
                out.write(packed)
                sizes.append((len(packed), filled))

            for batch in batches:
                for row in batch.to_pylist():
                    data = record(**row, date=date)
                    index.append((row["page_id"], f"{folder}/{name}", len(sizes), filled, len(data)))
                    frame.append(data)
                    filled += len(data)
                    if filled >= frame_bytes:
                        close()
                        frame, filled = [], 0
            if frame:
                close()
            out.write(struct.pack("<II", SKIPPABLE, 8 * len(sizes) + 9) + b"".join(struct.pack("<II", *s) for s in sizes)
                      + struct.pack("<IBI", len(sizes), 0, SEEKABLE))
        if index:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*index), (
                pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64()))], names=["page_id", "path", "frame", "offset", "length"])

    return stored(with_earlier_copies(pages, least).mapInArrow(each, INDEX), "page-index")


def frame_places(file: pa.NativeFile) -> list[tuple[int, int]]:
    """Start and length of every frame, from the table at the end of a bundle."""
    size = file.size()
    file.seek(size - 9)
    count, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != SEEKABLE:
        raise ValueError("not a seekable Zstandard file")
    file.seek(size - 9 - 8 * count)
    places, start = [], 0
    for length, _ in struct.iter_unpack("<II", file.read(8 * count)):
        places.append((start, length))
        start += length
    return places


def read_records(index: DataFrame) -> DataFrame:
    """The records that the rows of ``index`` name; only the frames that hold them are read."""
    names = [field.split()[0] for field in RECORD.split(", ")]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from zstandard import ZstdDecompressor

        rows = (row for batch in batches for row in batch.to_pylist())
        for path, own in groupby(rows, key=lambda r: r["path"]):
            files, place = FileSystem.from_uri(path)
            with files.open_input_file(place) as file:
                places = frame_places(file)
                for frame, records in groupby(own, key=lambda r: r["frame"]):
                    file.seek(places[frame][0])
                    data = ZstdDecompressor().decompress(file.read(places[frame][1]))
                    found = [parse(data[r["offset"]:r["offset"] + r["length"]]) for r in records]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), kinds)], names=names)

    parts = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return index.repartition(parts, "path").sortWithinPartitions("path", "frame", "offset").mapInArrow(each, RECORD)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and read them back: every page's payload size and digest, and which page a repeated payload refers to."""
    index = write_bundles(read_table(spark, data_dir, "pages"), new_run_dir(spark, "web-archive"))
    return read_records(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
