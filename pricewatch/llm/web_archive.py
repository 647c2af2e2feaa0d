"""Web archives of saved pages: WARC records in seekable Zstandard files.

Records are grouped into frames that decompress on their own.  A table at the
end of the file, in the public seekable format, gives each frame's size, and
an index maps each record to its frame and its offset inside it, so that one
record costs one frame to read.  A page whose payload equals another's is
stored as a revisit of that one.

Archives are rows of a table (``archive``, ``content``, ``records``), which any
store that Spark writes can hold; ``content`` is a complete ``.warc.zst`` file.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from functools import partial

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewatch.session import materialize, prepare_python

# Uncompressed bytes of a frame and of an archive; a longer record has its own.
FRAME_BYTES = 256 * 1024
ARCHIVE_BYTES = 32 * 1024 * 1024

# The seekable format: a skippable frame of (compressed, decompressed) sizes,
# then the number of frames, a descriptor byte and a closing magic number.
SKIPPABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX_TYPE = "array<struct<record_id: string, frame: int, offset: int>>"


def record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def page_of(name: str | None) -> int | None:
    number = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, original: int | None, date: str) -> bytes:
    """One WARC record: a response, or a revisit of page ``original``, which
    has the HTTP headers but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if original is not None else http + payload
    target = "".join(c if c > " " else f"%{ord(c):02X}" for c in url or "about:blank")
    head = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": record_id(page_id), "WARC-Target-URI": target, "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if original is not None:
        head |= {"WARC-Refers-To": record_id(original), "WARC-Profile": REVISIT_PROFILE}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


class ArchiveWriter:
    """Collects records into frames of one archive."""

    def __init__(self):
        self.frames, self.sizes, self.records, self.open, self.total = [], [], [], bytearray(), 0

    def add(self, name: str, record: bytes) -> None:
        if self.open and len(self.open) + len(record) > FRAME_BYTES:
            self._close_frame()
        self.records.append({"record_id": name, "frame": len(self.frames), "offset": len(self.open)})
        self.open += record
        self.total += len(record)

    def _close_frame(self) -> None:
        self.frames.append(zstandard.ZstdCompressor(level=3).compress(bytes(self.open)))
        self.sizes.append((len(self.frames[-1]), len(self.open)))
        self.open = bytearray()

    def finish(self) -> bytes:
        if self.open:
            self._close_frame()
        table = b"".join(struct.pack("<II", *size) for size in self.sizes)
        footer = struct.pack("<IBI", len(self.sizes), 0, SEEKABLE_MAGIC)
        return b"".join(self.frames) + struct.pack("<II", SKIPPABLE_MAGIC, len(table) + len(footer)) + table + footer


def frame_sizes(content: bytes) -> list[tuple[int, int]]:
    """(compressed, decompressed) size of each frame, from the seek table."""
    count, _, magic = struct.unpack("<IBI", content[-9:])
    if magic != SEEKABLE_MAGIC:
        raise ValueError("not a seekable Zstandard file")
    return list(struct.iter_unpack("<II", content[-9 - 8 * count : -9]))


def read_frame(content: bytes, frame: int) -> bytes:
    sizes = frame_sizes(content)
    start = sum(size for size, _ in sizes[:frame])
    return zstandard.ZstdDecompressor().decompress(content[start : start + sizes[frame][0]], max_output_size=sizes[frame][1])


def read_record(data: bytes, offset: int) -> tuple[dict[str, str], bytes, int]:
    """Headers and block of the record at ``offset``, and where the next begins."""
    body = data.index(b"\r\n\r\n", offset) + 4
    lines = data[offset : body - 4].decode().split("\r\n")[1:]
    head = dict(line.split(": ", 1) for line in lines)
    after = body + int(head["Content-Length"])
    return head, data[body:after], after + 4


def _write(batches, date: str):
    task, number, writer = TaskContext.get().partitionId(), 0, ArchiveWriter()

    def row():
        return pa.RecordBatch.from_pylist([{"archive": f"{task:06d}-{number:06d}.warc.zst", "content": writer.finish(),
                                            "records": writer.records}], ARCHIVE_SCHEMA)

    for batch in batches:
        for page in batch.to_pylist():
            payload = page["payload"]
            digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
            writer.add(record_id(page["page_id"]),
                       warc_record(page["page_id"], page["url"], payload, digest, page["original"], date))
            if writer.total >= ARCHIVE_BYTES:
                yield row()
                number, writer = number + 1, ArchiveWriter()
    if writer.total:
        yield row()


ARCHIVE_SCHEMA = pa.schema({"archive": pa.string(), "content": pa.binary(), "records": pa.list_(
    pa.struct({"record_id": pa.string(), "frame": pa.int32(), "offset": pa.int32()}))})


def write_archives(pages: DataFrame, least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Archives of all ``pages`` (``page_id``, ``url``, ``html``), as a stored table.

    Of pages with equal payloads of ``least_bytes`` or more, that with the
    largest ``page_id`` is a response and the others revisit it.  Repeated
    rows of that page are responses too, and pages without an id are
    responses unless an equal page has one.  Null html is an empty payload.
    """
    prepare_python(pages.sparkSession)
    pages = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    pages = pages.withColumn("digest", F.when(F.length("payload") >= least_bytes, F.sha1("payload")))
    # One row for each payload that several pages share.
    shared = (pages.where("digest is not null").groupBy("digest")
              .agg(F.max("page_id").alias("newest"), F.count("*").alias("pages")).where("pages > 1").drop("pages"))
    original = F.when(~F.col("newest").eqNullSafe(F.col("page_id")), F.col("newest"))
    records = pages.join(shared, "digest", "left").select("page_id", "url", "payload", original.alias("original"))
    return materialize(records.mapInArrow(partial(_write, date=date), f"archive string, content binary, records {INDEX_TYPE}"))


def _read(batches):
    for batch in batches:
        for content in batch.column("content"):
            content = content.as_py()
            for frame in range(len(frame_sizes(content))):
                data, offset, rows = read_frame(content, frame), 0, []
                while offset < len(data):
                    head, block, offset = read_record(data, offset)
                    http, _, payload = block.partition(b"\r\n\r\n")
                    digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
                    if head["WARC-Type"] == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                        raise ValueError(f"damaged payload of {head['WARC-Record-ID']}")
                    rows.append({
                        "page_id": page_of(head["WARC-Record-ID"]), "url": head["WARC-Target-URI"],
                        "record_type": head["WARC-Type"], "payload_digest": digest,
                        "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]),
                        "refers_to": page_of(head.get("WARC-Refers-To")), "payload": payload or None})
                yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


RECORD_SCHEMA = pa.schema({"page_id": pa.int64(), "url": pa.string(), "record_type": pa.string(), "payload_digest": pa.string(),
                           "payload_bytes": pa.int64(), "refers_to": pa.int64(), "payload": pa.binary()})


def read_archives(archives: DataFrame) -> DataFrame:
    """One row per record of ``archives``, payloads checked against their
    digests.  Size and digest of a revisit are those of the full payload,
    which is null here; an empty payload is null too."""
    prepare_python(archives.sparkSession)
    return archives.select("content").mapInArrow(
        _read, "page_id long, url string, record_type string, payload_digest string, payload_bytes long, refers_to long, payload binary")
