"""WARC archives as seekable Zstandard bundles, written and read where the rows are."""

from __future__ import annotations

import base64
import datetime
import hashlib
import struct
import urllib.parse
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.staging import staged, utf8

# magic numbers of the Zstandard seekable format: the skippable frame that holds the seek table, and its footer
SKIPPABLE_FRAME, SEEK_TABLE = 0x184D2A5E, 0x8F92EAB1
FRAME_BYTES, BUNDLE_BYTES = 1 << 20, 64 << 20
_URN = "urn:record:"
INDEX = "id long, file string, frame_start long, frame_size long, start long, size long"


class BundleWriter:
    """One bundle: frames that decompress on their own, then a seek table of their sizes."""

    def __init__(self, folder: str):
        files, path = pa.fs.FileSystem.from_uri(folder)
        files.create_dir(path, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.zst"
        self.file, self.out = f"{folder}/{name}", files.open_output_stream(f"{path}/{name}", compression=None)
        self.press = zstandard.ZstdCompressor(level=3)
        self.frames: list[tuple[int, int]] = []
        self.held, self.held_size, self.written, self.waiting = [], 0, 0, []

    def add(self, key: int | None, record: bytes) -> list[tuple]:
        """Append a record; gives the index entries of a frame that this has filled."""
        self.waiting.append((key, self.held_size, len(record)))
        self.held.append(record)
        self.held_size += len(record)
        return self.end_frame() if self.held_size >= FRAME_BYTES else []

    def end_frame(self) -> list[tuple]:
        if not self.held:
            return []
        frame = self.press.compress(b"".join(self.held))
        self.out.write(frame)
        found = [(key, self.file, self.written, len(frame), start, size) for key, start, size in self.waiting]
        self.frames.append((len(frame), self.held_size))
        self.written += len(frame)
        self.held, self.held_size, self.waiting = [], 0, []
        return found

    def close(self) -> list[tuple]:
        found = self.end_frame()
        table = b"".join(struct.pack("<II", *f) for f in self.frames) + struct.pack("<IBI", len(self.frames), 0, SEEK_TABLE)
        self.out.write(struct.pack("<II", SKIPPABLE_FRAME, len(table)) + table)
        self.out.close()
        return found


def seek_table(data: bytes) -> list[tuple[int, int]]:
    """Compressed and full size of each frame, from the end of a bundle."""
    count, _, magic = struct.unpack("<IBI", data[-9:])
    if magic != SEEK_TABLE:
        raise ValueError("no seek table at the end")
    return list(struct.iter_unpack("<II", data[-9 - 8 * count:-9]))


def record(key: int | None, url: str | None, date: str, payload: bytes, original: int | None) -> bytes:
    """A response, or a revisit that only carries the HTTP header of the response it repeats."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if original is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if original is None else 'revisit'}",
            f"WARC-Record-ID: <{_URN}{'' if key is None else key}>", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url:
        head.append("WARC-Target-URI: " + urllib.parse.quote(url, safe="%/:?#[]@!$&'()*+,;=~"))
    if original is not None:
        head += [f"WARC-Refers-To: <{_URN}{original}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parsed(data: bytes) -> tuple[dict[str, str], int, bytes]:
    """WARC headers, the payload's full size and the payload (empty in a revisit)."""
    head, _, rest = data.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(headers["Content-Length"])].partition(b"\r\n\r\n")
    return headers, int(http.rpartition(b"Content-Length: ")[2]), payload


def write_archive(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                  least_revisit: int = 0) -> DataFrame:
    """Write a record per row into bundles under ``folder``; returns where each record lies.

    Of rows with equal payloads of at least ``least_revisit`` bytes the one with the smallest
    id is a response and the others revisit it.  Null html is an empty payload, a null URL is
    left out, and a row without an id is always a response.  Every task writes bundles of
    its own under new names, and the index (``INDEX``) names only those of tasks that ended
    well, so a repeated task leaves no record twice.  ``folder`` is any URI or path that
    pyarrow can write and all executors share.
    """
    payload = utf8(html_col)
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), payload.alias("payload"))
    prints = staged(rows.where(F.length("payload") >= least_revisit).select("id", F.unhex(F.sha1("payload")).alias("digest")), "warc")
    first = prints.groupBy("digest").agg(F.min("id").alias("original"), F.count(F.lit(1)).alias("n")).where("n > 1")
    revisits = staged(prints.join(first, "digest").where("id <> original").select("id", "original").distinct(), "warc")
    date = datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    names = [c.split()[0] for c in INDEX.split(", ")]
    kinds = [pa.string() if "string" in c else pa.int64() for c in INDEX.split(", ")]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = None
        for batch in batches:
            found = []
            for key, url, content, original in zip(*(c.to_pylist() for c in batch.columns)):
                writer = writer or BundleWriter(folder)
                found += writer.add(key, record(key, url, date, content, original))
                if writer.written >= BUNDLE_BYTES:
                    found += writer.close()
                    writer = None
            if found:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*found), kinds)], names=names)
        if writer and (found := writer.close()):
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*found), kinds)], names=names)

    return staged(rows.join(revisits, "id", "left").select("id", "url", "payload", "original").mapInArrow(write, INDEX), "warc")


def read_records(index: DataFrame) -> DataFrame:
    """The records that ``index`` names, read from their frames alone.

    Returns ``id, payload_bytes, payload_digest, record_type, refers_to, payload``; a revisit has the
    size and digest of the payload that it repeats, and a null payload.  A payload that does not
    match its digest is an error.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, at, frame, source = None, None, b"", None
        press = zstandard.ZstdDecompressor()
        for batch in batches:
            rows, held = [], 0
            for key, file, frame_start, frame_size, start, size in zip(*(c.to_pylist() for c in batch.columns)):
                if file != opened:
                    files, path = pa.fs.FileSystem.from_uri(file)
                    source, opened, at = files.open_input_file(path), file, None
                if frame_start != at:
                    frame, at = press.decompress(source.read_at(frame_size, frame_start)), frame_start
                headers, full, payload = parsed(frame[start:start + size])
                kind, original = headers["WARC-Type"], headers.get("WARC-Refers-To")
                name = headers["WARC-Record-ID"][1 + len(_URN):-1]
                digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                if kind == "response" and digest != base64.b32encode(hashlib.sha1(payload).digest()).decode():
                    raise ValueError(f"{file}: the payload of record {name} does not match its digest")
                rows.append((int(name) if name else None, full, digest, kind,
                             int(original[1 + len(_URN):-1]) if original else None, payload if kind == "response" else None))
                held += size
                if held >= 16 << 20:
                    yield table(rows)
                    rows, held = [], 0
            yield table(rows)

    def table(rows: list[tuple]) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary())
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 6, kinds)],
                               names=["id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"])

    bundles = index.select("file").distinct().count()  # a stated number, as the index is far smaller than what it points to
    return index.repartition(max(1, bundles), "file").sortWithinPartitions("file", "frame_start", "start").mapInArrow(
        read, "id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary")
