"""Web archives packaged in ZIP files: written by Spark tasks and read by byte ranges, without extraction.

Each package stores, uncompressed, ``archive/data.warc.gz`` (one gzip member per WARC record) and
``indexes/index.jsonl.gz`` (target, offset and length of each record). The reader finds both through the
ZIP central directory, ZIP64 forms included, and fetches only the ranges it needs.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import struct
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwindow.llm.shared import open_new, open_range_reader, read_at
from tickwindow.work import materialize, run_dir

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.jsonl.gz"
READ_BYTES = 4 << 20
#: Bytes of archives that one task reads.
TASK_BYTES = 64 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = ("record_id string, target string, record_type string, refers_to string, payload_digest string, "
          "payload_bytes long, payload binary")


def warc_record(record_id: str, target: str, payload: bytes, length: int, digest: str, refers_to: str | None) -> bytes:
    """One WARC/1.1 record of an HTTP response; a revisit has the HTTP header only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{record_id}>",
             f"WARC-Target-URI: {' '.join(target.split())}", "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha1:{digest}"]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parsed_record(data: bytes) -> tuple:
    """The fields of ``RECORD`` from one uncompressed WARC record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = next(int(line[15:]) for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:"))
    name = lambda field: fields[field][len("<urn:page:"):-1] if field in fields else None
    revisit, digest = fields["WARC-Type"] == "revisit", fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if not revisit and (len(payload), hashlib.sha1(payload).hexdigest()) != (length, digest):
        raise ValueError(f"damaged payload in record {fields['WARC-Record-ID']}")
    return (name("WARC-Record-ID"), fields["WARC-Target-URI"], fields["WARC-Type"], name("WARC-Refers-To"),
            digest, length, None if revisit else payload)


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write one package per partition; returns the table of finished ones, ``path, records, bytes``.

    ``records`` has ``record_id, target, payload`` (null: empty), ``payload_bytes, payload_digest`` and
    ``refers_to``, which is null for responses. Partitions without rows write nothing.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        first = next(rows, None)
        if first is None:
            return
        path, stream = open_new(folder, ".wacz")
        index, at, number = [], 0, 0
        with stream, zipfile.ZipFile(stream, "w", zipfile.ZIP_STORED) as package:
            with package.open(ARCHIVE, "w", force_zip64=True) as archive:
                while first is not None:
                    data = gzip.compress(warc_record(first["record_id"], first["target"] or "", first["payload"] or b"",
                                                     first["payload_bytes"], first["payload_digest"], first["refers_to"]), 3, mtime=0)
                    archive.write(data)
                    index.append(json.dumps({"url": first["target"], "offset": at, "length": len(data)}))
                    at, number, first = at + len(data), number + 1, next(rows, None)
            package.writestr(INDEX, gzip.compress("\n".join(index).encode(), 3, mtime=0))
        yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([number], pa.int64()), pa.array([at], pa.int64())], ["path", "records", "bytes"])

    columns = ["record_id", "target", "payload", "payload_bytes", "payload_digest", "refers_to"]
    return records.select(*columns).mapInArrow(write, "path string, records long, bytes long")


def central_directory(reader) -> dict[str, tuple[int, int]]:
    """Offset and size of the data of every stored member of a ZIP file, from its directory alone."""
    end = reader.size()
    tail_at = max(0, end - (1 << 16) - 22)
    tail = read_at(reader, tail_at, end - tail_at)
    at = tail.rfind(b"PK\x05\x06")
    if at < 0:
        raise ValueError("not a ZIP file")
    size, start = struct.unpack_from("<II", tail, at + 12)
    if at >= 20 and tail[at - 20:at - 16] == b"PK\x06\x07":  # locator of the ZIP64 end record
        big = read_at(reader, struct.unpack_from("<Q", tail, at - 12)[0], 56)
        size, start = struct.unpack_from("<QQ", big, 40)
    members, directory, at = {}, read_at(reader, start, size), 0
    while at < size:
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, full, name_size, extra_size, note_size = struct.unpack_from("<IIHHH", directory, at + 20)
        local, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + name_size].decode()
        extra = directory[at + 46 + name_size:at + 46 + name_size + extra_size]
        while len(extra) >= 4:
            kind, length = struct.unpack_from("<HH", extra)
            if kind == 1:  # 64-bit values of exactly those fields that are full of ones
                values = iter(struct.unpack_from(f"<{length // 8}Q", extra, 4))
                full = next(values) if full == 0xFFFFFFFF else full
                packed = next(values) if packed == 0xFFFFFFFF else packed
                local = next(values) if local == 0xFFFFFFFF else local
            extra = extra[4 + length:]
        if method == 0:
            name_here, extra_here = struct.unpack_from("<HH", read_at(reader, local, 30), 26)
            members[name] = (local + 30 + name_here + extra_here, packed)
        at += 46 + name_size + extra_size + note_size
    return members


def record_ranges(archives: DataFrame) -> DataFrame:
    """``path, start, lengths``: runs of neighbouring records, each of about ``READ_BYTES``."""
    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                reader, rows = open_range_reader(path), []
                members = central_directory(reader)
                base = members[ARCHIVE][0]
                for line in gzip.decompress(read_at(reader, *members[INDEX])).splitlines():
                    entry = json.loads(line)
                    if not rows or sum(rows[-1]["lengths"]) + entry["length"] > READ_BYTES:
                        rows.append({"path": path, "start": base + entry["offset"], "lengths": []})
                    rows[-1]["lengths"].append(entry["length"])
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, pa.schema([("path", pa.string()), ("start", pa.int64()), ("lengths", pa.list_(pa.int64()))]))

    return archives.select("path").mapInArrow(locate, "path string, start long, lengths array<long>")


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of the packages in ``archives`` (``path, bytes``), with the columns of ``RECORD``; revisits have a null payload.

    Tasks get about equal numbers of bytes, as many tasks as there are cores if the archives are large enough. A
    response whose payload has another length or digest than its header says raises ValueError.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in RECORD.split(", ")]
        kinds = [pa.string()] * 5 + [pa.int64(), pa.binary()]
        for batch in batches:
            for row in batch.to_pylist():
                data, at, rows = read_at(open_range_reader(row["path"]), row["start"], sum(row["lengths"])), 0, []
                for length in row["lengths"]:
                    rows.append(parsed_record(zlib.decompress(data[at:at + length], 31)))
                    at += length
                yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*rows), kinds)], names)

    size = archives.agg(F.sum("bytes")).first()[0] or 0
    tasks = max(-(-size // TASK_BYTES), min(-(-size // READ_BYTES), archives.sparkSession.sparkContext.defaultParallelism), 1)
    return record_ranges(archives).repartition(tasks, "path", "start").mapInArrow(read, RECORD)


def page_records(pages: DataFrame, min_bytes: int, folder: str) -> DataFrame:
    """The records of ``write_archives`` for web pages with ``page_id, url, html``; a null page is empty.

    Of pages with equal payloads of at least ``min_bytes`` bytes the one with the largest ``page_id`` is
    the response and the others revisit it. Smaller payloads, and rows that repeat the largest id, are
    responses. A page with a null id is named ``null`` and no record refers to it.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    records = pages.select(F.coalesce(F.col("page_id").cast("string"), F.lit("null")).alias("record_id"), "page_id",
                           F.col("url").alias("target"), payload.alias("payload"), F.length(payload).cast("long").alias("payload_bytes"),
                           F.sha1(payload).alias("payload_digest"))
    repeated = materialize(records.where(F.col("payload_bytes") >= min_bytes).groupBy("payload_digest")
                           .agg(F.max("page_id").alias("response"), F.count("*").alias("pages"))
                           .where("pages > 1").select("payload_digest", "response"), f"{folder}/repeated")
    return records.join(repeated, "payload_digest", "left").withColumn(
        "refers_to", F.when(~F.col("response").eqNullSafe(F.col("page_id")), F.col("response").cast("string")))


def archived_pages(pages: DataFrame, min_bytes: int = 1000) -> DataFrame:
    """Write all pages to packages in the shared folder and return the records read back from them.

    One record per row, repeated rows and rows with a null id included; a null page is empty. Other columns are
    ignored, and an empty table gives an empty result.
    """
    folder = run_dir(pages.sparkSession, "web-archive")
    written = write_archives(page_records(pages, min_bytes, folder), f"{folder}/packages")
    return read_archives(materialize(written, f"{folder}/written"))
