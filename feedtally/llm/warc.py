"""Web pages as WARC archives whose records can be read one by one.

Crawlers may deliver an archive as one gzip stream, which can only be read from
its start. The normaliser inflates such a stream once, writes every record as a
gzip member of its own, and notes in a sidecar file at which offset each member
starts. Readers then go to single records by the sidecar.

``write_archives`` turns pages into such streams. Of pages with equal payloads
the one with the largest id becomes the response record; the others become
revisit records, which refer to it and keep only the HTTP header.

Each task writes files under new names and reports them; only reported files
are read later, so a task that ran again leaves no record twice. Files go
through ``pyarrow.fs``, which reaches local, HDFS and object storage.

Odd input: a null payload counts as empty; pages without an id get record ids
without one, and are responses unless a page with an id has the same payload;
pages that share the largest id are all responses; an empty table gives no rows.
"""

from __future__ import annotations

import base64
import gzip
import io
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtally.llm.common import corpus_table, sized_for_join, small_batches, stored
from feedtally.session import work_dir

#: Inflated bytes after which a task begins another archive.
ARCHIVE_BYTES = 256 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FILES = "archive string, records long"


def _record(page_id, url, payload: bytes, sha1: str, refers_to, revisit: bool, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<urn:page:{page_id}>", "WARC-Date": date,
            "WARC-Target-URI": "".join((url or "").split()),
            "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(sha1)).decode(),
            "WARC-Refers-To": f"<urn:page:{refers_to}>" if revisit else "", "WARC-Profile": PROFILE if revisit else "",
            "Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def read_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes, bytes]]:
    """(headers, block, the record's bytes) of each record in an inflated stream."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue  # blank lines between records
        raw = [line]
        while (line := stream.readline()).strip():
            raw.append(line)
        headers = dict(x.decode().strip().split(": ", 1) for x in raw[1:])
        block = stream.read(int(headers["Content-Length"]))
        yield headers, block, b"".join([*raw, b"\r\n", block, b"\r\n\r\n"])


def _files(found: list[tuple[str, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.int64())],
                                      names=["archive", "records"])


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Writes ``pages`` (page_id, url, html) as archives of one gzip stream each; returns their names and sizes."""
    small_batches(pages.sparkSession)
    payload = F.coalesce("html", F.lit(""))
    hashed = pages.select(F.col("page_id").cast("long"), "url", payload.alias("html"), F.sha1(payload.cast("binary")).alias("sha1"))
    shared = stored(hashed.groupBy("sha1").agg(F.count("*").alias("n"), F.max("page_id").alias("original")).where("n > 1").drop("n"))
    rows = hashed.join(sized_for_join(shared), "sha1", "left").select("page_id", "url", F.col("html").cast("binary"), "sha1", "original")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = fs.FileSystem.from_uri(folder)
        files.create_dir(base, recursive=True)
        out = stream = None
        found: list[tuple[str, int]] = []
        written = records = 0

        def close() -> None:
            if out is not None:
                out.close()
                stream.close()
                found.append((f"{folder}/{name}", records))

        for batch in batches:
            for page_id, url, html, sha1, original in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None or written > ARCHIVE_BYTES:
                    close()
                    name, written, records = f"pages-{uuid.uuid4().hex}.warc.gz", 0, 0
                    stream = files.open_output_stream(f"{base}/{name}", compression=None)
                    out = gzip.GzipFile(fileobj=stream, mode="wb", compresslevel=1, mtime=0)
                revisit = original is not None and page_id != original
                written += out.write(_record(page_id, url, html, sha1, original, revisit, date))
                records += 1
        close()
        yield _files(found)

    return stored(rows.mapInArrow(run, FILES))


def normalise(archives: DataFrame) -> DataFrame:
    """Rewrites each archive with a gzip member for every record and a sidecar of offsets (``.idx``)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for archive in batch.column(0).to_pylist():
                files, path = fs.FileSystem.from_uri(archive)
                name, offset, index = f"-{uuid.uuid4().hex}.members.warc.gz", 0, []
                with files.open_input_stream(path, compression=None) as source, gzip.GzipFile(fileobj=source) as inflated, \
                        files.open_output_stream(path + name, compression=None) as out:
                    for headers, _, record in read_records(io.BufferedReader(inflated, 1 << 20)):
                        member = gzip.compress(record, 1, mtime=0)
                        out.write(member)
                        index.append(f"{offset} {len(member)} {headers['WARC-Record-ID']}\n")
                        offset += len(member)
                with files.open_output_stream(f"{path}{name}.idx", compression=None) as out:
                    out.write("".join(index).encode())
                found.append((archive + name, len(index)))
            yield _files(found)

    return stored(archives.select("archive", "records").repartition(max(1, archives.count()), "archive").mapInArrow(run, FILES))


RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of normalised archives, each read at its offset; a revisit has no payload of its own."""
    def page(urn: str | None) -> int | None:
        name = (urn or "").removeprefix("<urn:page:").removesuffix(">")
        return int(name) if name.lstrip("-").isdigit() else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0).to_pylist():
                files, path = fs.FileSystem.from_uri(archive)
                with files.open_input_stream(f"{path}.idx", compression=None) as file:
                    index = [x.split(" ", 2)[:2] for x in file.read().decode().splitlines()]
                with files.open_input_file(path) as file:
                    for at in range(0, len(index), 256):
                        rows = []
                        for offset, size in index[at:at + 256]:
                            file.seek(int(offset))
                            (headers, block, _), = read_records(io.BytesIO(gzip.decompress(file.read(int(size)))))
                            http, _, payload = block.partition(b"\r\n\r\n")
                            length = int(http.rpartition(b"Content-Length: ")[2])
                            rows.append((page(headers["WARC-Record-ID"]), length, headers["WARC-Payload-Digest"].removeprefix("sha1:"),
                                         headers["WARC-Type"], page(headers.get("WARC-Refers-To")),
                                         payload if payloads and headers["WARC-Type"] == "response" else None))
                        types = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary())
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                                         names=[f.split()[0] for f in RECORD.split(", ")])

    return archives.repartition(max(1, archives.count()), "archive").mapInArrow(run, RECORD)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to archives, normalised, and read back record by record."""
    streams = write_archives(corpus_table(spark, tables_dir, "pages"), work_dir(spark, "warc"))
    return read_archives(normalise(streams), payloads=False).drop("payload")
