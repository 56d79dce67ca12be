"""WARC archives of crawled pages: written, normalised and read back by many tasks.

``write_archives`` writes one gzip stream per task, as crawlers often deliver
them; such a file can only be read from its start.  ``normalise_archives``
inflates each stream once, in bounded memory, writes every record as a gzip
member of its own and puts an index of offsets beside the file.
``read_archives`` then fetches records by offset.

Pages with equal payloads are stored once: the one with the smallest id is a
response, the others are revisits that refer to it.  Payloads of less than
``MIN_REVISIT`` bytes are always stored.

The folder must be one that every executor reaches (a shared path, or a URI that
Arrow's file systems know, such as s3 or hdfs).  Every task attempt writes files
with names of its own, and only those of finished tasks are listed, so lost
executors and repeated tasks leave no double records.

Defined results: a null payload is empty; a null url is left out of the record; a
page without an id is archived without one; an empty table gives no records.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.frames import sized_broadcast, snapshot

MIN_REVISIT = 100
READ_BYTES = 1 << 20
RECORDS = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {"WARC-Type": "response", "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>", "WARC-Date": date}
    if url is not None:
        fields["WARC-Target-URI"] = re.sub(r"\s", lambda m: "".join(f"%{b:02X}" for b in m[0].encode()), url)
    if refers_to is not None:
        fields |= {
            "WARC-Type": "revisit",
            "WARC-Refers-To": f"<urn:page:{refers_to}>",
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        }
    fields |= {"WARC-Payload-Digest": f"sha256:{digest}", "Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, payload: str = "html", date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``page_id``, ``url`` and the payload column to whole-file gzip archives in ``folder``; returns their paths."""
    body = F.coalesce(F.col(payload), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", body.alias("payload"), F.sha2(body, 256).alias("digest"))
    digests = pages.select("page_id", F.sha2(body, 256).alias("digest"), F.octet_length(body).alias("size")).where(F.col("size") >= MIN_REVISIT)
    stored = digests.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    rows = rows.join(sized_broadcast(stored), "digest", "left").withColumn("refers_to", F.when(F.col("page_id") != F.col("first"), F.col("first")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch = next((b for b in batches if b.num_rows), None)
        if batch is None:
            return
        system, root = fs.FileSystem.from_uri(folder)
        system.create_dir(root, recursive=True)
        path = f"{root}/{uuid.uuid4().hex}.warc.gz"
        squeeze = zlib.compressobj(1, wbits=31)
        with system.open_output_stream(path, compression=None) as out:
            while batch is not None:
                columns = [batch.column(c).to_pylist() for c in ("page_id", "url", "digest", "refers_to")]
                for page_id, url, digest, refers_to, data in zip(*columns, batch.column("payload")):
                    out.write(squeeze.compress(_record(page_id, url, data.as_py(), digest, refers_to, date)))
                batch = next(batches, None)
            out.write(squeeze.flush())
        yield pa.RecordBatch.from_pydict({"path": [path]})

    return snapshot(rows.select("page_id", "url", "payload", "digest", "refers_to").mapInArrow(write, "path string"))


def inflate(source) -> Iterator[bytes]:
    """The content of a gzip file of one or more members, in pieces."""
    engine = zlib.decompressobj(31)
    while data := source.read(READ_BYTES):
        while data:
            yield engine.decompress(data, READ_BYTES)
            data = engine.unconsumed_tail
            if engine.eof:
                data, engine = engine.unused_data, zlib.decompressobj(31)


def split_records(content: Iterator[bytes]) -> Iterator[tuple[bytes, Iterator[bytes]]]:
    """(header, all bytes of the record in pieces) of each record in a stream; use up the pieces before the next record."""
    held = b""

    def pieces(size: int) -> Iterator[bytes]:
        nonlocal held
        while size:
            held = held or next((c for c in content if c), b"")
            if not held:
                raise ValueError("the archive ends inside a record")
            piece, held = held[:size], held[size:]
            size -= len(piece)
            yield piece

    while True:
        while (end := held.find(b"\r\n\r\n")) < 0:
            more = next((c for c in content if c), None)
            if more is None:
                if held.strip():
                    raise ValueError("the archive ends inside a header")
                return
            held += more
        header = held[: end + 4]
        length = re.search(rb"(?im)^content-length:\s*(\d+)", header)
        if not header.startswith(b"WARC/") or length is None:
            raise ValueError("not a WARC record")
        yield header, pieces(len(header) + int(length[1]) + 4)


def _one_task_each(archives: DataFrame) -> DataFrame:
    """The paths dealt over as many tasks.  A given number keeps Spark from merging tasks because paths are short."""
    return archives.select("path").repartition(max(1, archives.count()))


def normalise_archives(archives: DataFrame) -> DataFrame:
    """Rewrite each archive of ``archives`` (path) with one gzip member per record, and an index beside it.

    Returns the paths of the new files.  A line of ``<path>.index`` has a
    record's offset, compressed length and id.
    """
    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for old in batch.column("path").to_pylist():
                system, path = fs.FileSystem.from_uri(old)
                new = f"{path.removesuffix('.warc.gz')}-{uuid.uuid4().hex}.warc.gz"
                offset = 0
                with system.open_input_stream(path, compression=None) as source, system.open_output_stream(new, compression=None) as out, system.open_output_stream(f"{new}.index") as index:
                    for header, pieces in split_records(inflate(source)):
                        member, size = zlib.compressobj(wbits=31), 0
                        for piece in pieces:
                            size += out.write(member.compress(piece))
                        size += out.write(member.flush())
                        name = re.search(rb"(?im)^warc-record-id:\s*(\S+)", header)
                        index.write(b"%d %d %s\n" % (offset, size, name[1] if name else b"-"))
                        offset += size
                yield pa.RecordBatch.from_pydict({"path": [new]})

    return snapshot(_one_task_each(archives).mapInArrow(rewrite, "path string"))


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of normalised archives, found by the index: id, payload size and digest, type, and what it refers to.

    The payload of a response is digested again; a digest that differs from the
    record's own is an error.
    """

    def value(header: str, name: str) -> str | None:
        found = re.search(rf"(?im)^{name}:\s*(.*?)\s*$", header)
        return found[1] if found else None

    def page(urn: str | None) -> int | None:
        number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch.column("path").to_pylist():
                system, path = fs.FileSystem.from_uri(uri)
                rows = []
                with system.open_input_stream(f"{path}.index") as index:
                    lines = index.read().splitlines()
                with system.open_input_file(path) as archive:
                    for line in lines:
                        offset, size, _ = line.split(b" ", 2)
                        record = zlib.decompress(archive.read_at(int(size), int(offset)), wbits=31)
                        head, _, block = record.partition(b"\r\n\r\n")
                        http, _, payload = block[:-4].partition(b"\r\n\r\n")
                        head = head.decode()
                        digest = value(head, "WARC-Payload-Digest").removeprefix("sha256:")
                        kind = value(head, "WARC-Type")
                        if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
                            raise ValueError(f"damaged record at {offset} in {path}")
                        length = int(value(http.decode(), "Content-Length"))
                        rows.append((page(value(head, "WARC-Record-ID")), length, digest, kind, page(value(head, "WARC-Refers-To"))))
                kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
                arrays = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)] if rows else [pa.array([], k) for k in kinds]
                yield pa.RecordBatch.from_arrays(arrays, ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    return _one_task_each(archives).mapInArrow(read, RECORDS)
