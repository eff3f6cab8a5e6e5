"""Write web pages as WARC records into ZIP packages, and read single records back in place.

A package is a ZIP file with two stored (not compressed) members: the WARC
file, each record of it compressed by itself, and an index of the records. A
reader finds the members through the central directory and then reads any
record by its byte range, so nothing is extracted or held whole.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailscope.llm.text import kept_table
from retailscope.sources.storage import new_run_dir

WARC_MEMBER = "archive/data.warc.gz"
INDEX_MEMBER = "indexes/index.jsonl"

#: Equal payloads of at least this many bytes are stored once.
MIN_SHARED_BYTES = 1000

#: Payload bytes after which a new package begins, and bytes read at a time.
PACKAGE_BYTES = 32 << 20
READ_BYTES = 4 << 20

#: Up to this many packages are read by a task each; beyond, a task reads several, up to this many.
TASKS = 4096
PACKAGES_PER_TASK = 64

CAPTURED_AT = "1970-01-01T00:00:00Z"

_UNKNOWN_32 = 0xFFFFFFFF


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(name: str | None) -> int | None:
    number = name[len("<urn:page:") : -1] if name else ""
    return int(number) if number else None


def warc_record(page_id: int | None, url: str | None, payload: bytes, revisits: int | None) -> bytes:
    """A response record, or without the payload a record that it equals page ``revisits``."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisits is not None else http + payload
    fields = {
        "WARC-Type": "response" if revisits is None else "revisit",
        "WARC-Record-ID": _name(page_id),
        "WARC-Date": CAPTURED_AT,
        "WARC-Target-URI": " ".join((url or "").split()) or None,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": None if revisits is None else _name(revisits),
        "WARC-Profile": None if revisits is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """Type, ids, digest, length and payload of a record; a payload that doesn't match its digest is an error."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    found = {
        "page_id": _page_id(fields["WARC-Record-ID"]),
        "url": fields.get("WARC-Target-URI"),
        "payload_bytes": size,
        "payload_digest": digest,
        "record_type": fields["WARC-Type"],
        "refers_to": _page_id(fields.get("WARC-Refers-To")),
        "payload": payload if fields["WARC-Type"] == "response" else None,
    }
    if found["payload"] is not None and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} does not match its digest")
    return found


def write_package(path: str, pages: Iterator[tuple[int | None, str | None, bytes, int | None]]) -> int:
    """Write ``(page_id, url, payload, revisits)`` rows until the package is full; returns the number of records."""
    store, at = fs.FileSystem.from_uri(path)
    store.create_dir(at.rpartition("/")[0])
    index, offset, size = [], 0, 0
    with store.open_output_stream(at) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
        with package.open(WARC_MEMBER, "w", force_zip64=True) as member:
            for page_id, url, payload, revisits in pages:
                packed = gzip.compress(warc_record(page_id, url, payload, revisits), 6, mtime=0)
                member.write(packed)
                index.append(json.dumps({"page_id": page_id, "offset": offset, "length": len(packed)}))
                offset += len(packed)
                size += len(payload)
                if size >= PACKAGE_BYTES:
                    break
        with package.open(INDEX_MEMBER, "w", force_zip64=True) as member:
            member.write("\n".join(index).encode())
    return len(index)


def stored_members(file) -> dict[str, tuple[int, int]]:
    """Offset and length of the data of each stored member of a ZIP file, from its central directory."""

    def read(at: int, n: int) -> bytes:
        file.seek(at)
        return file.read(n)

    size = file.seek(0, 2) or file.tell()
    tail_at = max(0, size - 22 - 0xFFFF)  # the end record may be followed by a comment
    tail = read(tail_at, size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    locator = tail_at + end - 20
    if locator >= 0 and (found := read(locator, 20))[:4] == b"PK\x06\x07":  # ZIP64
        count, length, start = struct.unpack_from("<QQQ", read(struct.unpack_from("<Q", found, 8)[0], 56), 32)
    directory, at, members = read(start, length), 0, {}
    for _ in range(count):
        method, packed, whole, n_name, n_extra, n_comment = struct.unpack_from("<10xH8xIIHHH", directory, at)
        local = struct.unpack_from("<I", directory, at + 42)[0]
        name = directory[at + 46 : at + 46 + n_name].decode()
        extra = directory[at + 46 + n_name : at + 46 + n_name + n_extra]
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:  # 64-bit values of just those fields that overflow, in this order
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                whole, packed, local = (next(wide) if value == _UNKNOWN_32 else value for value in (whole, packed, local))
            extra = extra[4 + n :]
        if method == 0:
            members[name] = (local + 30 + sum(struct.unpack("<HH", read(local + 26, 4))), packed)
        at += 46 + n_name + n_extra + n_comment
    return members


def read_package(path: str) -> Iterator[dict]:
    """Every record of a package, by ranges of about ``READ_BYTES``."""
    store, at = fs.FileSystem.from_uri(path)
    with store.open_input_file(at) as file:
        members = stored_members(file)
        start, length = members[INDEX_MEMBER]
        entries = [json.loads(line) for line in file.read_at(length, start).decode().splitlines()]
        start, _ = members[WARC_MEMBER]
        while entries:
            first = entries[0]["offset"]
            n = next((k for k, entry in enumerate(entries) if k and entry["offset"] + entry["length"] - first > READ_BYTES), len(entries))
            run, entries = entries[:n], entries[n:]
            data = file.read_at(run[-1]["offset"] + run[-1]["length"] - first, start + first)
            for entry in run:
                yield parse_record(gzip.decompress(data[entry["offset"] - first :][: entry["length"]]))


def write_archives(pages: DataFrame) -> DataFrame:
    """Write all pages into packages in the shared folder; returns ``path`` and ``records`` of each.

    Of pages with equal payloads of at least ``MIN_SHARED_BYTES``, that with
    the largest page_id keeps the payload and the others refer to it. Rows that
    repeat that page_id keep it too. A null page is an empty payload, a null url
    is left out, and a page without id is stored but never referred to. Each
    attempt of a task writes files of its own and only those of the attempt
    that succeeds are listed.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    sized = kept_table(pages.select("page_id", F.sha1(payload).alias("digest"), F.octet_length(payload).alias("size")), "page_digests")
    shared = sized.where(F.col("size") >= MIN_SHARED_BYTES).groupBy("digest").agg(F.max("page_id").alias("owner"), F.count("*").alias("n"))
    revisits = (
        sized.where(F.col("size") >= MIN_SHARED_BYTES)
        .join(shared.where("n > 1"), "digest")
        .where("NOT page_id <=> owner")
        .select(F.col("page_id").alias("revisit_id"), "digest", "owner")
        .distinct()
    )
    folder = new_run_dir(pages.sparkSession, "archives")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            (row["page_id"], row["url"], (row["html"] or "").encode(), row["owner"]) for batch in batches for row in batch.to_pylist()
        )
        for row in rows:
            path = f"{folder}/{uuid.uuid4().hex}.wacz"
            records = write_package(path, (x for part in ([row], rows) for x in part))
            yield pa.record_batch([pa.array([path]), pa.array([records], pa.int64())], ["path", "records"])

    revisits = revisits.withColumnRenamed("digest", "revisit_digest")
    marked = pages.select("page_id", "url", "html", F.sha1(payload).alias("digest"))
    marked = marked.join(revisits, F.expr("page_id <=> revisit_id AND digest = revisit_digest"), "left")
    return kept_table(marked.select("page_id", "url", "html", "owner").mapInArrow(write, "path string, records long"), "archive_list")


def read_archives(packages: DataFrame) -> DataFrame:
    """Every record of the packages listed in ``path``, with its payload if it has one."""
    schema = pa.schema(
        {
            "page_id": pa.int64(), "url": pa.string(), "payload_bytes": pa.int64(), "payload_digest": pa.string(),
            "record_type": pa.string(), "refers_to": pa.int64(), "payload": pa.binary(),
        }
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                rows, size = [], 0
                for record in read_package(path):
                    rows.append(record)
                    size += len(record["payload"] or b"")
                    if size > READ_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    columns = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
    found = packages.count()
    tasks = max(1, min(found, max(TASKS, found // PACKAGES_PER_TASK)))
    return packages.select("path").repartition(tasks).mapInArrow(read, columns)
