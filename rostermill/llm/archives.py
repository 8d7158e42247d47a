"""Web archives packed in ZIP files: written with an index, read by ranges without unpacking.

An archive holds gzipped WARC records in a member that is stored, not compressed, so
every record sits at a fixed place of the ZIP file. The reader parses the ZIP
directories (with their 64-bit forms), finds the record and index members,
and reads ranges of records in parallel. Archives of other tools are read in the same way.
"""

from __future__ import annotations

import base64
import datetime
import gzip
import hashlib
import io
import json
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostermill.llm.shared import saved

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
#: An archive is closed beyond this size, so a task's index stays small.
ARCHIVE_BYTES = 512 << 20
#: Records are read in ranges of about this size.
RANGE_BYTES = 4 << 20
_READ = 1 << 20
_PAGE = "urn:page:"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _located(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI; the Hadoop names of S3 are understood too."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]://", "s3://", uri))


# ---- writing


def mark_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Decide per page whether its payload is stored or refers to an equal one.

    Takes (id, url, payload string; null is empty). Of the pages with an equal payload of
    at least ``min_bytes`` bytes, the one with the largest id becomes the response
    and the others revisit it; smaller payloads are all responses. Pages that share id and payload are
    of one kind, and a page without id is a response only if no equal page has an id. Only
    digests that repeat are joined back to the pages. Adds ``refers_to``.
    """
    pages = pages.select("id", "url", F.coalesce("payload", F.lit("")).alias("payload"))
    rows = pages.withColumn("_sha", F.sha1("payload"))
    repeated = saved(rows.filter(F.octet_length("payload") >= min_bytes).groupBy("_sha").agg(
        F.max("id").alias("_keeper"), F.count(F.lit(1)).alias("_n")).filter("_n > 1").select("_sha", "_keeper"),
        "repeated-payloads")
    return rows.join(repeated, "_sha", "left").select(
        "id", "url", "payload", F.when(~F.col("_keeper").eqNullSafe(F.col("id")), F.col("_keeper")).alias("refers_to"))


def _index_key(url: str | None) -> str:
    """Key under which an index lists a URL: its host from the last label to the first, then the path."""
    try:
        parts = urlsplit(quote(url or "", safe="%/:=&?~#+!$,;'@()*[]|").lower())
    except ValueError:  # no proper URL
        return "-"
    return f"{','.join(reversed(parts.netloc.split('.')))}){parts.path or '/'}{'?' + parts.query if parts.query else ''}"


def _record(number: int | None, url: str | None, payload: bytes, refers_to: int | None, now: str) -> bytes:
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    body = http if refers_to is not None else http + payload
    digest = payload_digest(payload)
    name = lambda page: f"<{_PAGE}{'' if page is None else page}:{digest}>"
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Date: {now}",
            f"WARC-Record-ID: {name(number)}", f"WARC-Payload-Digest: sha1:{digest}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    if url is not None:
        head.append("WARC-Target-URI: " + quote(url, safe="%/:=&?~#+!$,;'@()*[]|"))
    if refers_to is not None:
        head += [f"WARC-Refers-To: {name(refers_to)}",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write pages (id, url, payload, refers_to) as archives below ``folder``; returns their table (path, records).

    Every task writes files under names of its own and reports them only when it
    ends, so a repeated task leaves no archive that counts twice. ``folder`` is a
    URI or path that all executors reach. Every row gets a record, also one without id or with the id of another.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _located(folder)
        store.create_dir(base, recursive=True)
        now = datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        rows = (r for b in batches for r in zip(*(b.column(i) for i in range(4))))
        row, written = next(rows, None), []
        while row is not None:
            file, index, at = f"{uuid.uuid4().hex}.wacz", [], 0
            with store.open_output_stream(f"{base}/{file}") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive:
                with archive.open(RECORDS, "w", force_zip64=True) as member:
                    while row is not None and at < archive_bytes:
                        number, url, payload, refers_to = (x.as_py() for x in row)
                        data = gzip.compress(_record(number, url, payload.encode(), refers_to, now), 1)
                        member.write(data)
                        place = json.dumps({"url": url, "offset": str(at), "length": str(len(data)), "filename": "data.warc.gz"})
                        index.append(f"{_index_key(url)} {re.sub('[^0-9]', '', now)} {place}")
                        at += len(data)
                        row = next(rows, None)
                archive.writestr(INDEX, "\n".join(sorted(index)))
            written.append((f"{folder.rstrip('/')}/{file}", len(index)))
        yield pa.record_batch([pa.array([p for p, _ in written], pa.string()),
                               pa.array([n for _, n in written], pa.int64())], names=["path", "records"])

    return saved(pages.select("id", "url", "payload", "refers_to").mapInArrow(run, "path string, records long"), "archives")


# ---- reading


class Member(NamedTuple):
    name: str
    method: int
    begin: int
    size: int


def zip_members(file: pa.NativeFile) -> list[Member]:
    """Members of a ZIP file with the place of their bytes, from its central directory alone.

    Follows the 64-bit end record and the 64-bit fields of members where sizes or
    offsets do not fit 32 bits. Raises ValueError if there is no directory.
    """
    size = file.size()
    tail_at = max(0, size - (1 << 16) - 22 - 20)
    tail = file.read_at(size - tail_at, tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: no end of central directory")
    count, length, begin = struct.unpack_from("<HII", tail, end + 10)
    if end >= 20 and tail[end - 20 : end - 16] == b"PK\x06\x07":
        (at,) = struct.unpack_from("<Q", tail, end - 12)
        count, length, begin = struct.unpack_from("<QQQ", file.read_at(56, at), 32)
    directory, found, at = file.read_at(length, begin), [], 0
    for _ in range(count):
        method = struct.unpack_from("<H", directory, at + 10)[0]
        packed, full = struct.unpack_from("<II", directory, at + 20)
        name_n, extra_n, comment_n = struct.unpack_from("<HHH", directory, at + 28)
        (header,) = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46 : at + 46 + name_n].decode()
        extra, i = directory[at + 46 + name_n : at + 46 + name_n + extra_n], 0
        while i + 4 <= len(extra):
            kind, n = struct.unpack_from("<HH", extra, i)
            if kind == 1:  # 64-bit values of the fields that are all ones, in this order
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, i + 4))
                full = next(wide) if full == 0xFFFFFFFF else full
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                header = next(wide) if header == 0xFFFFFFFF else header
            i += 4 + n
        local = file.read_at(30, header)
        found.append(Member(name, method, header + 30 + sum(struct.unpack_from("<HH", local, 26)), packed))
        at += 46 + name_n + extra_n + comment_n
    return found


def _indexed(file: pa.NativeFile, index: Member) -> Iterator[tuple[str | None, int]]:
    """(file name, offset) of the records that an index lists: lines of a key, a time and JSON."""
    stream = file.get_stream(index.begin, index.size)
    for line in io.TextIOWrapper(gzip.GzipFile(fileobj=stream) if index.name.endswith(".gz") else stream, "utf-8"):
        if "{" in line:
            place = json.loads(line[line.index("{") :])
            if "offset" in place:
                yield place.get("filename"), int(place["offset"])


def record_ranges(file: pa.NativeFile, range_bytes: int = RANGE_BYTES) -> Iterator[tuple[int, int]]:
    """(offset, length) of runs of whole records in the file, cut where an index says that a record begins.

    Records that no index lists are part of a run all the same. A member without index is one run.
    """
    members = [m for m in zip_members(file) if m.method == 0 and m.size]
    records = [m for m in members if m.name.endswith(".warc.gz")]
    begins = {m.name.rpartition("/")[2]: [] for m in records}
    for index in members:
        if index.name.endswith((".cdxj", ".cdx", ".cdxj.gz", ".cdx.gz")):
            for name, at in _indexed(file, index):
                own = name.rpartition("/")[2] if name else next(iter(begins)) if len(begins) == 1 else None
                if own in begins:
                    begins[own].append(at)
    for member in records:
        begin = 0
        for at in sorted(begins[member.name.rpartition("/")[2]]):
            if at - begin >= range_bytes:
                yield member.begin + begin, at - begin
                begin = at
        yield member.begin + begin, member.size - begin


def read_records(file: pa.NativeFile, offset: int, length: int) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers by lower-case name, payload) of the records in a range; the file is read in small steps.

    The payload of an HTTP message is what follows its header, that of any other record is all of it.
    """
    unzip, data, end = zlib.decompressobj(31), [], offset + length
    while offset < end:
        rest = file.read_at(min(_READ, end - offset), offset)
        offset += len(rest)
        while rest:
            data.append(unzip.decompress(rest))
            rest = unzip.unused_data
            if unzip.eof:
                head, _, body = b"".join(data).partition(b"\r\n\r\n")
                pairs = (x.partition(":") for x in head.decode("utf-8", "replace").split("\r\n")[1:])
                fields = {name.strip().lower(): value.strip() for name, _, value in pairs}
                body = body[: int(fields["content-length"])]
                yield fields, body.partition(b"\r\n\r\n")[2] if fields.get("content-type", "").startswith("application/http") else body
                unzip, data = zlib.decompressobj(31), []


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Every record of the archives in ``archives`` (path).

    Two steps: the first parses directories and indexes and lists ranges, the
    second reads the ranges, dealt out anew so that a large archive is read by many tasks.
    Returns (record_id, url, record_type, refers_to, digest, payload_bytes, intact, payload), ids without their brackets. A revisit has
    no payload of its own; ``intact`` tells whether another record's payload has the SHA-1
    in its header, null if the header has none. ``payloads=False`` leaves the payload null.
    """

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, name = _located(path)
                with store.open_input_file(name) as file:
                    found = list(record_ranges(file))
                yield pa.record_batch([pa.array([path] * len(found), pa.string()),
                                       pa.array([a for a, _ in found], pa.int64()),
                                       pa.array([n for _, n in found], pa.int64())], names=["path", "offset", "length"])

    names = ["record_id", "url", "record_type", "refers_to", "digest", "payload_bytes", "intact", "payload"]
    kinds = [*[pa.string()] * 5, pa.int64(), pa.bool_(), pa.binary()]

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bare = lambda x: x and x.strip("<>")
        for batch in batches:
            for path, offset, length in zip(*(batch.column(i).to_pylist() for i in range(3))):
                store, name = _located(path)
                rows = []
                with store.open_input_file(name) as file:
                    for head, payload in read_records(file, offset, length):
                        own, stated = head["warc-type"] != "revisit", head.get("warc-payload-digest")
                        found = payload_digest(payload) if own else None
                        digest = stated.removeprefix("sha1:") if stated else found
                        rows.append((bare(head.get("warc-record-id")), bare(head.get("warc-target-uri")), head["warc-type"],
                                     bare(head.get("warc-refers-to")), digest, len(payload) if own else None,
                                     found == digest if own and stated and stated.startswith("sha1:") else None,
                                     payload if own and payloads else None))
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * 8, kinds)], names=names)

    listed = archives.select("path").mapInArrow(ranges, "path string, offset long, length long")
    tasks = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return listed.repartition(tasks, "path", "offset").mapInArrow(
        records, "record_id string, url string, record_type string, refers_to string, digest string, payload_bytes long, "
                 "intact boolean, payload binary")


def resolved_revisits(records: DataFrame) -> DataFrame:
    """Give every revisit the payload size of the record that it refers to, null if that is not among ``records``."""
    sizes = records.filter("record_type != 'revisit'").groupBy(F.col("record_id").alias("refers_to")).agg(
        F.max("payload_bytes").alias("_size"))
    return records.join(sizes, "refers_to", "left").withColumn(
        "payload_bytes", F.when(F.col("record_type") == "revisit", F.col("_size")).otherwise(F.col("payload_bytes"))).drop("_size")


def page_records(records: DataFrame) -> DataFrame:
    """Records of ``write_archives`` with the ids of their pages: ``id`` for record_id, and as refers_to."""
    page = lambda c: F.nullif(F.regexp_extract(c, f"^{_PAGE}(-?[0-9]+):", 1), F.lit("")).cast("long")
    return records.filter(F.col("record_id").startswith(_PAGE)).withColumns(
        {"record_id": page("record_id"), "refers_to": page("refers_to")}).withColumnRenamed("record_id", "id")
