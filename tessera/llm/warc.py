"""Web archives: writing pages as WARC records and reading archives in parallel.

Each record is written as a gzip member of its own, so an archive can be read from any
member on.  Members of other writers may hold several records.  The reader deals byte ranges of the files to tasks.  A task looks
for the gzip magic in its range, takes a place for a member if its header decodes
and a WARC record begins there, and from then on follows the members one after
the other.  It owns the records that start in its range and reads past the end
for the last one's rest; where a member is damaged it searches on.

Files are opened through the file system that their URI names, so archives can
lie in any store that all executors reach.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import new_work_dir, ship_package
from tessera.sources.tables import read_table

MAGIC = b"\x1f\x8b\x08"
GZIP_FRAME = 31  # zlib window setting for one gzip member
CHUNK = 1 << 20         # bytes searched for the magic at once
MEMBER_BYTES = 16 << 10  # bytes read at once while a member is decoded
BATCH_BYTES = 4 << 20    # payload bytes handed to Spark at once
SPLIT_BYTES = 64 << 20
MIN_REVISIT_BYTES = 100
RECORD_SCHEMA = ("file string, offset long, record_type string, record_id string, target_uri string,"
                 " refers_to string, payload_digest string, payload_length long, payload binary")


def record_uri(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def page_of(uri: str) -> str:
    """SQL for the page id in a record id held by column ``uri``; null without one."""
    return f"try_cast(regexp_extract({uri}, '^<urn:page:(-?[0-9]+)>$', 1) AS BIGINT)"


def warc_record(page_id: int, url: str | None, payload: bytes, digest: str,
                refers_to: int | None) -> bytes:
    """One uncompressed record.  A revisit keeps the response's HTTP header, which
    has the payload's length, but not the payload."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http + (payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: {record_uri(page_id)}", "WARC-Date: 1970-01-01T00:00:00Z",
            f"WARC-Payload-Digest: sha256:{digest}"]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe='%/:=&?~#+!$,;@()*[]' + chr(39))}")
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: {record_uri(refers_to)}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, level: int = 6) -> None:
    """Write ``(page_id, url, html)`` as one ``.warc.gz`` file per partition.

    Of the pages with equal payloads of at least 100 bytes, that with the
    smallest page_id is a response and the others revisit it.  A null html is an
    empty payload, a null url is left out, a page without an id is always a response.  An attempt writes under a name of its
    own and renames the file at the end, so a repeated task leaves one file.
    """
    ship_package(pages.sparkSession)
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                        F.encode(html, "UTF-8").alias("payload"),
                        F.sha2(F.encode(html, "UTF-8"), 256).alias("digest"))
    repeated = (rows.where(F.octet_length("payload") >= MIN_REVISIT_BYTES).groupBy("digest")
                .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1"))
    linked = rows.join(repeated.select("digest", "first"), "digest", "left").select(
        "page_id", "url", "payload", "digest", F.when(F.col("first") != F.col("page_id"), F.col("first")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        task = TaskContext.get()
        name = f"{root}/pages-{task.partitionId():05d}.warc.gz"
        attempt, n = f"{name}.{task.taskAttemptId()}", 0
        store.create_dir(root, recursive=True)
        with store.open_output_stream(attempt, compression=None) as out:
            for batch in batches:
                for row in zip(*(batch.column(c) for c in batch.schema.names)):
                    member = zlib.compressobj(level, zlib.DEFLATED, GZIP_FRAME)
                    out.write(member.compress(warc_record(*(v.as_py() for v in row))) + member.flush())
                    n += 1
        store.move(attempt, name)
        yield pa.RecordBatch.from_arrays([pa.array([n])], ["records"])

    linked.mapInArrow(write, "records long").write.format("noop").mode("overwrite").save()


def member_text(source, start: int, head_only: bool = False) -> tuple[bytes, int] | None:
    """The gzip member at ``start`` (or its beginning) and the offset behind it,
    or None if it isn't a whole member."""
    member, at, parts = zlib.decompressobj(GZIP_FRAME), start, []
    source.seek(start)
    while not member.eof:
        data = source.read(MEMBER_BYTES)
        if not data:
            return None
        at += len(data)
        try:
            parts.append(member.decompress(data))
        except zlib.error:
            return None
        if head_only:
            break
    return b"".join(parts), at - len(member.unused_data)


def next_member(source, start: int, end: int) -> int | None:
    """The first place in [start, end) where a gzip member with a WARC record begins."""
    at = start
    while at < end:
        source.seek(at)
        data = source.read(min(CHUNK, end - at) + len(MAGIC) - 1)
        found = data.find(MAGIC)
        while found >= 0:
            head = member_text(source, at + found, head_only=True)
            if head and head[0].startswith(b"WARC/"):
                return at + found
            found = data.find(MAGIC, found + 1)
        at += CHUNK
    return None


def headers(block: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields by lower-case name and what follows the empty line."""
    head, _, rest = block.partition(b"\r\n\r\n")
    fields = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in fields}, rest


def number(value: str | None) -> int | None:
    return int(value) if value is not None and re.fullmatch("[0-9]{1,18}", value) else None


def records_of(member: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header and block of each record of a member, up to the first whose header
    doesn't say how long it is."""
    while member.startswith(b"WARC/"):
        fields, rest = headers(member)
        size = number(fields.get("content-length"))
        if size is None:
            return
        yield fields, rest[:size]
        member = rest[size:].lstrip(b"\r\n")


def records_in(source, start: int, end: int) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset of the member, header and block of each record in the members that start
    in [start, end)."""
    at = next_member(source, start, end)
    while at is not None and at < end:
        member = member_text(source, at)
        if member is None or not member[0].startswith(b"WARC/"):
            at = next_member(source, at + 1, end)
            continue
        for fields, block in records_of(member[0]):
            yield at, fields, block
        at = member[1]


def read_archives(spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """The response and revisit records of all ``.warc.gz`` files below ``path``.

    ``payload`` is null for revisits; ``payload_digest`` and ``payload_length``
    are those of the full payload, computed from it where it is there.  Damaged
    members and records without a valid length are passed over.  A folder without archives gives no rows.
    """
    ship_package(spark)
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz")
             .option("recursiveFileLookup", "true").load(path).select("path", "length"))
    ranges = files.where("length > 0").select("path", "length", F.explode(
        F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))).alias("start"))
    names = [f.split()[0] for f in RECORD_SCHEMA.split(", ")]

    def rows(file: str, start: int, end: int) -> Iterator[tuple]:
        store, name = fs.FileSystem.from_uri(file)
        with store.open_input_file(name) as source:
            for at, fields, block in records_in(source, start, end):
                kind = fields.get("warc-type")
                if kind not in ("response", "revisit"):
                    continue
                http, body = headers(block)
                payload = body if kind == "response" else None
                digest = fields.get("warc-payload-digest", "").removeprefix("sha256:") or None
                size = number(http.get("content-length"))
                if payload is not None:
                    digest, size = hashlib.sha256(payload).hexdigest(), len(payload)
                yield (file, at, kind, fields.get("warc-record-id"), fields.get("warc-target-uri"),
                       fields.get("warc-refers-to"), digest, size, payload)

    def batch_of(found: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(values, t) for values, t in zip(zip(*found), RECORD_TYPES)], names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = [], 0
        for batch in batches:
            for file, length, start in zip(*(batch.column(i).to_pylist() for i in range(3))):
                for row in rows(file, start, min(start + split_bytes, length)):
                    found.append(row)
                    held += 500 + len(row[-1] or b"")
                    if held > BATCH_BYTES:
                        yield batch_of(found)
                        found, held = [], 0
        if found:
            yield batch_of(found)

    tasks = spark.sparkContext.defaultParallelism
    return (ranges.repartition(tasks * 4, "path", "start").select("path", "length", "start")
            .mapInArrow(read, RECORD_SCHEMA))


RECORD_TYPES = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.string(),
                pa.string(), pa.int64(), pa.binary()]


def archive_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and describe each page's record."""
    folder = new_work_dir(spark, "archives")
    write_archives(read_table(spark, tables_dir, "pages"), folder)
    return read_archives(spark, folder).selectExpr(
        f"{page_of('record_id')} AS page_id", "payload_length AS payload_bytes", "payload_digest",
        "record_type", f"{page_of('refers_to')} AS refers_to")
