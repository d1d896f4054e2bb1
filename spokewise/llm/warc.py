"""WARC archives: one compressed member per record, read in splits.

A file of compressed members has no index, so a task that gets a range of bytes looks for
the magic number that begins a member, decodes a candidate's first bytes and takes it if they
begin a WARC record.  It owns the records that begin in its range, and reads past its
end to finish the last one.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.plans.lake import checkpoint_dir

MAGIC = b"\x1f\x8b\x08"
_READ = 1 << 20
_RECORD = ("record_id string, record_type string, target_uri string, refers_to string, "
           "payload_bytes bigint, payload_digest string")


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a URI or an absolute local path; ``s3a`` is Spark's name for ``s3``."""
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", re.sub(r"^file:/+", "file:///", path)))


def digest(payload: bytes) -> str:
    """Base32 SHA-1, as WARC headers carry it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(key: str, url: str | None, payload: bytes, refers_to: str | None) -> bytes:
    http = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            b"Content-Length: %d\r\n\r\n" % len(payload))
    block = http + (b"" if refers_to else payload)
    fields = [("WARC-Type", "revisit" if refers_to else "response"), ("WARC-Record-ID", f"<{key}>"),
              ("WARC-Date", "1970-01-01T00:00:00Z"), ("WARC-Payload-Digest", f"sha1:{digest(payload)}"),
              ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    if url:
        fields.append(("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)))
    if refers_to:
        fields += [("WARC-Refers-To", f"<{refers_to}>"),
                   ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def _written(folder: str, level: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = _open(folder)
        name = f"part-{TaskContext.get().partitionId():05d}.warc.gz"
        own, n = f"{base}/_{uuid.uuid4().hex}", 0
        with system.open_output_stream(own, compression=None) as out:
            for batch in batches:
                for key, url, html, first in zip(*(c.to_pylist() for c in batch.columns)):
                    gz = zlib.compressobj(level, zlib.DEFLATED, 31)
                    out.write(gz.compress(_record(key, url, (html or "").encode("utf-8", "replace"), first)) + gz.flush())
                    n += 1
        # Another attempt of this task may have finished; both hold the same records.
        if n and system.get_file_info(f"{base}/{name}").type == fs.FileType.NotFound:
            system.move(own, f"{base}/{name}")
        else:
            system.delete_file(own)
        yield pa.RecordBatch.from_arrays([pa.array([n], pa.int64())], names=["records"])
    return run


def write(pages: DataFrame, folder: str, *, key: str = "page_id", url: str = "url", html: str = "html",
          min_revisit_bytes: int = 0, level: int = 6) -> int:
    """Write a record per row into ``*.warc.gz`` files in ``folder`` and return how many.

    The payload is the page in UTF-8; a null one is empty.  Of pages with equal payloads of at
    least ``min_revisit_bytes``, that with the smallest key is a response and the others revisit it.
    Rows that share its key, and rows with a null key, are responses too.
    """
    body = F.coalesce(F.col(f"`{html}`"), F.lit(""))
    rows = pages.select(F.col(f"`{key}`").alias("key"), F.col(f"`{url}`").alias("url"), F.col(f"`{html}`").alias("html"),
                        F.sha1(F.encode(body, "UTF-8")).alias("digest"), F.octet_length(body).alias("size"))
    narrow = rows.filter((F.col("size") >= min_revisit_bytes) & F.col("key").isNotNull()).select("key", "digest")
    firsts = narrow.groupBy("digest").agg(F.min("key").alias("first"), F.max("key").alias("last")).filter("last > first")
    again = (narrow.join(firsts.select("digest", "first"), "digest").filter("key > first").distinct())

    def name(c: str):
        return F.concat(F.lit("urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")))

    system, base = _open(folder)
    system.create_dir(base, recursive=True)
    written = (rows.join(again, ["key", "digest"], "left")
               .select(name("key").alias("key"), "url", "html", F.when(F.col("first").isNotNull(), name("first")).alias("first"))
               .mapInArrow(_written(folder, level), "records bigint"))
    return written.agg(F.sum("records")).first()[0] or 0


def _member(source: pa.NativeFile, at: int, most: int | None = None) -> tuple[bytes, int]:
    """The decoded member that begins at a place and the place after it; ``most`` stops early."""
    source.seek(at)
    gz, out, read = zlib.decompressobj(31), [], 0
    while not gz.eof:
        data = source.read(_READ if most is None else most)
        if not data:
            raise zlib.error("the file ends within a member")
        read += len(data)
        out.append(gz.decompress(data, 0 if most is None else most))
        if most is not None:
            break
    return b"".join(out), at + read - len(gz.unused_data)


def _next_member(source: pa.NativeFile, at: int, end: int) -> int | None:
    """The first place in a range where a member with a WARC record begins."""
    while at < end:
        source.seek(at)
        data = source.read(min(_READ, end - at) + len(MAGIC) - 1)
        found = data.find(MAGIC)
        if found < 0:
            at += max(1, len(data) - len(MAGIC) + 1)
            continue
        at += found
        if at >= end:
            return None
        try:
            if _member(source, at, 512)[0].startswith(b"WARC/"):
                return at
        except zlib.error:
            pass  # the magic number also occurs by chance within compressed data
        at += 1
    return None


def _parsed(record: bytes) -> tuple:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(x.split(": ", 1) for x in head.decode("utf-8", "replace").split("\r\n")[1:] if ": " in x)
    fields = {k.lower(): v for k, v in fields.items()}
    block = rest[:int(fields.get("content-length", 0))]
    payload = block.partition(b"\r\n\r\n")[2] if "http" in fields.get("content-type", "") else block
    revisit = fields.get("warc-type") == "revisit"
    return (fields.get("warc-record-id", "").strip("<>"), fields.get("warc-type"), fields.get("warc-target-uri"),
            fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
            None if revisit else len(payload),
            fields.get("warc-payload-digest", "").removeprefix("sha1:") if revisit else digest(payload), payload)


def _read(with_payload: bool):
    names = [x.split()[0] for x in _RECORD.split(", ")] + ["payload"]
    types = [pa.string()] * 4 + [pa.int64(), pa.string(), pa.binary()]

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
        n = len(columns) - (not with_payload)
        return pa.RecordBatch.from_arrays(columns[:n], names=names[:n])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (x for b in batches for x in b.to_pylist()):
            system, path = _open(split["path"])
            rows, held = [], 0
            with system.open_input_file(path) as source:
                at = _next_member(source, split["start"], split["end"])
                while at is not None:
                    try:
                        record, after = _member(source, at)
                        rows.append(_parsed(record))
                    except (zlib.error, ValueError):
                        record, after = b"", at + 1
                        rows.append((None, "damaged", f"{split['path']}#{at}", None, None, None, None))
                    at = after
                    held += len(record) if with_payload else 100
                    if held > 16 * _READ:
                        yield batch(rows)
                        rows, held = [], 0
                    at = _next_member(source, at, split["end"])
            if rows:
                yield batch(rows)
    return run


def read(spark: SparkSession, folder: str, *, split_bytes: int = 16 << 20, with_payload: bool = True,
         most_tasks: int = 20_000) -> DataFrame:
    """The records of all ``*.warc.gz`` files in a folder, read in ranges of ``split_bytes``.

    Returns ``record_id, record_type, target_uri, refers_to, payload_bytes, payload_digest`` and, if
    asked for, ``payload``.  Length and digest are those of the payload as read; a revisit has
    none, so its length is null and its digest the one it states.  A member that can't be
    decoded gives a row of type ``damaged`` with its file and place as ``target_uri``, and reading
    goes on at the next member.  A task reads several ranges where there are more than ``most_tasks``.  An archive stored uncompressed
    inside a record could be taken for records of its own.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder)
             .select("path", "length").filter("length > 0"))
    splits = files.withColumn("start", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("length") - 1,
                                                            F.lit(split_bytes).cast("bigint"))))
    splits = splits.select("path", "start", F.least("length", F.col("start") + split_bytes).alias("end"))
    return splits.repartition(min(most_tasks, max(1, splits.count()))).mapInArrow(
        _read(with_payload), _RECORD + (", payload binary" if with_payload else ""))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all ``pages`` into WARC files, read them back and return every page's record.

    A revisit has the length and digest of the response that it refers to.
    """
    folder = f"{checkpoint_dir(spark)}/warc-{uuid.uuid4().hex}"
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    key_type = pages.schema["page_id"].dataType.simpleString()
    if not write(pages, folder):
        return spark.createDataFrame([], f"page_id {key_type}, payload_bytes bigint, payload_digest string, "
                                         f"record_type string, refers_to {key_type}")
    records = read(spark, folder, with_payload=False)
    first = records.filter("record_type = 'response'").select(
        F.col("record_id").alias("refers_to"), F.col("payload_digest"), F.col("payload_bytes").alias("_bytes")).distinct()
    found = records.join(first, ["refers_to", "payload_digest"], "left")

    def number(c: str):
        return F.expr(f"try_cast(substr({c}, {len('urn:page:') + 1}) AS {key_type})")

    return found.select(number("record_id").alias("page_id"), F.coalesce("payload_bytes", "_bytes").alias("payload_bytes"),
                        "payload_digest", "record_type", number("refers_to").alias("refers_to"))
