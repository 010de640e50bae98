"""Web archives: writing pages as WARC records and salvaging records from damaged files.

Writing stays in Spark's own text writer: a record is a string and the two
line ends after it are the line separator, so any storage Spark can write to
holds the archives.  Reading checks every record.  Where a check fails, the
reader looks for the next gzip member or version line that holds a valid record
again, goes on from there, and reports the bytes it had to leave.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.llm.tables import read_table, stored
from velocast.session import job_dir

FILE_BYTES = 16 << 20
_RESTART = re.compile(rb"WARC/\d\.\d\r\n|\x1f\x8b\x08")
_END = b"\r\n\r\n"
_SAME = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in upper-case base32: every 40 bits are eight digits."""
    digits = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
    parts = [F.lpad(F.upper(F.conv(F.substring(F.sha1(payload), i, 10), 16, 32)), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), digits, "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, smallest: int = 0) -> None:
    """Write one record per page, as gzip files of bounded size under ``path``.

    ``pages`` has unique ``page_id``, ``url`` and ``html`` (null: empty).  Of equal
    payloads of at least ``smallest`` bytes, the page with the smallest id is a
    response and the others are revisits that refer to it and carry no payload.
    A page without ``page_id`` is a response without a record id.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("long"), "url", "html", base32_sha1(payload).alias("digest"), F.octet_length(payload).alias("size"))
    light = stored(pages.select("page_id", "digest", "size"), "payload-digests")
    groups = light.filter(F.col("size") >= smallest).groupBy("digest").agg(F.min("page_id").alias("first_id"), F.max("page_id").alias("last_id"))
    repeated = stored(groups.filter("first_id < last_id").select("digest", "first_id"), "repeated-payloads")
    revisits = light.join(repeated, "digest").filter("page_id > first_id").select("page_id", "first_id").distinct()

    def header(name: str, value: Column | str) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value, F.lit("\r\n")), F.lit(""))

    def urn(page: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.col(page).cast("string"), F.lit(">"))

    again = F.col("first_id").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size").cast("string"), F.lit(_END.decode()))
    block = F.concat(http, F.when(again, "").otherwise(F.coalesce("html", F.lit(""))))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        header("WARC-Type", F.when(again, "revisit").otherwise("response")),
        header("WARC-Record-ID", urn("page_id")),
        header("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        header("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20]", "%20")),
        header("WARC-Refers-To", urn("first_id")),
        header("WARC-Profile", F.when(again, _SAME)),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        header("Content-Type", "application/http; msgtype=response"),
        header("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
        block,
    )
    mean = light.agg(F.avg("size")).first()[0] or 0
    writer = pages.join(revisits, "page_id", "left").select(record).write.option("lineSep", _END.decode())
    writer.option("maxRecordsPerFile", max(1, int(FILE_BYTES / (mean + 500)))).option("compression", "gzip").text(path)


@dataclass
class Found:
    """A record, or a stretch of bytes that holds none (then ``reason`` says why)."""

    offset: int
    length: int
    headers: dict[str, str]
    payload: bytes = b""
    payload_bytes: int = 0
    reason: str | None = None


def _record(data: bytes, at: int) -> tuple[Found | None, str]:
    """The valid record at a version line, or why there is none."""
    top = data.find(_END, at)
    if top < 0:
        return None, "header not ended"
    lines = data[at:top].decode("utf-8", "replace").split("\r\n")[1:]
    headers = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
    if not headers.get("content-length", "").isdigit() or "warc-type" not in headers:
        return None, "header incomplete"
    start = top + 4
    stop = start + int(headers["content-length"])
    if data[stop : stop + 4] != _END and not data[stop:].strip(b"\r\n") == b"" or stop > len(data):
        return None, "length does not lead to the record's end"
    block = data[start:stop]
    found = Found(at, stop + 4 - at, headers, block, len(block))
    if headers.get("content-type", "").startswith("application/http"):
        head, _, found.payload = block.partition(_END)
        full = re.search(rb"(?im)^content-length: *(\d+)", head)
        found.payload_bytes = int(full[1]) if full and headers["warc-type"] == "revisit" else len(found.payload)
    digest = headers.get("warc-payload-digest", "")
    if headers["warc-type"] != "revisit" and digest.startswith("sha1:") and base64.b32encode(hashlib.sha1(found.payload).digest()).decode() != digest[5:]:
        return None, "payload digest differs"
    return found, ""


def _member(data: bytes, at: int) -> tuple[bytes, int, str]:
    """What a gzip member holds, where it ends, and what is wrong with it."""
    unzip, parts, position = zlib.decompressobj(31), [], at
    try:
        while position < len(data) and not unzip.eof:
            parts.append(unzip.decompress(data[position : position + 65536]))
            position += 65536
    except zlib.error as error:
        return b"".join(parts), at, f"gzip: {error}"
    if not unzip.eof:
        return b"".join(parts), at, "gzip: member not ended"
    return b"".join(parts), min(position, len(data)) - len(unzip.unused_data), ""


def salvage(data: bytes) -> Iterator[Found]:
    """All valid records of an archive, and the gaps between them.

    Offsets of records inside a gzip member count from the start of what the
    member holds; gaps outside members count from the start of the file.
    """
    at, gap, why = 0, None, ""
    while at < len(data):
        start = data[at : at + 3]
        after, found, said = at, [], "no record starts here"
        if start == b"\x1f\x8b\x08":
            inner, after, said = _member(data, at)
            found = list(salvage(inner)) if inner else []
            if said and not any(f.reason is None for f in found):
                found = []
        elif start == b"WAR":
            record, said = _record(data, at)
            if record:
                after, found = at + record.length, [record]
        elif data[at : at + 2] == b"\r\n":
            at += 2
            continue
        if after > at or found:
            if gap is not None:
                yield Found(gap, at - gap, {}, reason=why)
                gap = None
            yield from found
        if after > at:
            at = after
            continue
        if gap is None:
            gap, why = at, said
        again = _RESTART.search(data, at + 1)
        at = again.start() if again else len(data)
    if gap is not None:
        yield Found(gap, len(data) - gap, {}, reason=why)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Records and gaps of all archive files under ``path``.

    Gaps have the record type ``quarantined`` and a ``reason``; nothing in a
    damaged file stops the job.  ``payload_bytes`` and ``payload_digest`` speak of
    the full payload, also for revisits, which do not carry it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch["path"], batch["content"]):
                rows = []
                for f in salvage(content.as_py()):
                    h = f.headers
                    digest = h.get("warc-payload-digest", "").removeprefix("sha1:") or None
                    kind = "quarantined" if f.reason else h["warc-type"]
                    row = (file.as_py(), f.offset, f.length, f.reason, kind, h.get("warc-record-id"), h.get("warc-target-uri"), h.get("warc-refers-to"), digest, f.payload_bytes)
                    rows.append((*row, f.payload if payloads else None))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    text, long = pa.string(), pa.int64()
    types = [text, long, long, text, text, text, text, text, text, long, pa.binary()]
    names = ["file", "offset", "length", "reason", "record_type", "record_id", "url", "refers_to", "payload_digest", "payload_bytes", "payload"]
    schema = ", ".join(f"{n} {'long' if t == long else 'binary' if n == 'payload' else 'string'}" for n, t in zip(names, types))
    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(run, schema)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and list what each page's record says."""
    path = f"{job_dir(spark, 'corpus')}/archives"
    write_archives(read_table(spark, data_dir, "pages"), path)
    records = read_archives(spark, path, payloads=False).filter("record_type <> 'quarantined'")

    def page(urn: str) -> Column:
        return F.regexp_extract(urn, r"(-?\d+)>$", 1).cast("long")

    return records.select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.when(F.col("refers_to").isNotNull(), page("refers_to")).alias("refers_to")
    )
