"""Write pages as WARC archives and read archives back, damaged ones included.

Archives hold one gzip member per record.  They are written by Spark's own text
writer, so any file system Spark can reach will do: a member of a record under
16 MiB ends in a zero byte, which the writer adds as its line separator; a larger
one is followed by an empty member, which ends in zero as well.

The reader checks every member, length and digest.  Where a check fails it searches
for the next member or version line that holds a record, goes on from there, and
reports the bytes in between as quarantined.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.llm.storage import shared_path, written

MEMBER, VERSION = b"\x1f\x8b\x08", b"WARC/1."
EMPTY_MEMBER = zlib.compress(b"", wbits=31)
HEADER = re.compile(rb"WARC/1\.\d\r\n(?:[^\r\n]+\r\n)*\r\n")
STEP = 1 << 16
ENTRY = ("archive string, offset bigint, length bigint, problem string, record_type string, record_id string, "
         "refers_to string, payload_bytes bigint, payload_digest string")


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A gzip member without its last, zero, byte; a revisit keeps the HTTP head only."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    kind = ["WARC-Type: response"] if refers_to is None else [
        "WARC-Type: revisit", f"WARC-Refers-To: <urn:page:{refers_to}>",
        "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    block = head + payload if refers_to is None else head
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "") or f"urn:page:{page_id}"
    lines = ["WARC/1.1", *kind, f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Target-URI: {target}", f"WARC-Date: {date}",
             f"WARC-Payload-Digest: sha1:{digest(payload)}", "Content-Type: application/http; msgtype=response",
             f"Content-Length: {len(block)}"]
    member = zlib.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", level=1, wbits=31)
    return (member if member[-1] == 0 else member + EMPTY_MEMBER)[:-1]


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0, records_per_file: int = 5000) -> None:
    """One record per row of (``page_id``, ``url``, ``html``) under ``path``.

    Of pages with equal payloads of at least ``least_bytes``, that with the largest id is stored whole and the
    others refer to it; rows that repeat this id are stored whole as well.  A null page is empty; a page without an
    id is always stored whole.
    """
    date = pages.sparkSession.sql("select date_format(current_timestamp(), \"yyyy-MM-dd'T'HH:mm:ss'Z'\")").first()[0]
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    key = F.sha1("payload")
    shared = (rows.where(F.octet_length("payload") >= least_bytes).groupBy(key.alias("same"))
              .agg(F.max("page_id").alias("stored"), F.count("*").alias("n")).where("n > 1").drop("n"))
    refers_to = F.when(F.col("page_id") < F.col("stored"), F.col("stored")).cast("string")

    @F.pandas_udf("binary")
    def packed(ids: pd.Series, urls: pd.Series, payloads: pd.Series, targets: pd.Series) -> pd.Series:
        return pd.Series([record(*row, date) for row in zip(ids, urls, payloads, targets)], dtype=object)

    (rows.join(written(shared, "shared-payloads"), key == F.col("same"), "left")
     .select(packed(F.col("page_id").cast("string"), "url", "payload", refers_to).cast("string").alias("value"))
     .write.option("lineSep", "\0").option("maxRecordsPerFile", records_per_file).text(path))


def _inflate(data: memoryview, at: int) -> tuple[bytes, int] | None:
    """Content and end of the gzip member at a position, or None if it is damaged."""
    inflater, parts, end = zlib.decompressobj(wbits=31), [], at
    try:
        while not inflater.eof and end < len(data):
            parts.append(inflater.decompress(data[end:end + STEP]))
            end = min(end + STEP, len(data))
    except zlib.error:
        return None
    return (b"".join(parts), end - len(inflater.unused_data)) if inflater.eof else None


def _parse(data: bytes, at: int) -> tuple[dict, int] | str:
    """Fields and end of the record at a position, or what is wrong with it."""
    head = HEADER.match(data, at)
    if not head:
        return "no record header"
    lines = dict(line.split(b":", 1) for line in head[0].split(b"\r\n")[1:] if b":" in line)
    field = {k.strip().lower().decode("latin-1"): v.strip().decode("utf-8", "replace") for k, v in lines.items()}
    size = field.get("content-length", "")
    end = head.end() + int(size) if size.isdecimal() else len(data)
    if data[end:end + 4] != b"\r\n\r\n":
        return "wrong length"
    http, _, payload = data[head.end():end].partition(b"\r\n\r\n")
    stated = field.get("warc-payload-digest", "").removeprefix("sha1:")
    whole = field.get("warc-type") != "revisit"
    if whole and stated and digest(payload) != stated:
        return "wrong digest"
    length = re.search(rb"(?i)content-length:\s*(\d+)", http)
    return {"record_type": field.get("warc-type"), "record_id": field.get("warc-record-id"),
            "refers_to": field.get("warc-refers-to"), "payload_digest": stated or digest(payload),
            "payload_bytes": len(payload) if whole or not length else int(length[1])}, end + 4


def _next_start(data: bytes, at: int) -> int:
    """Where the next member that holds a record, or the next version line, begins; else the end."""
    line = re.compile(rb"(?<=\n)WARC/1\.\d\r\n").search(data, at)
    stop = line.start() if line else len(data)
    while (at := data.find(MEMBER, at, stop)) >= 0:
        try:
            if zlib.decompressobj(wbits=31).decompress(data[at:at + STEP], 16).startswith(VERSION):
                return at
        except zlib.error:
            pass
        at += 1
    return stop


def salvage(data: bytes) -> Iterator[dict]:
    """Every readable record of an archive, and each gap between them, in order and with byte ranges."""
    at, gap, why = 0, None, ""
    view = memoryview(data)
    while at < len(data):
        if data[at] in b"\0\r\n" and gap is None:  # padding between records
            at += 1
            continue
        entries, end = [], at
        if data.startswith(MEMBER, at):
            inflated = _inflate(view, at)
            problem = "damaged member" if inflated is None else ""
            if inflated:
                content, end = inflated
                inner = 0
                while inner < len(content) and not problem:
                    parsed = _parse(content, inner)
                    if isinstance(parsed, str):
                        problem = parsed
                    else:
                        entries.append(parsed[0])
                        inner = parsed[1]
        else:
            parsed = _parse(data, at)
            problem = parsed if isinstance(parsed, str) else ""
            if not problem:
                entries, end = [parsed[0]], parsed[1]
        if (entries or problem) and gap is not None and not problem:
            yield {"offset": gap, "length": at - gap, "problem": why}
            gap = None
        for entry in entries:
            yield {"offset": at, "length": end - at, **entry}
        if problem:
            if gap is None:
                gap, why = (end if entries else at), problem
            at = _next_start(data, max(at + 1, end if entries else at + 1))
        else:
            at = end
    if gap is not None:
        yield {"offset": gap, "length": len(data) - gap, "problem": why}


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives under ``path``, and one with a ``problem`` per quarantined stretch of bytes.

    An archive is read whole by one task, so files should stay well below an executor's memory.
    """
    names = [field.split()[0] for field in ENTRY.split(", ")]

    def read(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for files in parts:
            for archive, content in zip(files["path"], files["content"]):
                yield pd.DataFrame([{"archive": archive, **entry} for entry in salvage(bytes(content))],
                                   columns=names, dtype=object)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInPandas(read, ENTRY)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page as its record in freshly written archives tells it."""
    path = shared_path(spark, "archives")
    write_archives(spark.read.parquet(f"{root}/pages.parquet"), path)
    number = r"<urn:page:(-?\d+)>"
    return read_archives(spark, path).where("problem is null").select(
        F.regexp_extract("record_id", number, 1).try_cast("bigint").alias("page_id"), "payload_bytes", "payload_digest",
        "record_type", F.regexp_extract("refers_to", number, 1).try_cast("bigint").alias("refers_to"))
