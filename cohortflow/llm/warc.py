"""Write web pages to WARC archives and read archives back in parallel.

An archive is a chain of gzip members, one record in each, without an index. A reading task gets a range of bytes
and searches it for the bytes that begin a gzip member. Such bytes also turn up inside compressed data, so a
candidate counts only if it decodes to the first line of a WARC record. A task owns the records that begin in its
range and reads the last one to its end, wherever that is.

A page may itself be an archive and hold whole members. Each range therefore first reports how far its records
reach; another pass begins every range behind the records of earlier ones.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortflow.llm.files import opened, qualified
from cohortflow.llm.storage import saved

#: Equal payloads of at least so many bytes are stored once.
REVISIT_BYTES = 1000
#: A task starts another archive beyond this size.
ARCHIVE_BYTES = 1_000_000_000
#: Bytes of an archive that one task reads, and bytes read at once.
RANGE_BYTES, BLOCK_BYTES = 32_000_000, 1_000_000

#: First bytes of a gzip member that is compressed by deflate.
MAGIC = b"\x1f\x8b\x08"
_RECORD_START = b"WARC/"
_ID = "urn:x-record:"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _header(fields: dict[str, str | None], first: str) -> bytes:
    lines = [first, *(f"{name}: {value}" for name, value in fields.items() if value is not None)]
    return ("\r\n".join(lines) + "\r\n\r\n").encode()


def _record(page: dict, date: str) -> bytes:
    """One gzip member. A revisit keeps the HTTP headers of its page and leaves out the payload."""
    payload = page["payload"] or b""
    http = _header({"Content-Type": "text/html; charset=utf-8", "Content-Length": str(page["payload_bytes"])}, "HTTP/1.1 200 OK")
    revisit = page["refers_to"] is not None
    body = http if revisit else http + payload
    name = lambda i: f"<{_ID}{quote(i, safe='')}>"
    head = _header({
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": name(page["id"] or ""),
        "WARC-Date": date,
        "WARC-Target-URI": page["url"],
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(page["digest"])).decode(),
        "WARC-Refers-To": name(page["refers_to"]) if revisit else None,
        "WARC-Profile": _PROFILE if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(body)),
    }, "WARC/1.1")
    packer = zlib.compressobj(6, wbits=31)
    return packer.compress(head + body + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", text_col: str = "html",
                   date: str | None = None) -> DataFrame:
    """Write a record for every row of ``pages`` to archives in ``folder``; returns their ``file`` and ``size``.

    The payload is the text in UTF-8; a null text is empty. Of rows with equal payloads of 1000 bytes or more, the
    one with the largest id is a response and the others are revisits that refer to it. Rows that repeat that id
    are responses too, as are all rows of a payload that has only null ids. White space, control characters and
    non-ASCII characters of a URL are percent-encoded, and a null URL is left out. ``date`` is the time of capture,
    by default now. An empty table gives no archives.

    Only the archives in the returned table count. A task that was lost and run again may leave others behind.
    """
    spark = pages.sparkSession
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    target = qualified(spark, folder)
    payload = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).alias("page"), F.col(url_col).alias("url"), payload.alias("payload"))
    rows = rows.withColumn("payload_bytes", F.octet_length("payload").cast("long")).withColumn("digest", F.sha1("payload"))

    repeated = saved(rows.where(F.col("payload_bytes") >= REVISIT_BYTES).groupBy("digest")
                     .agg(F.max("page").alias("last"), F.count("*").alias("n")).where("n > 1 and last is not null")
                     .select(F.col("digest").alias("repeated"), "last"), "repeated-payloads")
    same = (F.col("digest") == F.col("repeated")) & (F.col("payload_bytes") >= REVISIT_BYTES)
    refers_to = F.when(~F.col("page").eqNullSafe(F.col("last")), F.col("last")).cast("string")
    records = rows.join(repeated, same, "left").select(
        F.col("page").cast("string").alias("id"), "url", "payload_bytes", "digest", refers_to.alias("refers_to"),
        F.when(refers_to.isNull(), F.col("payload")).alias("payload"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive, size = None, 0
        store, path = opened(target)
        store.create_dir(path)
        for batch in batches:
            for page in batch.to_pylist():
                if archive is None:
                    name = f"pages-{uuid.uuid4().hex}.warc.gz"
                    archive, size = store.open_output_stream(f"{path}/{name}", compression=None), 0
                page["url"] = page["url"] and quote(page["url"], safe="!#$%&'()*+,/:;=?@[]~\"<>\\^`{|}")
                size += archive.write(_record(page, date))
                if size >= ARCHIVE_BYTES:
                    archive.close()
                    archive = None
                    yield pa.RecordBatch.from_pydict({"file": [f"{target}/{name}"], "size": [size]})
        if archive is not None:
            archive.close()
            yield pa.RecordBatch.from_pydict({"file": [f"{target}/{name}"], "size": [size]})

    return saved(records.mapInArrow(write, "file string, size long"), "archives")


def list_archives(spark: SparkSession, path: str) -> DataFrame:
    """``file`` and ``size`` of the files at ``path``, which may hold wildcards. Their content is not read."""
    return spark.read.format("binaryFile").load(path).select(F.col("path").alias("file"), F.col("length").alias("size"))


class _Bytes:
    """A file read forward in blocks."""

    def __init__(self, uri: str, size: int):
        store, path = opened(uri)
        self._file, self.size = store.open_input_file(path), size
        self._start, self._block = 0, b""

    def from_(self, at: int, least: int = 1) -> memoryview:
        """Some bytes from ``at`` on, at least ``least`` unless the file ends."""
        held = self._start + len(self._block) - at
        if at < self._start or held < min(least, self.size - at):
            self._start, self._block = at, self._file.read_at(max(BLOCK_BYTES, least), at)
        return memoryview(self._block)[at - self._start:]

    def close(self) -> None:
        self._file.close()


def _member(data: _Bytes, at: int) -> tuple[int, bytes] | None:
    """The end and the content of the record that begins at ``at``, or None if none does."""
    packed, parts = zlib.decompressobj(wbits=31), []
    try:
        start = packed.decompress(data.from_(at, 1024), 256)
        if not start.startswith(_RECORD_START):
            return None
        packed, position = zlib.decompressobj(wbits=31), at
        while not packed.eof and position < data.size:
            block = data.from_(position)
            parts.append(packed.decompress(block))
            position += len(block) - len(packed.unused_data)
    except zlib.error:
        return None
    return (position, b"".join(parts)) if packed.eof else None


def _members(file: str, size: int, begin: int, stop: int) -> Iterator[tuple[int, int, bytes]]:
    """The start, end and content of every record that begins from ``begin`` to before ``stop``."""
    data, at = _Bytes(file, size), begin
    try:
        while at < stop:
            block = bytes(data.from_(at, len(MAGIC))[:stop - at + len(MAGIC) - 1])
            found = block.find(MAGIC)
            if found < 0:
                # The first bytes of a member may be the last ones of this block.
                at += max(1, len(block) - len(MAGIC) + 1)
                continue
            at += found
            if member := _member(data, at):
                yield at, *member
                at = member[0]
            else:
                at += 1
    finally:
        data.close()


_FIELD = re.compile(rb"^([^:\r\n]+):[ \t]*(.*?)[ \t]*\r?$", re.M)


def _parsed(content: bytes) -> dict:
    head, _, body = content.partition(b"\r\n\r\n")
    fields = {name.decode("latin-1").lower(): value.decode("utf-8", "replace") for name, value in _FIELD.findall(head)}
    length = fields.get("content-length", "")
    body = body[:int(length)] if length.isdecimal() else body.removesuffix(b"\r\n\r\n")
    kind, payload, payload_bytes = fields.get("warc-type"), body, None
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = body.partition(b"\r\n\r\n")
        given = {name.lower(): value for name, value in _FIELD.findall(http)}.get(b"content-length", b"")
        payload_bytes = int(given) if given.isdigit() else None
    if kind == "revisit":
        payload = None
    else:
        payload_bytes = len(payload)
    name = lambda value: value and unquote(value.strip("<>").removeprefix(_ID))
    return {
        "record_type": kind, "record_id": name(fields.get("warc-record-id")), "refers_to": name(fields.get("warc-refers-to")),
        "target_uri": fields.get("warc-target-uri"), "date": fields.get("warc-date"), "payload_bytes": payload_bytes,
        "payload_digest": _hex_digest(fields.get("warc-payload-digest"), payload), "payload": payload}


def _hex_digest(given: str | None, payload: bytes | None) -> str | None:
    """SHA-1 of the payload, or the one that the record states if it has no payload."""
    if payload is not None:
        return hashlib.sha1(payload).hexdigest()
    algorithm, _, value = (given or "").partition(":")
    if algorithm.lower() != "sha1":
        return None
    return base64.b32decode(value).hex() if len(value) == 32 else value.lower()


_RECORD = pa.schema([
    ("file", pa.string()), ("offset", pa.int64()), ("record_type", pa.string()), ("record_id", pa.string()), ("refers_to", pa.string()),
    ("target_uri", pa.string()), ("date", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
_RECORD_DDL = ("file string, offset long, record_type string, record_id string, refers_to string, target_uri string, date string, "
               "payload_bytes long, payload_digest string, payload binary")


def read_records(archives: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """One row per record of ``archives``, a table of ``file`` and ``size`` as ``list_archives`` returns it.

    ``offset`` is where the record's gzip member begins. ``payload`` is the content without HTTP headers; a revisit
    has none, and its ``payload_bytes`` and ``payload_digest`` (SHA-1 in hex) are those that it states. Fields that a
    record lacks are null. Damaged members, and anything else between records, are skipped. Empty files hold no
    records. A record is held in memory as a whole.
    """
    starts = F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(range_bytes).cast("long"))
    ranges = (archives.where("size > 0").select("file", "size", F.explode(starts).alias("start"))
              .select("*", F.least(F.col("start") + range_bytes, F.col("size")).alias("stop")))
    n = max(1, ranges.count())

    def reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                r["reach"] = max((end for _, end, _ in _members(r["file"], r["size"], r["start"], r["stop"])), default=0)
                yield pa.RecordBatch.from_pylist([r])

    reached = saved(ranges.repartitionByRange(n, "file", "start").mapInArrow(
        reach, "file string, size long, start long, stop long, reach long"), "ranges")
    earlier = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    begin = F.greatest("start", F.coalesce(F.max("reach").over(earlier), F.lit(0)))
    behind = reached.select("file", "size", begin.alias("begin"), "stop").where("begin < stop")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                found, held = [], 0
                for offset, _, content in _members(r["file"], r["size"], r["begin"], r["stop"]):
                    found.append({"file": r["file"], "offset": offset, **_parsed(content)})
                    held += len(content)
                    if held >= BLOCK_BYTES:
                        yield pa.RecordBatch.from_pylist(found, schema=_RECORD)
                        found, held = [], 0
                yield pa.RecordBatch.from_pylist(found, schema=_RECORD)

    return behind.repartitionByRange(n, "file", "begin").mapInArrow(read, _RECORD_DDL)
