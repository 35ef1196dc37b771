"""Web archives: writing pages as WARC records and reading archives back, damaged ones too.

An archive is written as a series of gzip members, one per record; the reader
takes members of any number of records, and plain records too. Pages with equal
payloads are stored once; later ones become revisit records that name the first.
The reader checks every record. After a failed check it looks for the next
member or version line that does hold a record, goes on from there, and reports
the bytes in between as a gap.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windload.llm.storage import broadcast_if_small, stored

RECORD_SCHEMA = (
    "archive string, offset long, length long, record_type string, record_id string, target_uri string, "
    "refers_to string, payload_digest string, payload_bytes long, payload binary, gap string"
)

_RECORD_COLUMNS = pa.schema([
    ("archive", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("record_type", pa.string()),
    ("record_id", pa.string()), ("target_uri", pa.string()), ("refers_to", pa.string()),
    ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary()), ("gap", pa.string()),
])
_ARCHIVE_COLUMNS = pa.schema([("content", pa.binary())])

_VERSION = b"WARC/1.1\r\n"
_MEMBER = b"\x1f\x8b\x08"
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
_STEP = 1 << 16
_END_MARK = gzip.compress(b"", mtime=0)
_EMPTY_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def _one_line(text: str) -> bytes:
    return " ".join(text.split()).encode("utf-8", "replace")


def record_bytes(record_id: str, uri: str | None, payload: bytes, digest: str, first_id: str | None = None) -> bytes:
    """One uncompressed record: a response, or a revisit of `first_id` if that is given."""
    http = _EMPTY_HTTP % len(payload)
    block = http if first_id is not None else http + payload
    head = [
        b"WARC-Type: " + (b"response" if first_id is None else b"revisit"),
        b"WARC-Record-ID: <urn:page:%s>" % record_id.encode(),
        b"WARC-Date: 1970-01-01T00:00:00Z",
        b"WARC-Payload-Digest: sha256:" + digest.encode(),
        b"WARC-Block-Digest: sha256:" + hashlib.sha256(block).hexdigest().encode(),
        b"Content-Type: application/http; msgtype=response",
        b"Content-Length: %d" % len(block),
    ]
    if uri is not None:
        head.insert(1, b"WARC-Target-URI: " + _one_line(uri))
    if first_id is not None:
        head.insert(1, b"WARC-Refers-To: <urn:page:%s>" % first_id.encode())
        head.insert(1, b"WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    return _VERSION + b"\r\n".join(head) + b"\r\n\r\n" + block + b"\r\n\r\n"


def _parse(data: bytes, at: int = 0) -> tuple[dict, int]:
    """The record at `at` and where it ends; ValueError if a check fails."""
    if not _VERSION_LINE.match(data, at):
        raise ValueError("no version line")
    head_end = data.find(b"\r\n\r\n", at)
    if head_end < 0:
        raise ValueError("unfinished header")
    pairs = (line.partition(b":") for line in data[at:head_end].split(b"\r\n")[1:])
    head = {k.strip().lower().decode("latin-1"): v.strip().decode("utf-8", "replace") for k, _, v in pairs}
    if not head.get("content-length", "").isdigit():
        raise ValueError("no content length")
    start = head_end + 4
    end = start + int(head["content-length"])
    if data[end : end + 4] != b"\r\n\r\n":
        raise ValueError("wrong content length")
    block = data[start:end]
    if head.get("warc-block-digest", "").startswith("sha256:"):
        if hashlib.sha256(block).hexdigest() != head["warc-block-digest"][7:]:
            raise ValueError("wrong block digest")
    http, _, payload = block.partition(b"\r\n\r\n") if head.get("content-type", "").startswith("application/http") else (b"", b"", block)
    kind = head.get("warc-type", "")
    size, digest = len(payload), hashlib.sha256(payload).hexdigest()
    if kind == "revisit":
        stated = re.search(rb"(?i)\r\ncontent-length:\s*(\d+)", http)
        size, digest, payload = int(stated[1]) if stated else None, head.get("warc-payload-digest", "").removeprefix("sha256:"), None
    elif head.get("warc-payload-digest", f"sha256:{digest}") not in (f"sha256:{digest}", ""):
        if head["warc-payload-digest"].startswith("sha256:"):
            raise ValueError("wrong payload digest")
    strip = lambda name: re.sub(r"^<urn:page:(.*)>$", r"\1", head[name]) if name in head else None
    return {
        "record_type": kind, "record_id": strip("warc-record-id"), "target_uri": head.get("warc-target-uri"),
        "refers_to": strip("warc-refers-to"), "payload_digest": digest, "payload_bytes": size, "payload": payload,
    }, end + 4


def _inflate(data: memoryview, start: int) -> tuple[bytes, int, str]:
    """The content of the gzip member at `start`, where it ends, and what damage ended it early, if any."""
    stream, pieces, at = zlib.decompressobj(31), [], start
    while not stream.eof:
        if at >= len(data):
            return b"".join(pieces), at, "unfinished member"
        try:
            pieces.append(stream.decompress(data[at : at + _STEP]))
        except zlib.error:
            # What the last step held before the damage comes out byte by byte.
            pieces.append(_before_damage(data, start, at, sum(map(len, pieces))))
            return b"".join(pieces), at, "damaged member"
        at += min(_STEP, len(data) - at)
    return b"".join(pieces), at - len(stream.unused_data), ""


def _before_damage(data: memoryview, start: int, at: int, size: int) -> bytes:
    """What a damaged member holds beyond its first `size` bytes, which end before `at`."""
    stream, pieces = zlib.decompressobj(31), []
    for step in range(start, at, _STEP):
        stream.decompress(data[step : min(step + _STEP, at)])
    try:
        for i in range(at, min(at + _STEP, len(data))):
            pieces.append(stream.decompress(data[i : i + 1]))
    except zlib.error:
        pass
    return b"".join(pieces)


def _reach(data: memoryview, start: int, size: int) -> int:
    """Where in the archive the first `size` bytes of the member at `start` are complete."""
    stream, at = zlib.decompressobj(31), start
    while size > 0:
        piece = data[at : at + _STEP]
        size -= len(stream.decompress(piece, size))
        at += len(piece) - len(stream.unconsumed_tail)
    return at


def _inner_items(data: bytes) -> Iterator[tuple[dict | str, int, int]]:
    """Every intact record of a member's content, and the failed check of every gap, each with start and end."""
    at, gap_from, reason = 0, None, ""
    while at < len(data):
        try:
            record, end = _parse(data, at)
        except ValueError as error:
            if gap_from is None:
                gap_from, reason = at, str(error)
            found = _VERSION_LINE.search(data, at + 1)
            at = found.start() if found else len(data)
            continue
        if gap_from is not None:
            yield reason, gap_from, at
            gap_from = None
        yield record, at, end
        at = end
    if gap_from is not None:
        yield reason, gap_from, len(data)


def salvage(content: bytes) -> Iterator[dict]:
    """Every intact record of an archive, in order, and every gap between them.

    Records may be gzip members, share one, or be plain. Each item has offset and
    length; a gap has the first failed check as its `gap`. Records and gaps that
    share a member have the member's offset and length, and such a gap also
    names its bytes in the inflated content. Of a damaged member, records
    that others follow before the damage are kept and the rest is a gap.
    """
    view, at, gap_from, reason = memoryview(content), 0, None, ""
    while at < len(content):
        try:
            if content.startswith(_MEMBER, at):
                data, end, damage = _inflate(view, at)
                items, lead = _inner_items(data), []
                if damage:
                    kept = [item for item in items if item[2] < len(data)]
                    end = _reach(view, at, kept[-1][2]) if kept else end
                    items = iter(kept)
                while (data or damage) and not (lead and isinstance(lead[-1][0], dict)):
                    item = next(items, None)
                    if item is None:
                        raise ValueError(damage or lead[0][0])
                    lead.append(item)
                items = chain(lead, items)
            else:
                record, end = _parse(content, at)
                items, damage = [(record, at, end)], ""
        except ValueError as error:
            if gap_from is None:
                gap_from, reason = at, str(error)
            found = _START.search(content, at + 1)
            at = found.start() if found else len(content)
            continue
        if gap_from is not None:
            yield {"offset": gap_from, "length": at - gap_from, "gap": reason}
            gap_from = None
        for item, start, stop in items:
            found = item if isinstance(item, dict) else {"gap": f"{item} (inflated bytes {start} to {stop})"}
            yield found | {"offset": at, "length": end - at}
        at = end
        if damage and at < len(content):
            gap_from, reason = at, damage
            found = _START.search(content, at)
            at = found.start() if found else len(content)
    if gap_from is not None:
        yield {"offset": gap_from, "length": len(content) - gap_from, "gap": reason}


def _archives(archive_bytes: int):
    def archive(members: list[bytes]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"content": [b"".join([*members, _END_MARK])]}, _ARCHIVE_COLUMNS)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members, size = [], 0
        for batch in batches:
            for page in zip(*(batch.column(name) for name in ("record_id", "url", "payload", "digest", "refers_to"))):
                record = record_bytes(*(value.as_py() for value in page))
                members.append(gzip.compress(record, compresslevel=6, mtime=0))
                size += len(members[-1])
                if size >= archive_bytes:
                    yield archive(members)
                    members, size = [], 0
        if members:
            yield archive(members)

    return build


def write_archives(pages: DataFrame, path: str, least_bytes: int = 100, archive_bytes: int = 16 << 20) -> None:
    """Write one record per page below `path`, in archives of about `archive_bytes`.

    Takes page_id, url and html; the payload is the html in UTF-8 (null: empty).
    Of pages with equal payloads of at least `least_bytes`, that with the
    smallest page_id is a response and the others revisit it; a row that repeats
    this page_id is a response too. Other columns are ignored.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    records = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    first = stored(
        records.filter(F.octet_length("payload") >= least_bytes)
        .groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
        .filter("n > 1").select("digest", "first_id"),
        "warc-first",
    )
    later = F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id"))
    members = records.join(broadcast_if_small(first), "digest", "left").select(
        F.coalesce(F.col("page_id").cast("string"), F.lit("")).alias("record_id"), "url", "payload", "digest",
        later.cast("string").alias("refers_to"),
    )
    # Each row is a whole archive and fills a file. The text writer adds a
    # separator after a row: the zero byte that ends every archive's end mark.
    (
        members.mapInArrow(_archives(archive_bytes), "content binary")
        .select(F.expr("substring(content, 1, octet_length(content) - 1)").cast("string").alias("value"))
        .write.option("lineSep", "\0").option("maxRecordsPerFile", 1).option("compression", "none").text(path)
    )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records and gaps of the archives below `path`; see RECORD_SCHEMA.

    A revisit has the size and digest of the payload it refers to, and no payload
    of its own. A gap has its offset, length and the failed check; the rest is null.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, content in zip(batch.column("path"), batch.column("content")):
                rows, size = [], 0
                for item in salvage(content.as_py()):
                    rows.append({"archive": archive.as_py()} | item)
                    size += len(item.get("payload") or b"")
                    if size > 4 << 20 or len(rows) >= 5000:
                        yield pa.RecordBatch.from_pylist(rows, _RECORD_COLUMNS)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_COLUMNS)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(read, RECORD_SCHEMA)
