"""Web pages written to WARC archives, and archives read back into whole payloads.

The writer stores each page as an HTTP response in chunked transfer framing. Long ones are cut
into segments: a first record and ``continuation`` records that name it as their origin. Of
pages with equal payloads one is a ``response``; the others are ``revisit`` records that refer to it.

The reader groups continuation records by their origin, wherever in the archives they
stand, orders them by segment number, checks that their lengths sum to the total that the last one
states, and removes the chunked framing. Records of one segment never enter that shuffle.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator
from datetime import UTC, datetime
from io import BytesIO
from urllib.parse import quote

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.common import stored
from tickloom.llm.exact_copies import copy_groups

_END = b"\r\n"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Bytes that a task gathers before it hands them on.
_BATCH = 1 << 25
_WHOLE = "record_id string, record_type string, refers_to string, url string, payload_digest string, payload_bytes long, payload binary, complete boolean"
_SEGMENT = "origin string, number long, total long, record_type string, url string, payload_digest string, block binary"


# --- writing ------------------------------------------------------------------------------


def _chunked(payload: bytes, size: int = 1 << 16) -> bytes:
    parts = [payload[at : at + size] for at in range(0, len(payload), size)]
    return b"".join(b"%x\r\n%s\r\n" % (len(p), p) for p in [*parts, b""])


def _record(fields: dict[str, object], block: bytes) -> bytes:
    """A record as a gzip member of its own, without its last byte, which is zero."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    head = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""])
    member = gzip.compress(head.encode() + block + 2 * _END, 3, mtime=0)
    if member[-1]:
        raise ValueError("a record must stay below 16 MiB")
    return member[:-1]


def _page_records(page_id, url, payload: bytes, keep_id, revisit: bool, date: str, segment_bytes: int) -> Iterator[bytes]:
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()

    def name(of) -> str:
        return f"urn:page:{'' if of is None else quote(str(of), safe='')}:{digest}"

    http = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{name(page_id)}>",
        "WARC-Date": date,
        "WARC-Target-URI": url and quote(url, safe="%!#$&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http;msgtype=response",
    }
    if revisit:
        fields |= {"WARC-Profile": _SAME_PAYLOAD, "WARC-Refers-To": f"<{name(keep_id)}>"}
        yield _record(fields, f"{http}Content-Length: {len(payload)}\r\n\r\n".encode())
        return
    block = f"{http}Transfer-Encoding: chunked\r\n\r\n".encode() + _chunked(payload)
    parts = [block[at : at + segment_bytes] for at in range(0, len(block), segment_bytes)]
    if len(parts) > 1:
        fields["WARC-Segment-Number"] = 1
    yield _record(fields, parts[0])
    for number, part in enumerate(parts[1:], 2):
        yield _record(
            {
                "WARC-Type": "continuation",
                "WARC-Record-ID": f"<{name(page_id)}:{number}>",
                "WARC-Date": date,
                "WARC-Segment-Origin-ID": f"<{name(page_id)}>",
                "WARC-Segment-Number": number,
                "WARC-Segment-Total-Length": len(block) if number == len(parts) else None,
            },
            part,
        )


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of about ``_BATCH`` bytes of binary data."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 100 + sum(len(v) for v in row if isinstance(v, bytes))
        if size > _BATCH:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held, strict=True), schema.types, strict=True)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held, strict=True), schema.types, strict=True)], schema=schema)


def write_archives(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    least_bytes: int = 0,
    segment_bytes: int = 1 << 20,
    date: str | None = None,
    records_per_file: int = 20_000,
) -> None:
    """Write every row of ``pages`` to gzipped WARC files in the new folder ``folder``, a gzip member per record.

    Payloads are texts, stored as UTF-8; null counts as empty. Of equal payloads of at least
    ``least_bytes`` bytes the row with the largest id is the response. Rows that repeat an id and
    a payload are each written, as the same kind of record. A null id is allowed, a null URL is left out,
    and characters that a URL may not hold are percent-encoded. An empty table gives empty archives.
    """
    if not 0 < segment_bytes <= 1 << 23:
        raise ValueError("segment_bytes must be between 1 and 8 MiB")
    date = date or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.coalesce(F.col(payload_col), F.lit("")).alias("payload")
    )
    groups = copy_groups(pages.where(F.octet_length("payload") >= least_bytes), "id", "payload")
    copies = stored(groups.where("not kept").select(F.col("doc_id").alias("_id"), F.col("digest").alias("_digest"), "keep_id").distinct())
    same = pages["id"].eqNullSafe(copies["_id"]) & (F.sha2("payload", 256) == copies["_digest"])
    rows = pages.join(copies, same, "left").select(
        "id", "url", F.encode("payload", "UTF-8").alias("payload"), "keep_id", F.col("_digest").isNotNull().alias("revisit")
    )

    def records(batches):
        cells = (zip(*(c for c in batch.columns), strict=True) for batch in batches)
        made = ((r,) for rows in cells for row in rows for r in _page_records(*(v.as_py() for v in row), date, segment_bytes))
        yield from _batches(made, pa.schema([("record", pa.binary())]))

    # The separator supplies the zero byte that ends every gzip member.
    (
        rows.mapInArrow(records, "record binary")
        .select(F.col("record").cast("string"))
        .write.option("lineSep", "\0")
        .option("maxRecordsPerFile", records_per_file)
        .text(folder)
    )


# --- reading ------------------------------------------------------------------------------


def _records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields, with names in lower case, and block of each record of a plain or gzipped archive."""
    stream = gzip.GzipFile(fileobj=BytesIO(data)) if data[:2] == b"\x1f\x8b" else BytesIO(data)
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        fields = {}
        while line := stream.readline().strip():
            name, _, value = line.decode(errors="replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        yield fields, stream.read(int(fields["content-length"]))


def http_payload(message: bytes) -> tuple[int | None, bytes | None]:
    """Stated length and payload of an HTTP message, free of chunked framing; no payload if the framing is broken."""
    head, _, body = message.partition(2 * _END)
    fields = dict(line.lower().split(b":", 1) for line in head.split(_END)[1:] if b":" in line)
    length = fields.get(b"content-length", b"").strip()
    if fields.get(b"transfer-encoding", b"").strip() != b"chunked":
        return int(length) if length.isdigit() else None, body
    parts, at = [], 0
    while True:
        end = body.find(_END, at)
        try:
            size = int(body[at : max(end, at)].split(b";")[0], 16)
        except ValueError:
            return None, None
        at = end + 2 + size
        if not size:
            return None, b"".join(parts)
        if body[at : at + 2] != _END:
            return None, None
        parts.append(body[end + 2 : at])
        at += 2


def _whole(record_id, kind, refers_to, url, digest, message: bytes | None) -> tuple:
    """An output row; ``message`` is null where segments are missing."""
    length, payload = http_payload(message) if message is not None else (None, None)
    if kind == "revisit":
        return record_id, kind, refers_to, url, digest, length, None, length is not None
    right = payload is not None and digest in (None, base64.b32encode(hashlib.sha1(payload).digest()).decode())
    return record_id, kind, refers_to, url, digest, None if payload is None else len(payload), payload, right


def _parsed(files: DataFrame, segmented: bool) -> DataFrame:
    """Records of one segment as output rows, or the segments of all others."""
    text, number = pa.string(), pa.int64()
    types = [text, number, number, text, text, text, pa.binary()] if segmented else [text] * 5 + [number, pa.binary(), pa.bool_()]
    ddl = _SEGMENT if segmented else _WHOLE
    schema = pa.schema(list(zip((c.split()[0] for c in ddl.split(", ")), types, strict=True)))

    def rows(batches):
        for data in (value.as_py() for batch in batches for value in batch.column(0)):
            for f, block in _records(data):
                kind, part = f.get("warc-type"), f.get("warc-segment-number")
                if kind not in ("response", "revisit", "continuation") or segmented != (part is not None):
                    continue
                own, digest = f["warc-record-id"].strip("<>"), f.get("warc-payload-digest", "").removeprefix("sha1:") or None
                if segmented:
                    origin, total = f.get("warc-segment-origin-id", own).strip("<>"), f.get("warc-segment-total-length")
                    yield origin, int(part), total and int(total), None if kind == "continuation" else kind, f.get("warc-target-uri"), digest, block
                else:
                    refers_to = f.get("warc-refers-to")
                    yield _whole(own, kind, refers_to and refers_to.strip("<>"), f.get("warc-target-uri"), digest, block)

    return files.mapInArrow(lambda batches: _batches(rows(batches), schema), ddl)


def reassembled(segments: DataFrame) -> DataFrame:
    """Whole records from segments ``origin, number, total, record_type, url, payload_digest, block``."""

    @F.pandas_udf("payload_bytes long, payload binary, complete boolean")
    def joined(parts, digests):
        out = [_whole(None, None, None, None, d, None if p is None else b"".join(p))[5:] for p, d in zip(parts, digests, strict=True)]
        return pd.DataFrame(out, columns=["payload_bytes", "payload", "complete"]).astype({"payload_bytes": "Int64"})

    grouped = segments.groupBy("origin").agg(
        F.sort_array(F.collect_set(F.struct("number", "block"))).alias("parts"),
        F.max("total").alias("total"),
        *[F.max(c).alias(c) for c in ("record_type", "url", "payload_digest")],
        F.greatest(F.count_if(F.col("number") == 1), F.lit(1)).alias("copies"),
    )
    in_order = F.transform("parts", lambda p: p["number"]) == F.sequence(F.lit(1).cast("long"), F.size("parts").cast("long"))
    length = F.aggregate("parts", F.lit(0).cast("long"), lambda n, p: n + F.octet_length(p["block"]))
    blocks = F.when(in_order & (length == F.col("total")), F.transform("parts", lambda p: p["block"]))
    return (
        grouped.select("*", joined(blocks, F.col("payload_digest")).alias("j"), F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
        .select(F.col("origin").alias("record_id"), F.coalesce("record_type", F.lit("response")).alias("record_type"),
                F.lit(None).cast("string").alias("refers_to"), "url", "payload_digest", "j.*")
    )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per response or revisit in the WARC files of ``folder``, plain or gzipped.

    Columns: ``record_id, record_type, refers_to, url, payload_digest`` (base32 SHA-1),
    ``payload_bytes``, ``payload`` (null for revisits) and ``complete``. Where segments are missing, lengths
    disagree or the chunked framing is broken, ``payload`` is null and ``complete`` false; where only the
    digest differs, the payload is returned and ``complete`` is false. Records that were stored twice come back twice.
    """
    files = spark.read.format("binaryFile").load(folder).select("content")
    return _parsed(files, False).unionByName(reassembled(_parsed(files, True)))


def page_of(record_id: Column) -> Column:
    """The page id, as text, in a record id that ``write_archives`` made; null for a page without id."""
    return F.nullif(F.url_decode(F.regexp_extract(record_id, "^urn:page:([^:]*):", 1)), F.lit(""))
