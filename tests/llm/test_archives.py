"""Pages through archives and back, and archives that others wrote or that lost records."""

import base64
import gzip
import hashlib

import pytest

from tickloom.llm import web_archives as W
from tickloom.session import run_folder

SCHEMA = "page_id long, url string, html string, record_type string, payload string"


def _digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


@pytest.mark.parametrize(("least", "segment"), [(0, 50), (5, 1 << 20)])
def test_pages_come_back_whole(spark, least, segment):
    pages = [
        (1, "http://a.example/?q=1", "<p>é 漢 WARC/1.1\r\n\r\n0\r\n\r\n</p>" * 9),
        (2, None, None), (3, "http://b.example/ü x\r\nWARC-Type: no", ""), (4, "u", "twice" * 40), (9, "v", "twice" * 40),
        (7, "w", "twice" * 40), (8, "x", "ab"), (10, "x", "ab"), (11, "long", "0123456789abcdef" * 20_000), (12, "y", "again"), (12, "y", "again"),
    ]
    folder = run_folder(spark, "archives")
    W.write_archives(spark.createDataFrame([(*p, "x", "y") for p in pages], SCHEMA), folder, least_bytes=least, segment_bytes=segment)
    rows = W.read_archives(spark, folder)
    got = sorted(
        (int(r.page), r.record_type, r.refers and int(r.refers), r.payload_bytes, r.payload_digest, r.payload and bytes(r.payload), r.complete)
        for r in rows.select("*", W.page_of(rows.record_id).alias("page"), W.page_of(rows.refers_to).alias("refers")).collect()
    )
    want = []
    for page_id, _, html in pages:
        data = (html or "").encode()
        keep = max(p[0] for p in pages if (p[2] or "") == (html or "")) if len(data) >= least else page_id
        kind = ("response", None) if keep == page_id else ("revisit", keep)
        want.append((page_id, *kind, len(data), _digest(data), data if keep == page_id else None, True))
    assert got == sorted(want)


def test_no_pages(spark):
    folder = run_folder(spark, "archives")
    W.write_archives(spark.createDataFrame([], SCHEMA), folder)
    assert W.read_archives(spark, folder).count() == 0


def _plain(kind, name, block, **fields):
    lines = [f"WARC-Type: {kind}", f"WARC-Record-ID: <{name}>", *(f"WARC-{k.replace('_', '-')}: {v}" for k, v in fields.items())]
    return "\r\n".join(["WARC/1.0", *lines, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def test_damaged_and_scattered_segments(spark, tmp_path):
    http = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n"
    body = b"5;note=x\r\nhello\r\n6\r\n world\r\n0\r\n\r\n"
    first = _plain("response", "a", http + body[:9], Segment_Number=1)
    rest = _plain("continuation", "a2", body[9:], Segment_Origin_ID="<a>", Segment_Number=2, Segment_Total_Length=len(http + body))
    short = _plain("continuation", "b2", body[9:], Segment_Origin_ID="<b>", Segment_Number=2, Segment_Total_Length=9999)
    gap = _plain("continuation", "c3", body, Segment_Origin_ID="<c>", Segment_Number=3, Segment_Total_Length=len(http + body))
    info = _plain("warcinfo", "i", b"software: x")
    broken = _plain("response", "d", http + b"zz\r\nhello")
    plain = _plain("response", "e", b"HTTP/1.1 200 OK\r\nContent-Length: 2\r\n\r\nhi", Payload_Digest="sha1:WRONG")
    (tmp_path / "1.warc").write_bytes(rest + info + broken)
    (tmp_path / "2.warc.gz").write_bytes(gzip.compress(first) + gzip.compress(short + first.replace(b"<a>", b"<b>")) + gzip.compress(gap + plain))
    got = {r.record_id: (r.payload and bytes(r.payload), r.complete) for r in W.read_archives(spark, str(tmp_path)).collect()}
    assert got == {"a": (b"hello world", True), "b": (None, False), "c": (None, False), "d": (None, False), "e": (b"hi", False)}
