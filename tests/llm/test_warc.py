"""Archives written and read back, and archives of other origin."""

import gzip
import hashlib
import os
from collections import defaultdict

import pytest

from cohortflow.llm.warc import list_archives, read_records, write_archives


def pages_table(spark, rows):
    return spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, offset string").repartition(3)


def expected(rows):
    same = defaultdict(list)
    for i, _, html in rows:
        same[(html or "").encode()].append(i)
    out = []
    for i, _, html in rows:
        payload = (html or "").encode()
        last = max((x for x in same[payload] if x is not None), default=None)
        refers = last if len(payload) >= 1000 and i != last else None
        out.append((i, len(payload), hashlib.sha1(payload).hexdigest(), "response" if refers is None else "revisit", refers))
    return sorted(out, key=str)


# Made-up pages: copies of long and short texts, odd URLs, headers inside texts, nulls.
PAGES = [
    (1, "http://a.example/x y\r\nWARC-Type: metadata", "é" * 499 + "ab"), (2, "http://a.example/", "é" * 499 + "a"), (3, None, "é" * 499 + "ab"),
    (4, "http://ü.example/", "short"), (5, "u", "short"), (6, "u", None), (7, "u", ""), (8, "u", "\r\n\r\nWARC/1.1\r\n\r\n" * 300),
    (None, "u", "é" * 499 + "ab"), (9, "u", "x" * 3_000_000), (10, "u", "x" * 3_000_000), (11, "u", "\x00\x1f\n" * 9),
    *((100 + i, "u", "a page that is held many times " * 40) for i in range(30)),
]


@pytest.mark.parametrize("range_bytes", [150, 5000, 10**9])
def test_pages_come_back(spark, scratch, range_bytes):
    archives = write_archives(pages_table(spark, PAGES), scratch)
    rows = read_records(archives, range_bytes).collect()
    number = lambda x: int(x) if x else None
    found = [(number(r.record_id), r.payload_bytes, r.payload_digest, r.record_type, number(r.refers_to)) for r in rows]
    assert sorted(found, key=str) == expected(PAGES)
    html = {i: text for i, _, text in PAGES}
    assert all(r.payload.decode() == (html[number(r.record_id)] or "") for r in rows if r.record_type == "response")
    assert {r.target_uri for r in rows if r.record_id == "1"} == {"http://a.example/x%20y%0D%0AWARC-Type:%20metadata"}


def test_archives_are_plain_gzip_and_empty_tables_make_none(spark, scratch):
    archives = write_archives(pages_table(spark, PAGES[:3]), scratch).collect()
    text = b"".join(gzip.open(a.file.removeprefix("file:")).read() for a in archives)
    assert text.count(b"WARC/1.1\r\n") == 3
    assert read_records(write_archives(pages_table(spark, PAGES).where("false"), scratch)).count() == 0


def made_record(i, payload):
    head = f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:uuid:{i}>\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    return head + payload + b"\r\n\r\n"


@pytest.mark.parametrize("range_bytes", [40, 700, 10**6])
def test_nested_archives_and_damage_do_not_mislead(spark, tmp_path, range_bytes):
    # Made up: an archive stored uncompressed inside a record, noise between members, and a member cut short.
    inner = b"".join(gzip.compress(made_record(f"inner-{i}", os.urandom(200))) for i in range(5))
    members = [gzip.compress(made_record("a", b"first")), gzip.compress(made_record("b", inner), 0), b"\x1f\x8b\x08noise",
               gzip.compress(b"no record"), gzip.compress(made_record("c", b"third" * 50))[:-30], gzip.compress(made_record("d", b""))]
    (tmp_path / "x.warc.gz").write_bytes(b"".join(members))
    (tmp_path / "empty.warc.gz").write_bytes(b"")
    rows = read_records(list_archives(spark, str(tmp_path)), range_bytes).collect()
    assert {r.record_id: r.payload for r in rows} == {"urn:uuid:a": b"first", "urn:uuid:b": inner, "urn:uuid:d": b""}
    assert len(rows) == 3
