"""ARC to WARC conversion: exact round trips of made-up archives."""

from __future__ import annotations

import base64
import gzip
import hashlib

from pyspark.sql import functions as F

from filingscan.llm import warc

HTTP = b"HTTP/1.0 200 OK\r\nServer: made-up\r\n\r\n"
V1 = b"filedesc://a.arc 0.0.0.0 19960923142103 text/plain 76\n1 0 Made Up\nURL IP-address Archive-date Content-type Archive-length\n\n"


def fixed(head: bytes) -> bytes:
    """The version block with its true length."""
    line, body = head.split(b"\n", 1)
    return line.rsplit(b" ", 1)[0] + b" %d\n" % len(body) + body


def record(url, date, block, more=b""):
    return b"%s 10.0.0.1 %s text/html %s%d\n%s\n" % (url, date, more, len(block), block)


def archives():
    v2 = V1.replace(b"1 0 Made", b"2 0 Made").replace(b"Archive-length", b"Result-code Checksum Location Offset Filename Archive-length")
    first = fixed(V1) + record(b"http://a/", b"19970101000000", HTTP + b"same") + record(b"http://a/b c", b"19960101", HTTP + b"same")
    first += b"a damaged line\n" + record(b"http://a/bytes", b"19970101000002", HTTP + b"\xff\x00WARC/1.1\r\n\r\n")
    second = fixed(v2) + record(b"http://b/", b"19970101000003", HTTP, b"200 abc - 17 b.arc ")
    second += record(b"dns:b", b"19970101000004", b"plain", b"200 - - 0 b.arc ") + record(b"http://b/2", b"19970101000005", HTTP + b"same", b"200 - - 1 b.arc ")
    cut = fixed(V1) + record(b"http://c/", b"19980101000000", HTTP + b"cut off here")[:-6]
    return [("x/a.arc", first), ("x/b.arc.gz", gzip.compress(second[:200]) + gzip.compress(second[200:])), ("x/c.arc", cut), ("x/d.arc", b""), ("x/e.arc", None)]


def test_round_trip(spark, tmp_path):
    rows = spark.createDataFrame(archives(), "path string, content binary").withColumn("date", F.lit("clash"))
    warc.write_warc(rows, str(tmp_path / "warc"))
    got = {r.target_uri: r for r in warc.read_warc(spark, str(tmp_path / "warc")).collect()}
    digest = lambda b: base64.b32encode(hashlib.sha1(b).digest()).decode()
    expected = {
        "http://a/b c": ("response", b"same"), "http://a/": ("revisit", b"same"), "http://b/2": ("revisit", b"same"),
        "http://a/bytes": ("response", b"\xff\x00WARC/1.1\r\n\r\n"), "http://b/": ("response", b""),
        "dns:b": ("resource", b"plain"), "http://c/": ("response", b"cut off"),
    }
    assert {u: (r.record_type, r.payload_bytes, r.payload_digest) for u, r in got.items()} == {
        u: (kind, len(p), digest(p)) for u, (kind, p) in expected.items()
    }
    assert {r.refers_to for r in got.values() if r.record_type == "revisit"} == {got["http://a/b c"].record_id}
    assert len({r.record_id for r in got.values()}) == 7


def test_small_payloads_stay_responses(spark, tmp_path):
    rows = spark.createDataFrame(archives()[:1], "path string, content binary")
    warc.write_warc(rows, str(tmp_path / "warc"), least_bytes=5)
    assert {r.record_type for r in warc.read_warc(spark, str(tmp_path / "warc")).collect()} == {"response"}


def test_no_archives(spark, tmp_path):
    warc.write_warc(spark.createDataFrame([], "path string, content binary"), str(tmp_path / "warc"))
    assert warc.read_warc(spark, str(tmp_path / "warc")).collect() == []


def test_archives_with_a_gzip_member_for_each_record():
    pages = [b"%d" % i + hashlib.sha512(b"%d" % i).digest() * 40 for i in range(20_000)]
    members = [gzip.compress(p, 1) for p in pages]
    assert warc.unzipped(b"".join(members)) == b"".join(pages)
    assert warc.unzipped(b"".join(members[:3]) + members[3][:-9]).startswith(b"".join(pages[:3]))  # cut off
    assert warc.unzipped(b"plain") == b"plain" and warc.unzipped(b"") == b""
