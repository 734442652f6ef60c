"""Converting legacy ARC archives to WARC, with repeated payloads as revisits.

ARC files are read by the header line of their version (five or ten fields) and
each record's declared length. Every record gets what WARC asks for: an
identifier, an ISO date, a type and digests. Of equal payloads one record stays a
response; the others become revisit records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from itertools import batched
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..session import ship_package

# Fields of a record's header line by archive version; the URL comes first.
ARC_FIELDS = {
    b"1": ("ip", "date", "mime", "length"),
    b"2": ("ip", "date", "mime", "status", "checksum", "location", "offset", "filename", "length"),
}
RECORDS_PER_FILE = 10_000
# Compressed bytes read at once, and records handed to Spark at once.
GZIP_STEP, RECORDS_AT_ONCE = 1 << 16, 200
RECORD_SCHEMA = (
    "record_id string, target_uri string, date string, ip string, mime string, truncated boolean, "
    "head binary, payload binary, payload_bytes long, payload_digest string"
)
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class ArcRecord(NamedTuple):
    offset: int
    url: str
    fields: dict[str, str]
    block: bytes
    truncated: bool


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def unzipped(data: bytes) -> bytes:
    """Archive bytes without their gzip members, if they have any.

    Members are fed in steps, as what is left of a step behind a member's end is copied;
    archives often have a member for each record.
    """
    view, at, parts = memoryview(data), 0, []
    while view[at : at + 2] == b"\x1f\x8b":
        member = zlib.decompressobj(31)
        while at < len(view) and not member.eof:
            step = view[at : at + GZIP_STEP]
            parts.append(member.decompress(step))
            at += len(step) - len(member.unused_data)
    return b"".join(parts) if parts else data


def arc_records(data: bytes) -> Iterator[ArcRecord]:
    """Records of an ARC file in order; version blocks are read, not returned.

    A line that isn't a header is passed over, so one damaged record doesn't hide
    those behind it. A record cut off by the end of the file is marked truncated.
    """
    version, at = b"1", 0
    while at < len(data):
        end = data.find(b"\n", at)
        end = len(data) if end < 0 else end
        line = data[at:end].rstrip(b"\r")
        describes = line.startswith(b"filedesc:")
        # Fields are counted from the right, as some URLs hold spaces.
        names = ARC_FIELDS[b"1" if describes and line.count(b" ") < 9 else b"2" if describes else version]
        parts = line.rsplit(b" ", len(names))
        if len(parts) != len(names) + 1 or not parts[-1].isdigit() or not re.fullmatch(rb"\d{8,14}", parts[2]):
            at = end + 1
            continue
        length = int(parts[-1])
        block = data[end + 1 : end + 1 + length]
        if describes:
            version = block[:1] if block[:1] in ARC_FIELDS else version
        else:
            fields = {n: p.decode("utf-8", "replace") for n, p in zip(names, parts[1:])}
            yield ArcRecord(at, parts[0].decode("utf-8", "replace"), fields, block, len(block) < length)
        at = end + 1 + length


def iso_date(digits: str) -> str:
    """``YYYYMMDDhhmmss`` (or a shorter form down to the day) as a WARC date."""
    d = digits.ljust(14, "0")
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """HTTP header (with its blank line) and payload; a block without a header is all payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    found = re.search(rb"\r?\n\r?\n", block)
    return (block[: found.end()], block[found.end() :]) if found else (block, b"")


def converted_records(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """``RECORD_SCHEMA`` rows of ARC files given as ``path`` and ``content``.

    Identifiers depend on a record's archive and place alone, so reading an archive
    again gives the same ones. Null or empty contents have no records.
    """
    ship_package(archives.sparkSession)

    def rows(path, content):
        for r in arc_records(unzipped(content)):
            head, payload = split_http(r.block)
            yield (
                f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{path}#{r.offset}')}", r.url, iso_date(r.fields["date"]),
                r.fields["ip"], r.fields["mime"], r.truncated, head, payload if with_payload else None,
                len(payload), sha1_base32(payload),
            )

    names = [c.split()[0] for c in RECORD_SCHEMA.split(", ")]
    types = [pa.string()] * 5 + [pa.bool_(), pa.binary(), pa.binary(), pa.int64(), pa.string()]

    def run(batches):
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                for part in batched(rows(path.as_py(), content.as_py() or b""), RECORDS_AT_ONCE):
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), types)], names)

    return archives.select("path", "content").mapInArrow(run, RECORD_SCHEMA)


def revisits(records: DataFrame, order: Column, least_bytes: int) -> DataFrame:
    """``record_id`` of each record whose payload an earlier one (by ``order``) has, and that one's.

    Only payloads of at least ``least_bytes`` count.
    """
    keyed = records.where(F.col("payload_bytes") >= least_bytes).select(
        "record_id", "target_uri", "date", "payload_bytes", "payload_digest", order.alias("place")
    )
    first = keyed.groupBy("payload_digest", "payload_bytes").agg(
        F.min(F.struct("place", "record_id", "target_uri", "date")).alias("first"), F.count("*").alias("n")
    ).where("n > 1")
    return keyed.join(first, ["payload_digest", "payload_bytes"]).where("record_id != first.record_id").select(
        "record_id", F.col("first.record_id").alias("refers_to"),
        F.col("first.target_uri").alias("refers_to_uri"), F.col("first.date").alias("refers_to_date"),
    )


def warc_text() -> Column:
    """A whole record, but for the two line ends that close it, from converted and revisit columns."""
    revisit = F.col("refers_to").isNotNull()
    http = F.length("head") > 0
    block = F.when(revisit, F.col("head")).otherwise(F.concat("head", "payload"))
    kind = F.when(revisit, "revisit").when(http, "response").otherwise("resource")
    field = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    given = lambda condition, text: F.when(condition, text).otherwise("")
    return F.concat(
        F.lit("WARC/1.1\r\n"), field("WARC-Type", kind),
        field("WARC-Record-ID", F.concat(F.lit("<"), "record_id", F.lit(">"))),
        field("WARC-Date", F.col("date")), field("WARC-Target-URI", F.col("target_uri")),
        field("WARC-IP-Address", F.col("ip")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        given(F.col("truncated"), "WARC-Truncated: unspecified\r\n"),
        given(revisit, F.concat(
            field("WARC-Profile", F.lit(PROFILE)),
            field("WARC-Refers-To", F.concat(F.lit("<"), "refers_to", F.lit(">"))),
            field("WARC-Refers-To-Target-URI", F.col("refers_to_uri")), field("WARC-Refers-To-Date", F.col("refers_to_date")),
        )),
        field("Content-Type", F.when(http, "application/http; msgtype=response").otherwise(F.col("mime"))),
        field("Content-Length", F.length(block).cast("string")), F.lit("\r\n"), block.cast("string"),
    )


def write_warc(archives: DataFrame, path: str, order: Column | None = None, least_bytes: int = 0) -> None:
    """Convert ARC files to gzipped WARC files under ``path``.

    ``order`` says which of equal payloads stays (the smallest); by default it is
    the earliest capture.
    """
    found = revisits(converted_records(archives, with_payload=False), F.col("date") if order is None else order, least_bytes)
    (
        converted_records(archives).join(found, "record_id", "left").select(warc_text().alias("value"))
        .write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option("zlib.compress.level", "BEST_SPEED")
        .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)
    )


def warc_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of each record, by declared lengths."""
    at = 0
    while (at := data.find(b"WARC/", at)) >= 0:
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        at = end + 4 + int(fields["content-length"])
        yield fields, data[end + 4 : at]


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """``record_id``, ``target_uri``, ``record_type``, ``refers_to``, ``payload_bytes`` and
    ``payload_digest`` of the WARC files under ``path``.

    Digest and length of a stored payload are computed from its bytes; a revisit
    takes them from the response it refers to.
    """
    ship_package(spark)
    files = spark.read.format("binaryFile").load(path).select("content")
    names = ["record_id", "target_uri", "record_type", "refers_to", "payload_bytes", "payload_digest"]
    types = [pa.string()] * 4 + [pa.int64(), pa.string()]

    def rows(content):
        for fields, block in warc_records(unzipped(content)):
            payload = None if fields["warc-type"] == "revisit" else split_http(block)[1]
            yield (
                fields["warc-record-id"].strip("<>"), fields["warc-target-uri"], fields["warc-type"],
                fields.get("warc-refers-to", "").strip("<>") or None,
                None if payload is None else len(payload), None if payload is None else sha1_base32(payload),
            )

    def run(batches):
        for batch in batches:
            for content in batch.column("content"):
                columns = list(zip(*rows(content.as_py()))) or [()] * len(names)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    records = files.mapInArrow(run, "record_id string, target_uri string, record_type string, refers_to string, payload_bytes long, payload_digest string")
    stored = records.where("record_type != 'revisit'")
    known = stored.select(
        F.col("record_id").alias("refers_to"), F.col("target_uri").alias("refers_to_uri"), "payload_bytes", "payload_digest"
    )
    again = records.where("record_type = 'revisit'").drop("payload_bytes", "payload_digest").join(known, "refers_to", "left")
    return stored.withColumn("refers_to_uri", F.lit(None).cast("string")).unionByName(again)
