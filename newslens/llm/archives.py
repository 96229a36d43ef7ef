"""Conversion of legacy ARC web archives to WARC 1.1, and a WARC reader.

An ARC file opens with a version block that says how many fields its record
lines have; every record line ends with the length of what follows. Identifiers,
dates, types and digests, which ARC lacks, are made from the record itself, so
converting twice gives the same archive. Equal payloads are stored once: later
ones become revisit records. Files are read and written by Spark, from any
store; each is handled as a stream of records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

#: Fields after the URL on a record line, by ARC version; the last is the length.
RECORD_FIELDS = {
    "1": ["ip", "date", "type", "length"],
    "2": ["ip", "date", "type", "status", "checksum", "location", "offset", "filename", "length"],
}
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BATCH_BYTES = 4 << 20


class ArcRecord(NamedTuple):
    """A record of an ARC file; ``http`` holds the response's header lines, empty for other protocols."""

    number: int
    url: str
    ip: str
    date: str
    type: str
    http: bytes
    payload: bytes
    complete: bool


def _opened(content: bytes) -> io.BufferedIOBase:
    return gzip.open(io.BytesIO(content)) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)


def arc_records(content: bytes) -> Iterator[ArcRecord]:
    """The documents of one ARC file, plain or compressed; its version block is read, not returned."""
    file, fields, number = _opened(content), RECORD_FIELDS["1"], 0
    while line := file.readline():
        if not line.strip():
            continue
        head = line.decode("utf-8", "replace").rstrip("\r\n")
        if head.startswith("filedesc:"):
            block = file.read(int(head.rsplit(" ", 1)[1]))
            fields = RECORD_FIELDS[block.split(None, 1)[0].decode()]
            continue
        url, *values = head.rsplit(" ", len(fields))
        told = dict(zip(fields, values, strict=True))
        block = file.read(int(told["length"]))
        http, payload = b"", block
        if block.startswith(b"HTTP/"):
            http, gap, payload = block.partition(b"\r\n\r\n")
            http += gap
        yield ArcRecord(number, url, told["ip"], told["date"], told["type"], http, payload,
                        len(block) == int(told["length"]))
        number += 1


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(record: ArcRecord, archive: str) -> str:
    return f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{archive}#{record.number} {record.date} {record.url}')}"


def _iso(date: str) -> str:
    d = date.ljust(14, "0")
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"


def _rank(record: ArcRecord, header: str) -> int | None:
    for line in record.http.split(b"\r\n"):
        name, _, value = line.partition(b":")
        if name.strip().lower() == header.lower().encode():
            return int(value) if value.strip().lstrip(b"-").isdigit() else None
    return None


def _warc(record: ArcRecord, archive: str, first: dict | None) -> bytes:
    """One WARC record without its closing line feed; ``first`` names the equal payload already stored."""
    kind = "revisit" if first else "response" if record.http else "resource"
    block = record.http if first else record.http + record.payload
    head = {"WARC-Type": kind, "WARC-Record-ID": f"<{_record_id(record, archive)}>", "WARC-Date": _iso(record.date),
            "WARC-Target-URI": record.url, "WARC-IP-Address": record.ip,
            "WARC-Payload-Digest": f"sha1:{payload_digest(record.payload)}",
            "WARC-Block-Digest": f"sha1:{payload_digest(block)}"}
    if first:
        head |= {"WARC-Profile": REVISIT, "WARC-Refers-To": f"<{first['id']}>",
                 "WARC-Refers-To-Target-URI": first["url"], "WARC-Refers-To-Date": _iso(first["date"])}
    if not record.complete:
        head["WARC-Truncated"] = "unspecified"
    head |= {"Content-Type": "application/http;msgtype=response" if record.http else record.type,
             "Content-Length": str(len(block))}
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r"


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.format("binaryFile").load(folder).select("path", "content")


def _in_batches(rows: Iterator[dict], schema: pa.Schema, weight: str) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[weight] or "") + 200
        if size > _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def _inventory(rank_header: str):
    schema = pa.schema([("path", pa.string()), ("number", pa.int32()), ("id", pa.string()), ("url", pa.string()),
                        ("date", pa.string()), ("rank", pa.int64()), ("digest", pa.string()), ("bytes", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _in_batches(
            ({"path": path.as_py(), "number": r.number, "id": _record_id(r, _name(path.as_py())), "url": r.url,
              "date": r.date, "rank": _rank(r, rank_header), "digest": payload_digest(r.payload),
              "bytes": len(r.payload)}
             for b in batches for path, content in zip(b["path"], b["content"]) for r in arc_records(content.as_py())),
            schema, "url")

    return run


def _name(path: str) -> str:
    return path.rsplit("/", 1)[-1]


def _convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[dict]:
        for batch in batches:
            for path, content, again in zip(batch["path"], batch["content"], batch["again"]):
                known = {a["number"]: a["first"] for a in again.as_py() or []}
                for record in arc_records(content.as_py()):
                    yield {"record": _warc(record, _name(path.as_py()), known.get(record.number))}

    yield from _in_batches(rows(), pa.schema([("record", pa.binary())]), "record")


def arc_to_warc(spark: SparkSession, source: str, target: str, least_bytes: int = 0,
                rank_header: str = "X-Page-Id") -> None:
    """Convert every ARC file in folder ``source`` to compressed WARC files in the new folder ``target``.

    Of records with equal payloads of at least ``least_bytes``, the one with the
    smallest number in HTTP header ``rank_header`` (else the earliest) keeps its
    payload; the others become revisits of it. A record shorter than its
    declared length is kept and marked truncated. A folder without files
    gives an empty archive. One file must fit in a task's memory in compressed form.
    """
    inventory = _files(spark, source).mapInArrow(
        _inventory(rank_header), "path string, number int, id string, url string, date string, rank bigint, "
                                 "digest string, bytes bigint").checkpoint()
    order = F.struct(F.col("rank").isNull().alias("unranked"), "rank", "date", "path", "number", "id", "url")
    firsts = (inventory.where(F.col("bytes") >= least_bytes).groupBy("digest", "bytes")
              .agg(F.min(order).alias("first"), F.count("*").alias("n")).where("n > 1"))
    again = (inventory.join(firsts, ["digest", "bytes"]).where("id != first.id").groupBy("path")
             .agg(F.collect_list(F.struct("number", F.struct("first.id", "first.url", "first.date").alias("first")))
                  .alias("again")))
    (_files(spark, source).join(again, "path", "left").mapInArrow(_convert, "record binary")
     .select(F.col("record").cast("string")).write.option("compression", "gzip").option("lineSep", "\n").text(target))


def _warc_rows(content: bytes) -> Iterator[dict]:
    file = _opened(content)
    while line := file.readline():
        if not line.strip():
            continue
        head = {}
        while (line := file.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            head[name.lower()] = value.strip()
        block = file.read(int(head["content-length"]))
        http, gap, payload = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
        whole, told = head["warc-type"] != "revisit", head.get("warc-payload-digest", "").removeprefix("sha1:")
        digest = payload_digest(payload) if whole else told
        yield {"record_id": head["warc-record-id"].strip("<>"), "record_type": head["warc-type"],
               "target_uri": head.get("warc-target-uri"), "date": head.get("warc-date"),
               "refers_to": head["warc-refers-to"].strip("<>") if "warc-refers-to" in head else None,
               "http_headers": http.decode("utf-8", "replace"), "payload_digest": digest,
               "payload_bytes": len(payload) if whole else None, "intact": not told or digest == told}


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the WARC files in ``folder``, plain or compressed.

    ``payload_bytes`` of a revisit is that of the record it refers to, and
    null if that is missing; ``intact`` tells whether the payload has the digest its record states.
    """
    names = ["record_id", "record_type", "target_uri", "date", "refers_to", "http_headers", "payload_digest"]
    schema = pa.schema([*[(n, pa.string()) for n in names], ("payload_bytes", pa.int64()), ("intact", pa.bool_())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _in_batches((row for b in batches for c in b["content"] for row in _warc_rows(c.as_py())),
                               schema, "http_headers")

    records = _files(spark, folder).mapInArrow(
        run, ", ".join(f"{n} string" for n in names) + ", payload_bytes bigint, intact boolean").checkpoint()
    stored = records.where("refers_to is null").select(F.col("record_id").alias("refers_to"), F.col("payload_bytes").alias("stored"),
                                                       F.col("http_headers").alias("first_headers"))
    return (records.join(stored, "refers_to", "left")
            .withColumn("payload_bytes", F.coalesce("payload_bytes", "stored")).drop("stored"))
