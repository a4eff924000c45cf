"""Conversion of legacy ARC web archives to WARC.

An ARC file starts with a block that names its version, 1 or 2; each record is
a line with that version's fields, the last of which is the length of what
follows.  The WARC records made from them get identifiers, timestamps, types
and digests that ARC lacks.  A record whose payload another one already holds
becomes a ``revisit`` that keeps only the HTTP headers.

Spark's text writer writes the archives, one record a row with the blank lines
that end a WARC record as its separator, so any storage Spark writes to will
do.  Files are read whole, each by one task: the usual archive size of up to
1 GB, or what ``write_warc`` gives, bounds that.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.stored import broadcast_if_small, stored

BATCH_BYTES = 8_000_000
SMALLEST_REVISIT = 100

ARC_RECORD = "path string, position long, url string, ip string, archived string, mime string, headers string, payload binary, payload_bytes long, digest string"
WARC_RECORD = "record_id string, record_type string, url string, warc_date string, refers_to_id string, declared_digest string, headers string, payload binary, payload_bytes long, digest string"


def split_http(block: bytes) -> tuple[str, bytes]:
    """HTTP headers and body of a response; all is body where no headers lead it."""
    if not block.startswith(b"HTTP/"):
        return "", block
    headers, _, body = block.partition(b"\r\n\r\n")
    return headers.decode("utf-8", "replace"), body


def parse_arc(data: bytes) -> Iterator[tuple]:
    """(position, url, ip, date, mime, block) of each record; version blocks set the fields of the lines after them."""
    at, fields = 0, 5
    while at < len(data):
        end = data.find(b"\n", at)
        line = data[at : end if end >= 0 else len(data)].decode("utf-8", "replace").rstrip("\r")
        start, at = at, (end + 1 if end >= 0 else len(data))
        if not line:  # between records
            continue
        # The address may hold blanks; the fields after it can't.
        parts = line.rsplit(" ", 4 if line.startswith("filedesc:") else fields - 1)
        if len(parts) < 5 or not parts[-1].isdigit():
            raise ValueError(f"no ARC record at byte {start}: {line[:80]!r}")
        block = data[at : at + int(parts[-1])]
        if len(block) < int(parts[-1]):
            raise ValueError(f"the ARC record at byte {start} is cut short")
        at += len(block)
        if line.startswith("filedesc:"):
            fields = 10 if block.startswith(b"2") else 5
        else:
            yield start, parts[0], parts[1], parts[2], parts[3], block


def parse_warc(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Named fields and block of each record."""
    at = 0
    while at < len(data):
        if data[at : at + 5] != b"WARC/":
            raise ValueError(f"no WARC record at byte {at}")
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        fields = {name.lower(): value for name, value in (x.split(": ", 1) for x in lines)}
        start, length = end + 4, int(fields["content-length"])
        yield fields, data[start : start + length]
        at = start + length + 4


def _records(rows_of: Callable[[str, bytes], Iterator[tuple]], columns: list[str], types: list[pa.DataType]) -> Callable:
    """A function for mapInArrow that gives the rows of whole files in batches of bounded bytes."""

    def batches(files: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in files:
            for path, content in zip(batch.column("path"), batch.column("content")):
                data = content.as_py()
                for row in rows_of(path.as_py(), gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data):
                    held.append(row)
                    size += 500 + len(row[columns.index("payload")] or b"")
                    if size > BATCH_BYTES:
                        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held), types)], columns)
                        held, size = [], 0
        if held:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held), types)], columns)

    return batches


def _columns(schema: str) -> tuple[list[str], list[pa.DataType]]:
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    pairs = [x.split() for x in schema.split(", ")]
    return [name for name, _ in pairs], [kinds[kind] for _, kind in pairs]


def arc_records(files: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of ARC files given as rows of ``path`` and ``content``, compressed with gzip or not."""

    def rows(path: str, data: bytes) -> Iterator[tuple]:
        for position, url, ip, date, mime, block in parse_arc(data):
            headers, payload = split_http(block)
            yield path, position, url, ip, date, mime, headers, payload if payloads else None, len(payload), hashlib.sha256(payload).hexdigest()

    return files.select("path", "content").mapInArrow(_records(rows, *_columns(ARC_RECORD)), ARC_RECORD)


def _uuid(*parts: Column) -> Column:
    return F.concat(F.lit("urn:uuid:"), F.regexp_replace(F.md5(F.concat_ws(" ", *parts)), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"))


def warc_from_arc(files: DataFrame, order: Column) -> DataFrame:
    """WARC records, as rows of one column ``record``, of all records of ARC files.

    Of records with equal payloads of at least 100 bytes, the one with the
    smallest ``order`` (a long made from the record's columns, nulls last) is
    the response and the others revisit it.
    """
    record_id = _uuid(F.col("path"), F.col("position"))
    first = F.struct(order.isNull().alias("unnumbered"), order.alias("number"), record_id.alias("id"))
    seen = arc_records(files, payloads=False).filter(F.col("payload_bytes") >= SMALLEST_REVISIT)
    repeated = seen.groupBy("digest").agg(F.count("*").alias("n"), F.min(first).alias("first")).filter("n > 1")
    # Few payloads are repeated, as a rule; then their digests go to the records, and no payload is shuffled.
    firsts = broadcast_if_small(stored(repeated.select("digest", F.col("first.id").alias("first_id")), "repeated-payloads"))
    records = arc_records(files).withColumn("id", record_id).join(firsts, "digest", "left")

    revisit = F.coalesce(F.col("first_id") != F.col("id"), F.lit(False))
    http = F.when(F.col("headers") == "", F.lit("")).otherwise(F.concat("headers", F.lit("\r\n\r\n")))
    block = F.concat(http.cast("binary"), F.when(revisit, F.lit(b"")).otherwise(F.col("payload")))
    fields = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").when(F.col("headers") == "", "resource").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <"), "id", F.lit(">")),
        F.concat(F.lit("WARC-Date: "), F.regexp_replace("archived", r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)$", "$1-$2-$3T$4:$5:$6Z")),
        F.concat(F.lit("WARC-Target-URI: "), "url"),
        F.concat(F.lit("WARC-IP-Address: "), "ip"),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), "digest"),
        F.concat(F.lit("WARC-Block-Digest: sha256:"), F.sha2(block, 256)),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: <"), "first_id", F.lit(">"))),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.when(F.col("headers") != "", F.lit("Content-Type: application/http; msgtype=response")).otherwise(F.concat(F.lit("Content-Type: "), "mime")),
        F.concat(F.lit("Content-Length: "), F.octet_length(block)),
    )
    return records.select(F.concat(fields.cast("binary"), F.lit(b"\r\n\r\n"), block).cast("string").alias("record"))


def write_warc(records: DataFrame, folder: str, records_per_file: int = 20_000) -> None:
    """Writes WARC records as gzip-compressed archives into a new folder."""
    records.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option("maxRecordsPerFile", records_per_file).text(folder)


def read_warc(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """The records of all archives in a folder, with the length and SHA-256 of each payload.

    A revisit has no payload of its own; its digest and length are those its
    headers declare.
    """

    def rows(path: str, data: bytes) -> Iterator[tuple]:
        for fields, block in parse_warc(data):
            headers, payload = split_http(block)
            size, digest = len(payload), hashlib.sha256(payload).hexdigest()
            declared = fields.get("warc-payload-digest", "").removeprefix("sha256:")
            if fields["warc-type"] == "revisit":
                lengths = [x.split(":")[1] for x in headers.split("\r\n") if x.lower().startswith("content-length:")]
                size, digest = int(lengths[0]) if lengths else None, declared
            refers_to = fields.get("warc-refers-to", "").strip("<>") or None
            yield (
                fields["warc-record-id"].strip("<>"), fields["warc-type"], fields.get("warc-target-uri"), fields["warc-date"], refers_to,
                declared, headers, payload if payloads else None, size, digest,
            )

    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return files.mapInArrow(_records(rows, *_columns(WARC_RECORD)), WARC_RECORD)
