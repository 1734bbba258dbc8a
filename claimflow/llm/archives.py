"""Convert legacy ARC web archives to WARC, with repeated payloads stored once.

An ARC file is a version block followed by records: one header line and as
many bytes as the line declares.  Version 1 lines hold five fields, version 2
lines ten.  From these the converter makes WARC records: an identifier derived
from the content, an ISO date, a type and digests.  A payload that a record
with a larger key repeats becomes a revisit record without a body.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.tables import stored
from claimflow.sources.storage import new_scratch_dir

CRLF = b"\r\n"
RECORDS = "key long, url string, date string, http string, payload binary, payload_bytes long, payload_digest string"
#: Payloads shorter than this are always stored in full.
LEAST_REVISIT = 1000
#: Bytes of payload for each archive file written, and records at most.
FILE_BYTES = 32 << 20
FILE_RECORDS = 20_000
KEY_HEADER = "X-Record-Key"
FIELDS = {
    b"1": ("url", "ip", "date", "type", "length"),
    b"2": ("url", "ip", "date", "type", "status", "checksum", "location", "offset", "filename", "length"),
}


def arc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and body of each record in an ARC file.

    Fields are counted from the right, since old crawlers left spaces in URLs.
    Raises ValueError when a line or a declared length does not fit.
    """
    fields, at = FIELDS[b"1"], 0
    while at < len(content):
        end = content.find(b"\n", at)
        if end < 0:
            raise ValueError(f"no end of the header line at byte {at}")
        line = content[at:end].strip(b"\r")
        if not line:  # blank lines separate records
            at = end + 1
            continue
        values = line.rsplit(b" ", (5 if line.startswith(b"filedesc:") else len(fields)) - 1)
        if not values[-1].isdigit() or end + 1 + int(values[-1]) > len(content):
            raise ValueError(f"bad length in the header line at byte {at}")
        body = content[end + 1 : end + 1 + int(values[-1])]
        at = end + 1 + int(values[-1])
        if line.startswith(b"filedesc:"):
            fields = FIELDS[body[:1]]
            continue
        if len(values) != len(fields):
            raise ValueError(f"{len(values)} fields in a header line, not {len(fields)}")
        yield dict(zip(fields, (v.decode("utf-8", "replace") for v in values))), body


def parse_archives(archives: DataFrame) -> DataFrame:
    """Records of ARC files given as rows with their bytes in ``content``.

    ``key`` is the number in the HTTP header ``X-Record-Key``, null without one.
    """

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [("key", pa.int64()), *[(c, pa.string()) for c in ("url", "date", "http")], ("payload", pa.binary())]
            + [("payload_bytes", pa.int64()), ("payload_digest", pa.string())]
        )
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for head, body in arc_records(content.as_py() or b""):
                    http, _, payload = body.partition(CRLF * 2)
                    lines = dict(x.partition(b": ")[::2] for x in http.split(CRLF))
                    key = lines.get(KEY_HEADER.encode())
                    d = head["date"].ljust(14, "0")
                    rows.append(
                        {
                            "key": int(key) if key else None,
                            "url": head["url"],
                            "date": f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z",
                            "http": http.decode("latin-1"),
                            "payload": payload,
                            "payload_bytes": len(payload),
                            "payload_digest": hashlib.sha1(payload).hexdigest(),
                        }
                    )
                yield pa.RecordBatch.from_pylist(rows, schema)

    return archives.select("content").mapInArrow(parsed, RECORDS)


def mark_revisits(records: DataFrame, least_bytes: int = LEAST_REVISIT) -> DataFrame:
    """Add ``refers_to``: the largest key with the same payload, null for that record itself.

    Payloads below ``least_bytes`` refer to nothing.  Rows that share the
    largest key all stay responses; a row without a key refers to the largest
    key of its payload, if any.
    """
    known = records.where(F.col("payload_bytes") >= least_bytes)
    last = known.groupBy("payload_digest").agg(F.max("key").alias("last"), F.count("*").alias("n")).where("n > 1")
    last = stored(last.select(F.col("payload_digest").alias("_digest"), "last"), "archive-repeats")
    same = (records["payload_digest"] == F.col("_digest")) & (records["payload_bytes"] >= least_bytes)
    other = F.when(~F.col("key").eqNullSafe(F.col("last")), F.col("last"))
    return records.join(last, same, "left").select(*records.columns, other.alias("refers_to"))


def warc_record(row: dict) -> bytes:
    """One WARC/1.1 record, up to and without the line end that closes it."""
    revisit = row["refers_to"] is not None
    block = row["http"].encode("latin-1") + CRLF * 2 + (b"" if revisit else row["payload"])
    name = f"{row['key']} {row['url']} {row['date']} {row['payload_digest']}"
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>",
        "WARC-Date": row["date"],
        "WARC-Target-URI": row["url"],
        "WARC-Payload-Digest": f"sha1:{row['payload_digest']}",
        "WARC-Block-Digest": f"sha1:{hashlib.sha1(block).hexdigest()}",
        "X-Payload-Length": row["payload_bytes"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if revisit:
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        head["X-Refers-To-Key"] = row["refers_to"]
    lines = "\r\n".join(f"{k}: {v}" for k, v in head.items())
    return b"WARC/1.1\r\n" + lines.encode() + CRLF * 2 + block + CRLF


def write_warc(records: DataFrame, path: str) -> None:
    """Write records as gzipped WARC files under ``path``.

    Spark's text writer ends each record with the line end that WARC asks for,
    so the files can go to any file system that Spark reaches.
    """
    size = records.agg(F.sum("payload_bytes")).first()[0] or 0

    @F.arrow_udf("binary")
    def packed(rows: pa.Array) -> pa.Array:
        return pa.array([warc_record(r.as_py()) for r in rows], pa.binary())

    (
        records.repartition(1 + size // FILE_BYTES)
        .select(packed(F.struct(*records.columns)).cast("string").alias("value"))
        .write.option("lineSep", "\r\n")
        .option("compression", "gzip")
        .option("maxRecordsPerFile", FILE_RECORDS)
        .text(path)
    )


def warc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record in an unpacked WARC file."""
    at = 0
    while at < len(content):
        end = content.index(CRLF * 2, at)
        version, *lines = content[at:end].decode().split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"no record at byte {at}")
        head = dict(x.partition(": ")[::2] for x in lines)
        at = end + 4 + int(head["Content-Length"])
        yield head, content[end + 4 : at]
        at += 4


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Records of the WARC files under ``path``; sizes and digests of stored payloads are taken anew."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import gzip

        schema = pa.schema(
            [("key", pa.int64()), ("record_type", pa.string()), ("payload_bytes", pa.int64())]
            + [("payload_digest", pa.string()), ("refers_to", pa.int64()), ("url", pa.string())]
        )
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for head, block in warc_records(gzip.decompress(content.as_py())):
                    http, _, payload = block.partition(CRLF * 2)
                    fields = dict(x.partition(b": ")[::2] for x in http.split(CRLF))
                    whole = head["WARC-Type"] == "response"
                    rows.append(
                        {
                            "key": int(fields[KEY_HEADER.encode()]) if KEY_HEADER.encode() in fields else None,
                            "record_type": head["WARC-Type"],
                            "payload_bytes": len(payload) if whole else int(head["X-Payload-Length"]),
                            "payload_digest": hashlib.sha1(payload).hexdigest() if whole else head["WARC-Payload-Digest"][5:],
                            "refers_to": int(head["X-Refers-To-Key"]) if "X-Refers-To-Key" in head else None,
                            "url": head["WARC-Target-URI"],
                        }
                    )
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    return files.mapInArrow(
        read, "key long, record_type string, payload_bytes long, payload_digest string, refers_to long, url string"
    )


def convert_archives(archives: DataFrame) -> DataFrame:
    """Convert ARC files to WARC files in a new folder under the checkpoint folder, and read those."""
    spark = archives.sparkSession
    path = new_scratch_dir(spark, "warc")
    write_warc(mark_revisits(parse_archives(archives)), path)
    return read_warc(spark, path)
