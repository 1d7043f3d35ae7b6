"""Converts legacy ARC archives to WARC, and reads both.

An ARC file begins with a version block that names the fields of the header
lines after it; each header line ends with the length of its record. The
converter reads records by these lengths and gives each the identifiers, dates,
types and digests that WARC asks for. Records whose payload another record holds
become revisits of it.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from base64 import b32encode
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The profile of a revisit whose payload is equal to that of an earlier record.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
#: Payloads of at least so many bytes are stored once.
MIN_REVISIT_BYTES = 0
#: Names of the ARC header fields that the converter uses, by the names of its columns.
ARC_FIELDS = {"url": "URL", "ip": "IP-address", "date": "Archive-date", "content_type": "Content-type"}

_ARC_SCHEMA = "url string, ip string, date string, content_type string, head binary, payload binary, payload_digest string, file string, place long"
_WARC_SCHEMA = ("record_id string, record_type string, target_uri string, date string, refers_to string, head string, "
                "payload_digest string, payload_bytes long, payload binary")


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32."""
    return b32encode(hashlib.sha1(payload).digest()).decode()


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """The HTTP header of a block, with the empty line that ends it, and the payload; without a header all is payload."""
    end = block.find(b"\r\n\r\n") + 4 if block.startswith(b"HTTP/") else 0
    return (block[:end], block[end:]) if end > 3 else (b"", block)


def _opened(content: bytes) -> io.BufferedIOBase:
    return gzip.GzipFile(fileobj=io.BytesIO(content)) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)


def parse_arc(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of an ARC file, version 1 or 2, plain or gzipped.

    Header lines are read from the right, as an address, their first field, may hold spaces.
    """
    file, names = _opened(content), None
    while line := file.readline():
        if not line.strip():
            continue
        values = line.decode("utf-8", "replace").rstrip("\r\n").rsplit(" ", len(names) - 1 if names else -1)
        block = file.read(int(values[-1]))
        if line.startswith(b"filedesc://"):
            names = block.decode("utf-8", "replace").splitlines()[1].split(" ")
        elif names is None or len(values) != len(names):
            raise ValueError(f"a header line of an ARC file does not fit its version block: {values}")
        else:
            yield dict(zip(names, values)), block


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Records of the ARC files in a folder: url, ip, date, content_type, head, payload, payload_digest, file and place in it.

    A task holds one file at a time; ARC files are about 100 MB by convention.
    A field given as "-" is null.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch["path"].to_pylist(), batch["content"]):
                rows, size = [], 0
                for place, (fields, block) in enumerate(parse_arc(content.as_py())):
                    head, payload = split_http(block)
                    given = [None if (v := fields.get(name, "-")) == "-" else v for name in ARC_FIELDS.values()]
                    rows.append((*given, head, payload, payload_digest(payload), file, place))
                    size += len(block)
                    if size > 8 << 20:
                        yield _batch(rows, _ARC_SCHEMA)
                        rows, size = [], 0
                if rows:
                    yield _batch(rows, _ARC_SCHEMA)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(parse, _ARC_SCHEMA)


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    types = {"string": pa.string(), "binary": pa.binary(), "long": pa.int64()}
    fields = [f.split() for f in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, types[t]) for c, (_, t) in zip(zip(*rows), fields)], [n for n, _ in fields])


def to_warc(records: DataFrame, order: Column, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Each ARC record as the text of a WARC record, in the column ``record``.

    Of equal payloads of at least ``min_revisit_bytes`` bytes, the record that is
    last in ``order`` (null first, equal ones by their place in the archives) keeps
    the payload and the others revisit it. Record ids are made from the place of a
    record and its payload: each has its own, and a rerun over the same archives gives the same ones.
    """
    order = F.struct(order.alias("order"), "file", "place")
    key = F.md5(F.to_json(F.struct("file", "place", "payload_digest")).cast("binary"))
    uuid = F.concat_ws("-", *[F.substring(key, at, n) for at, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))])
    date = F.date_format(F.try_to_timestamp(F.rpad(F.substring("date", 1, 14), 14, "0"), F.lit("yyyyMMddHHmmss")), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    known = records.select("*", order.alias("order"), F.concat(F.lit("<urn:uuid:"), uuid, F.lit(">")).alias("id"),
                           F.coalesce(date, F.lit("1970-01-01T00:00:00Z")).alias("at"))
    big = F.octet_length("payload") >= min_revisit_bytes
    kept = (known.filter(big).groupBy("payload_digest").agg(F.max(F.struct("order", "id", "url", "at")).alias("kept"), F.count("*").alias("n"))
            .filter("n > 1").drop("n"))
    joined = known.join(kept, "payload_digest", "left")
    again = F.coalesce((F.col("order") < F.col("kept.order")) & big, F.lit(False))
    block = F.when(again, F.col("head")).otherwise(F.concat("head", "payload"))
    http = F.octet_length("head") > 0

    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))

    def maybe(name: str, value: Column) -> Column:
        return F.coalesce(line(name, value), F.lit(""))

    header = F.concat(
        F.lit("WARC/1.0\r\n"), line("WARC-Type", F.when(again, "revisit").when(http, "response").otherwise("resource")),
        line("WARC-Record-ID", F.col("id")), line("WARC-Date", F.col("at")), maybe("WARC-Target-URI", F.col("url")), maybe("WARC-IP-Address", F.col("ip")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        F.when(again, F.concat(line("WARC-Profile", F.lit(SAME_PAYLOAD)), line("WARC-Refers-To", F.col("kept.id")),
                               maybe("WARC-Refers-To-Target-URI", F.col("kept.url")), line("WARC-Refers-To-Date", F.col("kept.at")))).otherwise(""),
        line("Content-Type", F.when(http, "application/http; msgtype=response").otherwise(F.coalesce("content_type", F.lit("application/octet-stream")))),
        line("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"))
    return joined.select(F.concat(header.cast("binary"), block).cast("string").alias("record"))


def write_warc(records: DataFrame, path: str) -> None:
    """Write WARC records as gzipped files in a new folder; each record ends with the two line breaks that WARC asks for."""
    records.select("record").write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


def parse_warc(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields, by lower-case name, and block of each record of a WARC file."""
    file = _opened(content)
    while line := file.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {line[:40]!r}")
        fields = {}
        while (line := file.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.lower()] = value.strip()
        yield fields, file.read(int(fields["content-length"]))


def read_warc(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Records of the WARC files in a folder.

    ``payload_bytes`` is the length of the whole payload, which revisits take
    from their HTTP header; a payload that does not have its stated digest fails
    the job. Revisits have a null payload, and so have all records without
    ``with_payload``.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                rows, size = [], 0
                for fields, block in parse_warc(content.as_py()):
                    head, payload = split_http(block)
                    digest, kind = fields["warc-payload-digest"].removeprefix("sha1:"), fields["warc-type"]
                    n = len(payload)
                    if kind == "revisit":
                        n = next((int(x.split(b":")[1]) for x in head.lower().split(b"\r\n") if x.startswith(b"content-length:")), None)
                    elif payload_digest(payload) != digest:
                        raise ValueError(f"the payload of {fields['warc-record-id']} does not have its digest")
                    rows.append((fields["warc-record-id"], kind, fields.get("warc-target-uri"), fields["warc-date"], fields.get("warc-refers-to"),
                                 head.decode("utf-8", "replace"), digest, n, payload if with_payload and kind != "revisit" else None))
                    size += len(block)
                    if size > 8 << 20:
                        yield _batch(rows, _WARC_SCHEMA)
                        rows, size = [], 0
                if rows:
                    yield _batch(rows, _WARC_SCHEMA)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, _WARC_SCHEMA)


def with_originals(records: DataFrame, value: str, name: str) -> DataFrame:
    """WARC records with the column ``name``: the ``value`` of the record that a revisit refers to, null for all others."""
    kept = records.filter("record_type != 'revisit'").select(F.col("record_id").alias("refers_to"), F.col(value).alias(name))
    return records.join(kept, "refers_to", "left")
