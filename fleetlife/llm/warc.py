"""WARC archives: writing pages, and reading back what damaged archives still hold.

Spark's text writer makes the archives, so they can lie in any store that Spark
writes to: each row is one record in a gzip member of its own, and the line
separator is the zero byte that ends a member.  Damage then costs one record.  The reader checks every record's length, end and
digest.  After a failed check it looks for the next compressed member or version
line that reads well, goes on from there, and reports the bytes between as a gap.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from contextlib import suppress

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

END = "\r\n\r\n"
MEMBER = b"\x1f\x8b\x08"
VERSION = re.compile(rb"WARC/1\.[01]\r\n")
#: Compressed bytes that are inflated at a time, and the longest header that is believed.
STEP, HEADER_BYTES = 1 << 16, 1 << 16

SCHEMA = ("archive string, start long, end long, problem string, record_type string, record_id string, refers_to string, "
          "target_uri string, payload_digest string, payload_bytes long, payload binary")


def base32_sha1(text: Column) -> Column:
    """The SHA-1 of a string's bytes in base 32: every five hex digits are four letters."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(text), k, 5), 16, 32), 4, "0") for k in range(1, 41, 5)]
    return F.translate(F.upper(F.concat(*digits)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def gzip_member(record: bytes) -> bytes:
    """The record as gzip data that ends with a zero byte.

    The last byte belongs to the record's length and is zero below 16 MB; a longer record gets an empty member after it.
    """
    packed = gzip.compress(record, 6, mtime=0)
    return packed if packed[-1] == 0 else packed + gzip.compress(b"", mtime=0)


@F.arrow_udf(BinaryType())
def _open_member(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Each record's member without the zero byte at its end."""
    for records in batches:
        yield pa.array((gzip_member(x.as_py())[:-1] for x in records), pa.binary())


def write_archives(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", html: str = "html") -> None:
    """Write one record for each page to gzipped archives under ``path``.

    Of pages with equal payloads the one with the largest key is stored; the
    others become revisits that refer to it.  A null page is empty, a null
    address becomes the record's own name, and white space in addresses goes.
    """
    rows = pages.select(F.col(key).alias("_key"), F.coalesce(F.col(html), F.lit("")).cast("binary").alias("_body"),
                        F.regexp_replace(F.col(url), r"[\x00-\x20]+", "").alias("_url"))
    rows = rows.withColumn("_digest", base32_sha1(F.col("_body")))
    stored = rows.groupBy("_digest").agg(F.max("_key").alias("_stored"), F.count("*").alias("_n")).where("_n > 1").drop("_n")
    rows = rows.join(stored, "_digest", "left")
    again = F.coalesce(F.col("_key") != F.col("_stored"), F.lit(False))
    name = lambda k: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(k).cast("string"), F.lit("")), F.lit(">"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("_body").cast("string"), F.lit(END)).cast("binary")
    size = F.octet_length(http) + F.when(again, 0).otherwise(F.octet_length("_body"))
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(again, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), name("_key"), F.lit("\r\nWARC-Target-URI: "), F.coalesce("_url", F.regexp_replace(name("_key"), "[<>]", "")),
        F.lit("\r\nWARC-Date: "), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("_digest"),
        F.when(again, F.concat(F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: "),
                               name("_stored"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), size.cast("string"), F.lit(END))
    record = F.concat(head.cast("binary"), http, F.when(again, F.lit(b"")).otherwise(F.col("_body")), F.lit(END).cast("binary"))
    rows.select(_open_member(record).cast("string").alias("value")).write.option("lineSep", "\0").option("compression", "none").text(path)


class Damaged(Exception):
    """A record fails a check."""


class Stream:
    """Bytes that arrive in pieces, of which only the unread ones are held."""

    def __init__(self, pieces: Iterator[bytes]):
        self.pieces, self.held, self.at = pieces, bytearray(), 0

    def want(self, size: int) -> bool:
        while len(self.held) < size and (piece := next(self.pieces, None)) is not None:
            self.held += piece
        return len(self.held) >= size

    def skip(self, size: int) -> None:
        del self.held[:size]
        self.at += size

    def seek_version(self, begin: int) -> None:
        """Go to the next version line at least ``begin`` bytes on, or to the end."""
        while not (found := VERSION.search(self.held, begin)):
            keep = max(begin, len(self.held) - 9)
            self.skip(min(keep, len(self.held)))
            begin = 0
            if not self.want(len(self.held) + 1):
                return self.skip(len(self.held))
        self.skip(found.start())


def _record(stream: Stream) -> tuple[dict, int]:
    """The record that begins here, and its length."""
    while (close := stream.held.find(b"\r\n\r\n")) < 0:
        if len(stream.held) > HEADER_BYTES or not stream.want(len(stream.held) + 1):
            raise Damaged("header without an end")
    lines = bytes(stream.held[:close]).decode("utf-8", "replace").split("\r\n")
    if not re.fullmatch(r"WARC/1\.[01]", lines[0]):
        raise Damaged("no version line")
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}
    if not fields.get("content-length", "").isdecimal():
        raise Damaged("no content length")
    size = close + 4 + int(fields["content-length"])
    if not stream.want(size + 4) or stream.held[size : size + 4] != b"\r\n\r\n":
        raise Damaged("content of another length")
    block = bytes(stream.held[close + 4 : size])
    http, _, payload = block.partition(b"\r\n\r\n") if "application/http" in fields.get("content-type", "") else (b"", b"", block)
    digest, kind = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None, fields.get("warc-type")
    length = len(payload)
    if kind == "revisit":
        full = re.search(rb"(?i)\ncontent-length:\s*([0-9]+)", http)
        length, payload = int(full[1]) if full else None, None
    elif digest and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise Damaged("payload with another digest")
    return {"record_type": kind, "record_id": fields.get("warc-record-id"), "refers_to": fields.get("warc-refers-to"),
            "target_uri": fields.get("warc-target-uri"), "payload_digest": digest, "payload_bytes": length, "payload": payload}, size + 4


def _records(stream: Stream) -> Iterator[dict]:
    while stream.want(1):
        start = stream.at
        try:
            found, size = _record(stream)
            stream.skip(size)
            yield found | {"start": start, "end": stream.at}
        except Damaged as problem:
            stream.seek_version(1)
            yield {"start": start, "end": stream.at, "problem": str(problem)}


def _before_damage(inflater, piece: bytes) -> bytes:
    """What a damaged piece holds before the damage: an error discards the output of the whole call, so each call gets one byte."""
    out = bytearray()
    with suppress(zlib.error):
        for k in range(len(piece)):
            out += inflater.decompress(piece[k : k + 1])
    return bytes(out)


def salvage(content: bytes) -> Iterator[dict]:
    """All readable records of an archive, and a row with ``problem`` for each gap.

    ``start`` and ``end`` are bytes of the file; for a record in a compressed
    member they are those of the member.  From where a member is damaged on, only
    records whose payload has the right digest count as readable.
    """
    if VERSION.match(content) or MEMBER not in content:
        yield from _records(Stream(content[k : k + STEP] for k in range(0, len(content), STEP)))
        return
    at = 0
    while at < len(content):
        inflater, state = zlib.decompressobj(31), {"read": at, "problem": None}

        def inflate() -> Iterator[bytes]:
            while not inflater.eof:
                piece = content[state["read"] : state["read"] + STEP]
                if not piece:
                    state["problem"] = "member without an end"
                    return
                before = inflater.copy()
                try:
                    out = inflater.decompress(piece)
                except zlib.error:
                    state["problem"] = "damaged member"
                    yield _before_damage(before, piece)
                    return
                state["read"] += len(piece)
                yield out

        rows = []
        for row in _records(Stream(inflate())):
            if "problem" in row:
                rows.append(row["problem"])
            elif not state["problem"] or (row["payload_digest"] and row["payload"] is not None):
                yield row | {"start": at, "end": at}
        end = state["read"] - len(inflater.unused_data)
        if state["problem"]:
            end = content.find(MEMBER, at + 1)
            end = len(content) if end < 0 else end
        for problem in [state["problem"]] if state["problem"] else rows:
            yield {"start": at, "end": end, "problem": problem}
        at = end


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Records of all archives under ``path``, and the gaps that could not be read (``problem`` is set).

    Each archive is read by one task; ``payloads=False`` leaves the contents out.
    """
    names = [f.split()[0] for f in SCHEMA.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows, held = [], 0
                for row in salvage(content.as_py()):
                    held += len(row.get("payload") or b"") + 500 if payloads else 500
                    if not payloads:
                        row["payload"] = None
                    rows.append({"archive": archive} | row)
                    if held > 8_000_000:
                        yield pa.RecordBatch.from_pylist([{n: r.get(n) for n in names} for r in rows], schema=ARROW)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist([{n: r.get(n) for n in names} for r in rows], schema=ARROW)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(read, SCHEMA)


ARROW = pa.schema([(n, {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[t]) for n, t in (f.split() for f in SCHEMA.split(", "))])
