"""Writing web pages as WARC archives and reading archives back.

Archives are written and read by Spark's text source with the format's own separators, so they can lie in any store
that Spark reaches. The reader holds one record at a time. A separator inside a payload does no harm: pieces are put
together until the announced length is reached. Compressed archives are always read from their start.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import tables
from touchline.operators.merge import materialize
from touchline.session import work_dir

VERSION = b"WARC/1.1\r\n"
#: Where records of all versions 1.x begin.
BEGIN = b"WARC/1."
END = "\r\n\r\n"
#: Longer blocks are split over continuation records.
SEGMENT_BYTES = 32 << 10
#: Size of the chunks in which a payload is framed.
CHUNK_BYTES = 8 << 10
#: The capture time of pages that come without one.
UNDATED = "1970-01-01T00:00:00Z"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FIELDS = ["record_id", "type", "refers_to", "digest", "origin", "number", "total", "block"]


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes) -> bytes:
    parts = [payload[i : i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%s\r\n" % (len(p), p) for p in [*parts, b""])


def unchunked(body: bytes) -> bytes:
    """Removes chunk framing; raises ValueError where it is broken."""
    parts, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[line + 2 : line + 2 + size])
        at = line + 4 + size
        if len(parts[-1]) < size or body[at - 2 : at] != b"\r\n":
            raise ValueError("a chunk is cut short")


def record(block: bytes, **fields: str | int | None) -> bytes:
    """A record up to the end of its block; the writer adds what separates records."""
    named = [f"{k.replace('_', '-')}: {v}" for k, v in {**fields, "Content_Length": len(block)}.items() if v is not None]
    return VERSION + "\r\n".join(named).encode() + END.encode() + block


def records_of(page: dict) -> Iterator[bytes]:
    """The records of one page: a revisit, or a response with the continuations it needs."""
    payload = page["payload"] or b""
    own = {"WARC_Record_ID": f"<urn:page:{page['page']}>", "WARC_Date": UNDATED,
           "WARC_Target_URI": page["url"] and " ".join(page["url"].split()),
           "WARC_Payload_Digest": f"sha1:{sha1_base32(payload)}", "Content_Type": "application/http; msgtype=response"}
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
    if page["refers_to"] is not None:
        yield record(head, WARC_Type="revisit", WARC_Profile=REVISIT, WARC_Refers_To=f"<urn:page:{page['refers_to']}>", **own)
        return
    block = head + chunked(payload)
    parts = [block[i : i + SEGMENT_BYTES] for i in range(0, len(block), SEGMENT_BYTES)]
    yield record(parts[0], WARC_Type="response", WARC_Segment_Number=1 if parts[1:] else None, **own)
    for number, part in enumerate(parts[1:], 2):
        yield record(part, WARC_Type="continuation", WARC_Record_ID=f"<urn:page:{page['page']}:{number}>", WARC_Date=UNDATED,
                     WARC_Segment_Origin_ID=own["WARC_Record_ID"], WARC_Segment_Number=number,
                     WARC_Segment_Total_Length=len(block) if number == len(parts) else None)


def format_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), 500):
            found = [r for page in batch.slice(start, 500).to_pylist() for r in records_of(page)]
            yield pa.record_batch([pa.array(found, pa.binary())], ["record"])


def write_archives(pages: DataFrame, path: str) -> None:
    """Writes pages (page_id, url, html) below `path`, each task its own compressed archive.

    Of pages with equal payloads the one with the largest id is a response and the others revisit it. A null html is an
    empty payload. Pages that share id and payload are all written alike. Other columns are ignored.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    keyed = pages.select(F.col("page_id"), "url", payload.alias("payload"), F.sha2(payload, 256).alias("content"))
    copies = keyed.groupBy("content").agg(F.max("page_id").alias("kept"), F.count("*").alias("n")).filter("n > 1")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("kept")) & F.col("n").isNotNull(), F.col("kept"))
    rows = keyed.join(copies, "content", "left").select(
        F.col("page_id").cast("string").alias("page"), "url", "payload", refers_to.cast("string").alias("refers_to"))
    rows.mapInArrow(format_records, "record binary").select(F.col("record").cast("string")).write.option(
        "lineSep", END).option("compression", "gzip").text(path)


def parsed(record: bytes) -> dict | None:
    """The fields of a record, or None if its block is not complete yet."""
    head, _, rest = record.partition(END.encode())
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n") if ": " in line)
    size = int(fields.get("Content-Length", -1))
    if size < 0 or len(rest) < size:
        return None
    if rest[size:] not in (END.encode(), b""):
        raise ValueError(f"{fields.get('WARC-Record-ID')}: what follows is no record of WARC 1.x")
    number, total = fields.get("WARC-Segment-Number"), fields.get("WARC-Segment-Total-Length")
    return dict(zip(FIELDS, (
        fields["WARC-Record-ID"], fields["WARC-Type"], fields.get("WARC-Refers-To"), fields.get("WARC-Payload-Digest"),
        fields.get("WARC-Segment-Origin-ID"), number and int(number), total and int(total), rest[:size])))


RECORD_SCHEMA = ("record_id string, type string, refers_to string, digest string, origin string, number int, total long, "
                 "block binary")
RECORD_TYPES = pa.schema([(n, t) for n, t in zip(FIELDS, (
    pa.string(), pa.string(), pa.string(), pa.string(), pa.string(), pa.int32(), pa.int64(), pa.binary()))])


def parse_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = b""
    for batch in batches:
        for start in range(0, len(batch), 500):
            found = []
            for piece in batch["value"].slice(start, 500).to_pylist():
                held = held + BEGIN + piece if held else piece
                if held and (fields := parsed(held)):
                    found.append(fields)
                    held = b""
            yield pa.RecordBatch.from_pylist(found, RECORD_TYPES)
    if held:
        raise ValueError("an archive ends inside a record")


def decode_payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins the segments of each response, checks their length and digest, and removes the framing."""
    for batch in batches:
        for start in range(0, len(batch), 500):
            rows = []
            for r in batch.slice(start, 500).to_pylist():
                block = b"".join(s["block"] for s in r["segments"])
                if r["total"] is not None and r["total"] != len(block) or [s["number"] for s in r["segments"]] != list(
                        range(1, len(r["segments"]) + 1)):
                    raise ValueError(f"{r['record_id']}: segments are missing")
                head, _, body = block.partition(END.encode())
                payload = unchunked(body) if r["type"] == "response" and b"transfer-encoding: chunked" in head.lower() else body
                if r["type"] == "response" and r["digest"] not in (None, f"sha1:{sha1_base32(payload)}"):
                    raise ValueError(f"{r['record_id']}: the payload does not have its digest")
                rows.append({"record_id": r["record_id"], "type": r["type"], "refers_to": r["refers_to"], "payload": payload})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                ("record_id", pa.string()), ("type", pa.string()), ("refers_to", pa.string()), ("payload", pa.binary())]))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The responses and revisits of archives: record_id, type, refers_to, payload (of a revisit: empty).

    Records may have any version 1.x. Only segmented ones are grouped. Missing segments, a wrong total length, a wrong digest
    or text between records raise an error.
    """
    records = spark.read.option("lineSep", BEGIN.decode()).text(path).select(
        F.col("value").cast("binary").alias("value")).mapInArrow(parse_records, RECORD_SCHEMA)
    segment = F.struct(F.coalesce("number", F.lit(1)).alias("number"), "block")
    whole = records.filter("number IS NULL").select(
        "record_id", "type", "refers_to", "digest", "total", F.array(segment).alias("segments"))
    origin = F.coalesce("origin", "record_id")
    joined = records.filter("number IS NOT NULL").groupBy(origin.alias("record_id")).agg(
        *(F.max(F.when(F.col("number") == 1, F.col(c))).alias(c) for c in ("type", "refers_to", "digest")),
        F.coalesce(F.max("total"), F.lit(-1)).alias("total"), F.array_sort(F.collect_list(segment)).alias("segments"))
    return whole.union(joined).mapInArrow(decode_payloads, "record_id string, type string, refers_to string, payload binary")


def run_archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archives the pages of `root` and lists what the archives hold."""
    path = work_dir(spark, "archives")
    write_archives(tables.read(spark, root, "pages"), path)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            payloads = batch["payload"].to_pylist()
            yield pa.record_batch(
                [batch["record_id"], batch["type"], batch["refers_to"], pa.array(map(len, payloads), pa.int64()),
                 pa.array(map(sha1_base32, payloads), pa.string())], ["record_id", "type", "refers_to", "bytes", "digest"])

    held = materialize(read_archives(spark, path).mapInArrow(
        digest, "record_id string, type string, refers_to string, bytes long, digest string"))
    response = held.filter("type = 'response'").select(
        F.col("record_id").alias("refers_to"), F.col("bytes").alias("full_bytes"), F.col("digest").alias("full_digest")).distinct()

    def page(name: str):
        return F.expr(f"try_cast(regexp_extract({name}, 'page:([^>]*)', 1) AS bigint)")

    return held.join(response, "refers_to", "left").select(
        page("record_id").alias("page_id"), F.coalesce("full_bytes", "bytes").alias("payload_bytes"),
        F.coalesce("full_digest", "digest").alias("payload_digest"), F.col("type").alias("record_type"),
        page("refers_to").alias("refers_to"))
