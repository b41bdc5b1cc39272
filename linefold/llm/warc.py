"""Write web pages as WARC archives and read them back, in records of bounded size.

An archive is a folder of WARC/1.1 files. A payload longer than a segment is
stored the way the standard provides: a first record and numbered `continuation`
records, here rows of record id and segment number. So neither writing nor
reading needs a whole long record in memory, and the digest of the full payload
is taken segment by segment.

Spark's text reader finds the records by the bytes between two of them. A payload
that holds these bytes itself is cut into two segments there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linefold.llm.store import stored

SEGMENT_BYTES = 1 << 20
#: Payloads shorter than this are stored again rather than referred to.
LEAST_REVISIT = 100

_VERSION = "WARC/1.1\r\n"
_END = "\r\n\r\n"
SEPARATOR = _END + _VERSION
_NAME = "urn:page:"
#: What a revisit promises: the payload is that of the record it refers to.
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digests(pages: DataFrame) -> DataFrame:
    """page_id, url, payload (UTF-8 bytes; a null html is empty), its length and SHA-256."""
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    return pages.select("page_id", "url", payload.alias("payload")).select(
        "*", F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha2("payload", 256).alias("payload_digest")
    )


def with_revisits(pages: DataFrame) -> DataFrame:
    """Adds refers_to to payload_digests: the smallest page_id with the same payload, if that is another page.

    Only payloads that occur more than once are joined back, so pages without
    copies don't wait for them. Rows that repeat the smallest page_id are all
    responses.
    """
    digests = payload_digests(pages)
    firsts = stored(
        digests.where(F.col("payload_bytes") >= LEAST_REVISIT)
        .groupBy("payload_digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
        .where("copies > 1")
        .select("payload_digest", "first"),
        "repeated_payloads",
    )
    return digests.join(firsts, "payload_digest", "left").select(*digests.columns, F.when(F.col("first") < F.col("page_id"), F.col("first")).alias("refers_to"))


def segments(pages: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """The chunk table: record_id, url, refers_to, number (from 1), of the segments of each payload, and its length and digest.

    A revisit has one empty segment.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                fields = [column[row].as_py() for column in batch.columns]
                payload = memoryview(fields.pop())
                for number, (start, end) in enumerate(_cuts(payload.obj, segment_bytes), 1):
                    values = [*fields, number, end == len(payload), bytes(payload[start:end])]
                    yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, schema, strict=True)], schema=schema)

    rows = with_revisits(pages)
    rows = rows.select(
        F.col("page_id").cast("long").alias("record_id"), F.col("url").cast("string"), F.col("refers_to").cast("long"),
        "payload_bytes", "payload_digest", F.when(F.col("refers_to").isNull(), F.col("payload")).otherwise(F.lit(b"")).alias("payload"),
    )
    short = (F.octet_length("payload") <= segment_bytes) & ~F.contains("payload", F.lit(SEPARATOR.encode())) & ~F.startswith("payload", F.lit(_VERSION.encode()))
    whole = rows.where(short).select(*rows.columns[:-1], F.lit(1).alias("number"), F.lit(True).alias("last"), "payload")
    names = {"record_id": pa.int64(), "url": pa.string(), "refers_to": pa.int64(), "payload_bytes": pa.int64(), "payload_digest": pa.string(), "number": pa.int32(), "last": pa.bool_(), "payload": pa.binary()}
    schema = pa.schema(list(names.items()))
    return whole.union(rows.where(~short).mapInArrow(cut, whole.schema))


def _cuts(payload: bytes, size: int) -> Iterator[tuple[int, int]]:
    """Bounds of segments of at most size bytes, none of which completes a separator, not even with the end of its header."""
    start, separator = 0, SEPARATOR.encode()
    while True:
        end = min(start + size, len(payload))
        if payload.startswith(separator[len(_END) :], start):
            end = start + 2
        elif (found := payload.find(separator, start, end)) >= 0:
            end = found + len(_END) + 2
        yield start, end
        if end == len(payload):
            return
        start = end


def write_archive(chunks: DataFrame, path: str) -> None:
    """Write the chunk table as WARC files below path, dated with the time of writing."""
    now = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    first, revisit = F.col("number") == 1, F.col("refers_to").isNotNull()
    name = lambda key: F.concat(F.lit(f"<{_NAME}"), F.coalesce(F.col(key).cast("string"), F.lit("")), F.lit(">"))
    kind = F.when(~first, "continuation").when(revisit, "revisit").otherwise("response")
    segmented = ~first | ~F.col("last")
    header = F.concat_ws(
        "\r\n",
        _field("WARC-Type", kind),
        _field("WARC-Record-ID", F.when(first, name("record_id")).otherwise(F.concat(F.lit(f"<{_NAME}"), F.col("record_id"), F.lit("#"), F.col("number"), F.lit(">")))),
        _field("WARC-Date", now),
        F.when(F.col("url").isNotNull(), _field("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", ""))),
        F.when(revisit, _field("WARC-Profile", F.lit(_SAME_PAYLOAD))),
        F.when(revisit, _field("WARC-Refers-To", name("refers_to"))),
        F.when(segmented, _field("WARC-Segment-Number", F.col("number"))),
        F.when(~first, _field("WARC-Segment-Origin-ID", name("record_id"))),
        F.when(segmented & F.col("last"), _field("WARC-Segment-Total-Length", F.col("payload_bytes"))),
        F.when(first, _field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("payload_digest")))),
        _field("X-Payload-Digest", F.concat(F.lit("sha256:"), F.col("payload_digest"))),
        _field("X-Payload-Length", F.col("payload_bytes")),
        _field("Content-Length", F.octet_length("payload")),
    )
    record = F.concat(F.lit(_VERSION.encode()), header.cast("binary"), F.lit(_END.encode()), F.col("payload"))
    chunks.select(record.cast("string").alias("value")).write.option("lineSep", _END).text(path)


def _field(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}: "), value.cast("string"))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records of an archive, one row per segment.

    record_id, number (null if the payload is in one record), record_type,
    refers_to, payload_bytes and payload_digest as the header states them for the
    full payload, and the payload of the segment.
    """
    lines = spark.read.option("lineSep", SEPARATOR).text(path)
    records = lines.select(F.col("value").cast("binary").alias("record"), F.substring_index("value", _END, 1).alias("header"))
    value = lambda field, pattern: F.regexp_extract("header", rf"(?md)^{field}: {pattern}\r?$", 1)
    number = lambda field, pattern=r"(\d+)": value(field, pattern).try_cast("long")
    page = lambda field: number(field, rf"<{_NAME}(-?\d+)>")
    return records.select(
        F.coalesce(page("WARC-Segment-Origin-ID"), page("WARC-Record-ID")).alias("record_id"),
        number("WARC-Segment-Number").alias("number"),
        value("WARC-Type", r"(\w+)").alias("record_type"),
        page("WARC-Refers-To").alias("refers_to"),
        number("X-Payload-Length").alias("payload_bytes"),
        value("X-Payload-Digest", r"sha256:(\w+)").alias("payload_digest"),
        F.substring("record", F.octet_length("header") + len(_END) + 1, number("Content-Length").cast("int")).alias("payload"),
    )


def payloads(records: DataFrame) -> DataFrame:
    """One row per stored page: record_id, record_type, refers_to, and the payload's length and digest as read.

    The digest of a segmented payload is carried from segment to segment, in
    their order; one in a single record is digested where it is read. A revisit
    has the length and digest that its header states.
    """
    segmented = F.col("number").isNotNull()
    revisit = F.col("record_type") == "revisit"
    whole = records.where(~segmented).select(
        "record_id", "record_type", "refers_to",
        F.when(revisit, F.col("payload_bytes")).otherwise(F.octet_length("payload").cast("long")).alias("payload_bytes"),
        F.when(revisit, F.col("payload_digest")).otherwise(F.sha2("payload", 256)).alias("payload_digest"),
    )
    parts = records.where(segmented).select("record_id", "payload_digest", "number", "payload")
    ordered = parts.repartition("record_id", "payload_digest").sortWithinPartitions("record_id", "payload_digest", "number")
    return whole.union(ordered.mapInArrow(_digest, whole.schema))


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Length and digest of each payload from its segments in order; equal pages have each segment several times."""
    key, number, copies, size, digest = None, 0, 0, 0, hashlib.sha256()

    def finished() -> Iterator[pa.RecordBatch]:
        if copies:
            row = {"record_id": key[0], "record_type": "response", "refers_to": None, "payload_bytes": size, "payload_digest": digest.hexdigest()}
            yield pa.RecordBatch.from_pylist([row] * copies, pa.schema(_PAYLOADS))

    for batch in batches:
        for record_id, stated, at, payload in zip(*batch.columns, strict=True):
            if key != (record_id.as_py(), stated.as_py()):
                yield from finished()
                key, number, copies, size, digest = (record_id.as_py(), stated.as_py()), 0, 0, 0, hashlib.sha256()
            copies += at.as_py() == 1
            if at.as_py() != number:
                number = at.as_py()
                size += len(payload.as_buffer())
                digest.update(payload.as_buffer())
    yield from finished()


_PAYLOADS = [("record_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())]
