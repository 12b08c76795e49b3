"""Web archives (WARC 1.1): writing pages, and putting segmented records together.

Archives are gzipped text files that Spark writes and reads record by record.
Writing stores a payload once and cuts long records into segments. Reading
groups continuation records by the record they continue, orders them by segment
number, verifies the total length and decodes chunked transfer framing.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm.scratch import split_join

GAP = b"\r\n\r\n"
CHUNK_BYTES = 8192
RECORD_FIELDS = {
    "WARC-Record-ID": "record_id",
    "WARC-Type": "record_type",
    "WARC-Target-URI": "url",
    "WARC-Payload-Digest": "payload_digest",
    "WARC-Payload-Length": "payload_length",
    "WARC-Refers-To": "refers_to",
    "WARC-Segment-Origin-ID": "origin_id",
    "WARC-Segment-Number": "segment_number",
    "WARC-Segment-Total-Length": "total_length",
}
_RECORD = pa.schema([*((name, pa.string()) for name in RECORD_FIELDS.values()), ("block", pa.binary())])


def _one_line(value: str) -> str:
    return " ".join(value.split())


def _record(fields: dict[str, str | int | None], block: bytes) -> bytes:
    """A record without the empty lines that end it."""
    lines = [f"{name}: {_one_line(str(value))}" for name, value in fields.items() if value is not None]
    head = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return head.encode("utf-8", "surrogatepass") + GAP + block


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """``payload`` in chunked transfer framing."""
    parts = [payload[i : i + size] for i in range(0, len(payload), size)]
    return b"".join(b"%x\r\n%b\r\n" % (len(part), part) for part in parts) + b"0" + GAP


def unchunked(framed: bytes) -> bytes | None:
    """The payload of chunked transfer framing; None if the framing is broken."""
    parts, at = [], 0
    while (end := framed.find(b"\r\n", at)) >= 0:
        try:
            size = int(framed[at:end].split(b";")[0], 16)
        except ValueError:
            return None
        at = end + 2
        if size == 0:
            return b"".join(parts)
        parts.append(framed[at : at + size])
        at += size
        if len(parts[-1]) < size or framed[at : at + 2] != b"\r\n":
            return None
        at += 2
    return None


def page_records(
    name: str, url: str | None, payload: bytes, digest: str, refers_to: str | None, segment_bytes: int
) -> Iterator[bytes]:
    """The records of one page: a response in as many segments as needed, or a revisit."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked" + GAP
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<urn:page:{name}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": url,
        "Content-Type": "application/http; msgtype=response",
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Payload-Length": len(payload),
    }
    if refers_to:
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        yield _record(fields | {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": profile}, http)
        return
    block = http + chunked(payload)
    cuts = range(0, len(block), segment_bytes)
    if len(cuts) == 1:
        yield _record(fields, block)
        return
    yield _record(fields | {"WARC-Segment-Number": 1}, block[:segment_bytes])
    for number, at in enumerate(cuts[1:], start=2):
        more = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": f"<urn:page:{name}:{number}>",
            "WARC-Date": fields["WARC-Date"],
            "WARC-Segment-Origin-ID": fields["WARC-Record-ID"],
            "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": len(block) if at == cuts[-1] else None,
        }
        yield _record(more, block[at : at + segment_bytes])


def write_pages(
    pages: DataFrame,
    path: str,
    segment_bytes: int = 1 << 20,
    revisit_bytes: int = 100,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
) -> None:
    """Writes web pages as WARC files in the new folder ``path``.

    Of pages with equal payloads of at least ``revisit_bytes`` bytes the one with
    the least id is stored as response; the others become revisits that refer to
    it. Longer records are cut into segments of ``segment_bytes``. A null payload
    counts as empty, a null address is left out, and pages without an id are
    stored under the name ``none``. Ids should be unique. An empty table gives an
    archive without records.
    """
    rows = pages.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(url_column).alias("url"),
        F.coalesce(F.col(payload_column), F.lit("")).alias("payload"),
    ).withColumn("digest", F.sha2("payload", 256))
    stored = (
        rows.where(F.octet_length("payload") >= revisit_bytes)
        .groupBy("digest")
        .agg(F.min("id").alias("first"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*(batch.column(i) for i in range(5)), strict=True):
                number, url, payload, digest, first = (value.as_py() for value in row)
                refers = str(first) if first is not None and first != number else None
                name = "none" if number is None else str(number)
                found = list(page_records(name, url, payload, digest, refers, segment_bytes))
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], names=["value"])

    (
        split_join(rows, stored, "digest", "left")
        .select("id", "url", F.col("payload").cast("binary"), "digest", "first")
        .mapInArrow(records, "value binary")
        .select(F.col("value").cast("string"))
        .write.option("lineSep", GAP.decode())
        .option("compression", "gzip")
        .text(path)
    )


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records from the pieces of archive files, which come in their order.

    Spark splits the files at empty lines. The pieces are joined again with
    those lines, and each record is as long as its header says. What lies
    between records without a header of that kind is skipped.
    """
    file, data = None, bytearray()
    for batch in batches:
        found = []
        for name, piece in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            if name != file:
                file, data = name, bytearray()
            data += piece.as_py()
            data += GAP
            while (end := data.find(GAP)) >= 0:
                fields = {}
                for line in data[:end].decode("utf-8", "replace").split("\r\n"):
                    key, colon, value = line.partition(":")
                    if colon:
                        fields[key.strip().lower()] = value.strip()
                length = fields.get("content-length", "")
                if b"WARC/" not in data[:end] or not length.isdigit():
                    del data[: end + len(GAP)]
                    continue
                begin, stop = end + len(GAP), end + len(GAP) + int(length)
                if len(data) < stop + len(GAP):
                    break
                row = {column: fields.get(key.lower()) for key, column in RECORD_FIELDS.items()}
                found.append(row | {"block": bytes(data[begin:stop])})
                del data[: stop + len(GAP)]
        if found:
            yield pa.RecordBatch.from_pylist(found, schema=_RECORD)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of gzipped WARC files as they are stored, segments apart."""
    columns = ", ".join(f"{field.name} {'binary' if field.name == 'block' else 'string'}" for field in _RECORD)
    return (
        spark.read.option("lineSep", GAP.decode())
        .text(path)
        .select(F.col("_metadata.file_path"), F.col("value").cast("binary"))
        .mapInArrow(_parsed, columns)
    )


def reassembled(records: DataFrame) -> DataFrame:
    """One row for each whole record, its segments joined and its payload decoded.

    Segments are grouped by the record that they continue. Returns
    ``record_id``, ``record_type``, ``url``, ``payload_digest``,
    ``payload_length`` (both as the header states them), ``refers_to``,
    ``complete`` (all segments are there and have the stated total length) and
    ``payload`` (without HTTP header and transfer framing; null if incomplete,
    broken or a revisit). A segment that comes twice counts once, and so does a
    record. Records without an id are left out; no records give no rows.
    """
    number = F.coalesce(F.col("segment_number").try_cast("long"), F.lit(1)).alias("number")
    whole = (
        records.where("record_id is not null")
        .select(
            F.coalesce("origin_id", "record_id").alias("id"),
            F.when(F.col("origin_id").isNull(), F.struct("record_type", "url", "payload_digest", "payload_length", "refers_to")).alias("head"),
            F.col("total_length").try_cast("long").alias("total"),
            F.col("segment_number").isNotNull().alias("segmented"),
            F.struct(number, "block").alias("segment"),
        )
        .groupBy("id")
        .agg(
            F.first("head", ignorenulls=True).alias("head"),
            F.max("total").alias("total"),
            F.max("segmented").alias("segmented"),
            F.array_sort(F.collect_list("segment")).alias("segments"),
        )
    )

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            complete, payloads = [], []
            for row in batch.select(["head", "total", "segmented", "segments"]).to_pylist():
                parts = {part["number"]: part["block"] for part in row["segments"]}
                block = b"".join(parts.values())
                full = row["head"] is not None and (
                    not row["segmented"] or (list(parts) == list(range(1, len(parts) + 1)) and len(block) == row["total"])
                )
                complete.append(full)
                payloads.append(_payload(block) if full and row["head"]["record_type"] != "revisit" else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("head"), pa.array(complete, pa.bool_()), pa.array(payloads, pa.binary())],
                names=["record_id", "head", "complete", "payload"],
            )

    head = whole.schema["head"].dataType.simpleString()
    return whole.mapInArrow(join, f"record_id string, head {head}, complete boolean, payload binary").select(
        "record_id", "head.*", "complete", "payload"
    )


def _payload(block: bytes) -> bytes | None:
    head, gap, body = block.partition(GAP)
    if not gap or not head.startswith(b"HTTP/"):
        return block
    return unchunked(body) if b"transfer-encoding: chunked" in head.lower() else body
