"""WARC archives: write pages as records, read archives back and put segmented records together.

Archives are gzip files below a folder of the cluster's shared storage. Spark
writes and commits them as text whose line separator is the one between WARC
records, so a failed task leaves no half archive behind. Long records are
written in segments. Reading groups the segments by the record they continue,
orders them by number, checks the total length and decodes chunked transfer
framing.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polarity.llm import arrays
from polarity.session import new_run_dir, read_table

#: Characters of a record's block in each segment and of a payload in each chunk.
SEGMENT_CHARS, CHUNK_CHARS = 32_768, 8_192
#: Payloads of fewer bytes are always written in full.
REVISIT_BYTES = 100
#: Most records in one archive file; a file is read by one task.
FILE_RECORDS = 2000

_RECORD_END = "\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record(kind: str, block: str, fields: list[tuple[str, object]]) -> str:
    head = [("WARC-Type", kind), ("WARC-Date", "1970-01-01T00:00:00Z"), *fields, ("Content-Length", len(block.encode()))]
    return "WARC/1.1\r\n" + "\r\n".join(f"{k}: {v}" for k, v in head if v is not None) + _RECORD_END + block


def page_records(record_id: str, page_id: int | None, url: str | None, payload: str, size: int, digest: str, original: int | None) -> Iterator[str]:
    """The WARC records of one page, each without its end: one, or a first and its continuations."""
    url = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url) if url else None
    common = [("WARC-Record-ID", f"<urn:page:{record_id}>"), ("WARC-Target-URI", url), ("Page-ID", page_id),
              ("WARC-Payload-Digest", f"sha256:{digest}"), ("Content-Type", "application/http; msgtype=response")]
    head = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if original is not None:
        yield _record("revisit", f"{head}Content-Length: {size}{_RECORD_END}",
                      [*common, ("WARC-Profile", _PROFILE), ("Refers-To-Page-ID", original)])
        return
    if len(payload) > CHUNK_CHARS:
        pieces = [payload[k:k + CHUNK_CHARS] for k in range(0, len(payload), CHUNK_CHARS)]
        block = f"{head}Transfer-Encoding: chunked{_RECORD_END}" + "".join(f"{len(p.encode()):x}\r\n{p}\r\n" for p in pieces) + "0" + _RECORD_END
    else:
        block = f"{head}Content-Length: {size}{_RECORD_END}{payload}"
    segments = [block[k:k + SEGMENT_CHARS] for k in range(0, len(block), SEGMENT_CHARS)]
    if len(segments) == 1:
        yield _record("response", block, common)
        return
    yield _record("response", segments[0], [*common, ("WARC-Segment-Number", 1)])
    for number, segment in enumerate(segments[1:], 2):
        total = len(block.encode()) if number == len(segments) else None
        yield _record("continuation", segment, [("WARC-Record-ID", f"<urn:page:{record_id}:{number}>"), ("WARC-Segment-Origin-ID", f"<urn:page:{record_id}>"),
                                                ("WARC-Segment-Number", number), ("WARC-Segment-Total-Length", total)])


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write ``page_id``, ``url`` and ``html`` as WARC archives into a new folder.

    Of pages with equal payloads of at least ``REVISIT_BYTES`` bytes, the one
    with the smallest page_id is written in full (each of its rows, if the id
    repeats), the others as revisits of it. A null payload is empty; null ids
    and URLs leave their fields out. Each row gives one record.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", payload.alias("html"), F.octet_length(payload).cast("long").alias("size"),
                         F.sha2(payload.cast("binary"), 256).alias("digest"))
    repeated = (pages.filter(F.col("size") >= REVISIT_BYTES).groupBy("digest")
                .agg(F.min("page_id").alias("original"), F.count("*").alias("n")).filter("n > 1").drop("n"))
    pages = (pages.join(repeated, "digest", "left")
             .withColumn("original", F.when(F.col("page_id").eqNullSafe(F.col("original")), None).otherwise(F.col("original")))
             .withColumn("html", F.when(F.col("original").isNull(), F.col("html")).otherwise("")))

    def recorded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Ids only tie the segments of a record together. One task writes them all, so a running number is enough.
        task, number = uuid.uuid4().hex, 0
        for batch in arrays.slices(batches, "html"):
            records = []
            for row in batch.to_pylist():
                number += 1
                records += page_records(f"{task}-{number}", row["page_id"], row["url"], row["html"], row["size"], row["digest"], row["original"])
            yield pa.RecordBatch.from_arrays([pa.array(records, pa.string())], ["value"])

    (pages.mapInArrow(recorded, "value string").write.option("lineSep", _RECORD_END).option("compression", "gzip")
     .option("maxRecordsPerFile", FILE_RECORDS).text(folder))


def parse_archive(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Fields and block of each record of an archive: plain, or gzip with any number of members."""
    parts = []
    while data[:2] == b"\x1f\x8b":
        member = zlib.decompressobj(31)
        parts.append(member.decompress(data))
        data = member.unused_data
    data, at = b"".join(parts) if parts else data, 0
    while (at := data.find(b"WARC/", at)) >= 0:
        head = data.index(b"\r\n\r\n", at)
        fields = dict(line.split(": ", 1) for line in data[at:head].decode().split("\r\n")[1:])
        end = head + 4 + int(fields["Content-Length"])
        yield fields, data[head + 4:end]
        at = end


def http_payload(block: bytes) -> tuple[bytes | None, int]:
    """Payload of an HTTP response without its transfer framing, and the length its head promises (-1: none).

    None stands for a chunked payload with broken or missing chunks.
    """
    head, _, body = block.partition(b"\r\n\r\n")
    length = re.search(rb"\r\nContent-Length: (\d+)", head)
    if b"\r\nTransfer-Encoding: chunked" not in head:
        return body, int(length[1]) if length else -1
    parts, at = [], 0
    while True:
        line = re.compile(rb"([0-9a-fA-F]+)(?:;[^\r]*)?\r\n").match(body, at)
        if not line:
            return None, -1
        size = int(line[1], 16)
        if not size:
            return b"".join(parts), -1
        at = line.end() + size + 2
        if body[at - 2:at] != b"\r\n":
            return None, -1
        parts.append(body[line.end():at - 2])


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archives in a folder, segmented ones put together again.

    Columns: page_id, url, record_type, refers_to, digest (as recorded),
    payload, payload_bytes (of a revisit: the recorded length of the payload it
    stands for) and intact. A record with missing, repeated or wrongly sized
    segments or chunks is returned with ``intact`` false.
    """
    fields = "record string, number int, total long, page_id long, url string, record_type string, refers_to long, digest string, block binary"
    names = [f.split()[0] for f in fields.split(", ")]
    kinds = [pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary()]
    whole = lambda text: None if text is None else int(text)

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows, size = [], 0
                for head, block in parse_archive(content.as_py()):
                    rows.append((head.get("WARC-Segment-Origin-ID", head["WARC-Record-ID"]), whole(head.get("WARC-Segment-Number")),
                                 whole(head.get("WARC-Segment-Total-Length")), whole(head.get("Page-ID")), head.get("WARC-Target-URI"),
                                 head["WARC-Type"], whole(head.get("Refers-To-Page-ID")), head.get("WARC-Payload-Digest", "").removeprefix("sha256:"), block))
                    size += len(block)
                    if size > 4_000_000:
                        yield pa.RecordBatch.from_arrays(list(map(pa.array, map(list, zip(*rows, strict=True)), kinds)), names)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, map(list, zip(*rows, strict=True)), kinds)), names)

    archives = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("content")
    records = archives.mapInArrow(parsed, fields)
    first = lambda name: F.max(F.when(F.col("number") == 1, F.col(name))).alias(name)
    joined = (records.filter("number is not null").groupBy("record")
              .agg(F.sort_array(F.collect_list(F.struct("number", "block"))).alias("parts"), F.max("total").alias("total"),
                   *[first(n) for n in names[3:-1]])
              .withColumn("block", F.aggregate("parts", F.lit(b""), lambda all_, part: F.concat(all_, part["block"])))
              .withColumn("complete", F.coalesce((F.octet_length("block") == F.col("total"))
                                                 & (F.transform("parts", lambda p: p["number"]) == F.sequence(F.lit(1), F.size("parts"))), F.lit(False))))
    columns = [*names[3:], "complete"]
    records = records.filter("number is null").withColumn("complete", F.lit(True)).select(columns).unionByName(joined.select(columns))

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            payloads, sizes, intact = [], [], []
            for kind, block, complete in zip(*(batch.column(n).to_pylist() for n in ("record_type", "block", "complete")), strict=True):
                payload, promised = http_payload(block)
                revisit = kind == "revisit"
                payloads.append(None if revisit else payload)
                sizes.append(promised if revisit else len(payload or b""))
                intact.append(complete and payload is not None and (revisit or promised in (-1, len(payload))))
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names[3:-1]), pa.array(payloads, pa.binary()), pa.array(sizes, pa.int64()), pa.array(intact)],
                                             [*names[3:-1], "payload", "payload_bytes", "intact"])

    return records.mapInArrow(decoded, ", ".join(fields.split(", ")[3:-1]) + ", payload binary, payload_bytes long, intact boolean")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read these back and return what became of each page."""
    folder = new_run_dir(spark, "warc")
    write_archives(read_table(spark, tables_dir, "pages"), folder)
    digest = F.when(F.col("record_type") == "revisit", F.col("digest")).otherwise(F.sha2("payload", 256))
    return read_archives(spark, folder).select(
        "page_id", "payload_bytes", digest.alias("payload_digest"), "record_type", "refers_to",
        (F.col("intact") & (digest == F.col("digest"))).alias("intact"))
