"""Repeated text: remove every passage of 100 bytes or more that also starts earlier in the corpus.

All suffixes of all texts would have to be sorted to find the repeats. Most
need no sorting. Each 100-byte window is named by its smallest 32-byte hash, and
consecutive windows with the same such anchor form a segment. Equal windows
have equal anchors, so a segment whose anchor stands nowhere else holds no
repeat, and where all segments of an anchor are equal, all but the first are
repeats as a whole.

What is left are the edges of repeated passages. The suffixes that start at
their anchors, and those of the reversed text, go through a distributed merge
sort that yields the longest prefix each shares with any other
(:mod:`polarity.llm.suffixes`). That bounds how far a repeat can reach to
either side. The windows within the bounds are compared as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polarity.llm import arrays
from polarity.llm.storage import stored
from polarity.llm.suffixes import longest_shared
from polarity.session import read_table

WINDOW, ANCHOR = 100, 32
#: Segments or suffixes that a task gathers before it passes them on, and documents for each bucket.
GATHERED, BUCKET_DOCUMENTS = 1_000_000, 2000
_PLACE_BITS = 28

_SEGMENT = np.dtype([("anchor", "<u4"), ("content", "<u8"), ("start", "<u4"), ("windows", "u1"), ("offset", "u1"), ("doc", "<i8"), ("silent", "?")])


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours."""
    size, total = 1, values
    while size * 2 <= width:
        total = np.minimum(total[:-size], total[size:])
        size *= 2
    return np.minimum(total[:len(values) - width + 1], total[width - size:]) if width > size else total


def segments(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Row, start in the row, number of windows, place of the anchor, anchor hash and content hash of all segments."""
    none = np.empty(0, np.int64)
    if len(data) < WINDOW:
        return none, none, none, none, none.astype(np.uint64), none.astype(np.uint64)
    at = np.arange(len(data) - ANCHOR + 1)
    hashes = arrays.span_hashes(data, at, at + ANCHOR)
    # Hash and place in one number: the smallest hash, and the first place of it.
    least = _sliding_min((hashes >> np.uint64(_PLACE_BITS) << np.uint64(_PLACE_BITS)) | at.astype(np.uint64), WINDOW - ANCHOR + 1)
    anchor = (least & np.uint64((1 << _PLACE_BITS) - 1)).astype(np.int64)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    inside = row[:len(least)] == row[WINDOW - 1:]
    new = inside & np.append(True, (anchor[1:] != anchor[:-1]) | ~inside[:-1])
    starts = np.flatnonzero(new)
    stop = np.flatnonzero(inside & np.append((anchor[1:] != anchor[:-1]) | ~inside[1:], True)) + 1
    own = row[starts]
    return own, starts - offsets[own], stop - starts, anchor[starts] - starts, hashes[anchor[starts]], arrays.span_hashes(data, starts, stop + WINDOW - 1)


def _first_of(rows: np.ndarray, *by: str) -> np.ndarray:
    """For rows sorted by the fields ``by``: the number of the first row with the same values in them."""
    new = np.ones(len(rows), bool)
    new[1:] = np.any([rows[name][1:] != rows[name][:-1] for name in by], axis=0)
    return np.maximum.accumulate(np.where(new, np.arange(len(rows)), 0)) if len(new) else np.empty(0, np.int64)


def _packed(own: np.ndarray) -> bytes:
    """Segments byte by byte: all first bytes, then all second ones. The many small numbers then compress well."""
    return own.view(np.uint8).reshape(len(own), _SEGMENT.itemsize).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(_SEGMENT.itemsize, -1).T).view(_SEGMENT).ravel()


def _settle(own: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort segments and tell the repeats of a whole segment, the first ones, and which anchors have differing segments."""
    own = own[np.lexsort((own["start"], own["doc"], own["content"], own["anchor"]))]
    first = _first_of(own, "anchor", "content")
    # A row that stands in the input twice is no repeat of itself.
    repeat = (own["doc"] != own["doc"][first]) | (own["start"] != own["start"][first])
    anchor = _first_of(own, "anchor")
    last = np.append(anchor[1:] != anchor[:-1], True)[:len(own)]
    mixed = (own["content"][last] != own["content"][anchor[last]])[np.cumsum(np.append(0, last[:-1]))] if len(own) else np.empty(0, bool)
    return own, repeat, mixed


def _found(own: np.ndarray, repeat: np.ndarray, mixed: np.ndarray) -> dict[str, np.ndarray]:
    take = (repeat | mixed) & ~own["silent"]
    return {"doc_id": own["doc"][take], "start": own["start"][take].astype(np.int64), "windows": own["windows"][take].astype(np.int32),
            "offset": own["offset"][take].astype(np.int32), "open": ~repeat[take]}


def _repeated_segments(documents: DataFrame, buckets: int) -> DataFrame:
    """Segments that repeat as a whole, and those (``open``) whose windows have to be looked at."""
    schema = "bucket int, segments binary, doc_id long, start long, windows int, offset int, open boolean"
    names = [f.split()[0] for f in schema.split(", ")]

    def passed_on(parts: list[np.ndarray], places: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        own, bucket = np.concatenate(parts), np.concatenate(places)
        order = np.argsort(bucket, kind="stable")
        own, bucket = own[order], bucket[order]
        cut, rows, found = np.searchsorted(bucket, np.arange(buckets + 1)), [], []
        for k in range(buckets):
            settled, repeat, mixed = _settle(own[cut[k]:cut[k + 1]])
            found.append(_found(settled, repeat, mixed))
            # Where one anchor's segments differ, two that need no answer tell the others.
            start = _first_of(settled, "anchor")
            content = _first_of(settled, "anchor", "content")
            edge = np.append(start[1:] != start[:-1], True)[:len(settled)]
            last_content = content[edge][np.cumsum(np.append(0, edge[:-1]))] if len(settled) else content
            settled["silent"] = mixed
            rows.append(_packed(settled[np.where(mixed, (np.arange(len(settled)) == start) | (np.arange(len(settled)) == last_content), ~repeat)]))
        kinds = [pa.int32(), pa.binary(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.bool_()]
        yield pa.RecordBatch.from_arrays([pa.array(range(buckets), pa.int32()), pa.array(rows, pa.binary()), *(pa.nulls(buckets, k) for k in kinds[2:])], names)
        columns = [np.concatenate([f[n] for f in found]) for n in names[2:]]
        n = len(columns[0])
        yield pa.RecordBatch.from_arrays([*(pa.nulls(n, k) for k in kinds[:2]), *map(pa.array, columns)], names)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, places, size = [], [], 0
        for batch in arrays.slices(batches, "text"):
            row, start, windows, offset, anchor, content = segments(*arrays.text_bytes(batch.column("text")))
            own = np.zeros(len(row), _SEGMENT)
            own["anchor"], own["content"], own["start"], own["windows"], own["offset"] = anchor // np.uint64(buckets), content, start, windows, offset
            own["doc"] = batch.column("doc_id").to_numpy(zero_copy_only=False)[row]
            parts.append(own)
            places.append((anchor % np.uint64(buckets)).astype(np.int64))
            size += len(own)
            if size > GATHERED:
                yield from passed_on(parts, places)
                parts, places, size = [], [], 0
        if size:
            yield from passed_on(parts, places)

    def settled(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(_found(*_settle(np.concatenate([_unpacked(data) for data in group["segments"]]))))

    sent = stored(documents.mapInArrow(cut, schema), "segments")
    found = sent.filter("bucket is not null").select("bucket", "segments").groupBy("bucket").applyInPandas(settled, "doc_id long, start long, windows int, offset int, open boolean")
    return stored(found.unionByName(sent.filter("bucket is null").select(*names[2:])), "repeated-segments")


def _trim(row: dict, shared: int, backward: bool) -> dict | None:
    """Leave only the windows of a segment that the suffix at its anchor lets repeat."""
    if not backward:
        windows = min(row["windows"], row["offset"] + shared - WINDOW + 1)
        return {**row, "windows": windows, "text": row["text"][:windows + WINDOW - 1]} if windows > 0 else None
    skip = max(0, row["offset"] + ANCHOR - shared)
    if skip >= row["windows"]:
        return None
    return {**row, "start": row["start"] + skip, "windows": row["windows"] - skip, "offset": row["offset"] - skip, "text": row["text"][skip:]}


def _compressed(documents: DataFrame) -> DataFrame:
    """The documents as ``doc_id``, ``size`` (bytes of the text) and ``packed``, the compressed text: whole texts move less that way."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slices(batches, "text"):
            packed = [pa.compress(text.as_buffer(), "zstd", asbytes=True) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pc.binary_length(batch.column("text")).cast(pa.int64()), pa.array(packed, pa.binary())],
                                             ["doc_id", "size", "packed"])

    return documents.select("doc_id", "text").mapInArrow(pack, "doc_id long, size long, packed binary")


def _texts_of(documents: DataFrame, pieces: DataFrame) -> DataFrame:
    """The open segments with their text."""
    own = pieces.groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows", "offset")).alias("pieces"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slices(batches, "size"):
            rows = []
            for row in batch.to_pylist():
                data = pa.decompress(row["packed"], row["size"], "zstd", asbytes=True)
                rows += [(row["doc_id"], p["start"], p["windows"], p["offset"], data[p["start"]:p["start"] + p["windows"] + WINDOW - 1]) for p in row["pieces"]
                         if p["start"] + p["windows"] + WINDOW - 1 <= len(data)]
            columns = list(zip(*rows, strict=True)) or [()] * 5
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary()]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, map(list, columns), kinds)), ["doc_id", "start", "windows", "offset", "text"])

    return _compressed(documents).join(own, "doc_id").mapInArrow(cut, "doc_id long, start long, windows int, offset int, text binary")


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slices(batches, "text", 500_000):
        counts = batch.column("windows").to_numpy().astype(np.int64)
        data = np.frombuffer(b"".join(batch.column("text").to_pylist()), np.uint8)
        begins = np.cumsum(counts + WINDOW - 1) - (counts + WINDOW - 1)
        within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        at = np.repeat(begins, counts) + within
        columns = [arrays.span_hashes(data, at, at + WINDOW).view(np.int64), np.repeat(batch.column("doc_id").to_numpy(), counts), np.repeat(batch.column("start").to_numpy(), counts) + within]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["hash", "doc_id", "start"])


def _later(rows: DataFrame, by: str) -> DataFrame:
    """Rows that have an equal one before them: by smaller doc_id, then start."""
    first = rows.groupBy(by).agg(F.min(F.struct("doc_id", "start")).alias("first"), F.max(F.struct("doc_id", "start")).alias("last")).filter("first <> last")
    return rows.join(first.select(by, "first"), by).filter(F.struct("doc_id", "start") != F.col("first"))


def repeated_spans(documents: DataFrame) -> DataFrame:
    """Byte ranges (``doc_id``, ``start``, ``end``) that repeat an earlier passage. They overlap, and together cover all repeats.

    ``documents`` has ``doc_id`` (long) and ``text``, both without nulls.
    """
    count = documents.count()
    found = _repeated_segments(documents, count // BUCKET_DOCUMENTS + 16)
    pieces = stored(_texts_of(documents, found.filter("open")), "open-segments")
    ranges = count // BUCKET_DOCUMENTS + 16
    pieces = longest_shared(pieces, lambda r: r["text"][r["offset"]:], lambda r, n: _trim(r, n, False), ranges)
    pieces = longest_shared(stored(pieces, "open-segments"), lambda r: r["text"][:r["offset"] + ANCHOR][::-1], lambda r, n: _trim(r, n, True), ranges)
    pieces = stored(pieces.withColumn("content", F.xxhash64("text", F.lit(1))), "open-segments")
    # Equal pieces repeat as a whole. The first of each may hold windows that other pieces have earlier.
    firsts = (pieces.groupBy("content").agg(F.min(F.struct("doc_id", "start", "windows", "text")).alias("first")).select("first.*"))
    windows = firsts.mapInArrow(_windows, "hash long, doc_id long, start long")
    end = F.col("start") + F.col("windows") + WINDOW - 1
    spans = found.filter("not open").select("doc_id", "start", end.alias("end"))
    spans = spans.unionByName(_later(pieces, "content").select("doc_id", "start", end.alias("end")))
    return spans.unionByName(_later(windows, "hash").select("doc_id", "start", (F.col("start") + WINDOW).alias("end")))


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Texts without the bytes that repeat an earlier passage of 100 bytes or more.

    ``documents`` has ``doc_id`` (long) and ``text``. Earlier is a smaller
    doc_id, or an earlier start in the same text; passages are compared as the
    texts are given. Returns ``doc_id``, ``n_bytes``, ``kept`` (the remaining
    bytes; a cut may fall into a character) and ``removed`` (start and end of
    each removed run). Null texts are empty. Rows with a null doc_id are
    returned whole and remove nothing. An id stands for one text: rows that
    share both are treated alike, and where texts differ under one id, what is
    a repeat in one of them is removed from all.
    """
    documents = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    spans = repeated_spans(documents.filter("doc_id is not null"))
    # A document's spans are joined within each task first, so a long text full of repeats stays small.
    own = spans.groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    run = pa.struct([("start", pa.int64()), ("end", pa.int64())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slices(batches, "size"):
            kept, removed = [], []
            for size, packed, spans in zip(batch.column("size").to_pylist(), batch.column("packed").to_pylist(), batch.column("spans"), strict=True):
                data, at, runs = pa.decompress(packed, size, "zstd", asbytes=True), 0, []
                if spans.is_valid:
                    order = np.sort(np.array([(s["start"], s["end"]) for s in spans.as_py()], [("start", int), ("end", int)]))
                    for start, end in order.tolist():
                        if runs and start <= runs[-1][1]:
                            runs[-1][1] = max(runs[-1][1], end)
                        else:
                            runs.append([start, end])
                runs = [(a, min(b, len(data))) for a, b in runs if a < len(data)]
                parts = []
                for start, end in runs:
                    parts.append(data[at:start])
                    at = end
                kept.append(b"".join(parts) + data[at:])
                removed.append([{"start": a, "end": b} for a, b in runs])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("size"), pa.array(kept, pa.binary()), pa.array(removed, pa.list_(run))], ["doc_id", "n_bytes", "kept", "removed"])

    return _compressed(documents).join(own, "doc_id", "left").select("doc_id", "size", "packed", "spans").mapInArrow(
        cut, "doc_id long, n_bytes long, kept binary, removed array<struct<start:long,end:long>>")


def without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats earlier text, and a digest of what remains."""
    cut = remove_repeats(read_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
