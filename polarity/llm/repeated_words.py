"""Repeated word passages: remove every run of 13 words that also stands in an earlier document.

Not every place of a text is indexed. Hashes are taken of seven words, and only
at places whose number modulo 7 is 0, 1 or 3. These numbers form a difference
cover: every difference modulo 7 is one between two of them. So two equal
passages of 13 words, wherever they start, have at least one such anchor at the
same distance from their start.

From a shared anchor a match is extended by up to six words to either side.
That is decided by a second hash, of the anchor with these neighbours. Where it
agrees, all passages around the anchor are equal. Where it differs, the anchor
lies near the edge of a match, and only there passages are compared one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polarity.llm import arrays
from polarity.llm.storage import stored
from polarity.session import read_table

WORDS = 13
PERIOD, COVER = 7, (0, 1, 3)
ANCHOR = WORDS - PERIOD + 1
#: Records that a task gathers before it passes them on, and bytes of text for each bucket of the exchange.
GATHERED, BUCKET_BYTES = 1_000_000, 16_000_000

_RECORD = np.dtype([("key", "<u8"), ("content", "<u8"), ("doc", "<i8"), ("place", "<i8"), ("silent", "?")])
_RUN = np.dtype([("doc", "<i8"), ("start", "<i8"), ("stop", "<i8"), ("open", "?")])


def _range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each range of word hashes, from one running sum."""
    up, down = arrays.powers(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=total[1:])
    return arrays.mix((total[ends] - total[starts]) * down[starts])


def _word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and the first word of each row (one entry more than rows)."""
    data, offsets = arrays.text_bytes(column)
    starts, ends, rows = arrays.words(data, offsets)
    return arrays.span_hashes(data, starts, ends), rows


def _anchors(batch: pa.RecordBatch) -> np.ndarray:
    """A record for each anchor: hashed alone as the key, and with its neighbours as the content."""
    values, rows = _word_hashes(batch.column("text"))
    row = np.repeat(np.arange(len(batch)), np.diff(rows))
    place = np.arange(len(values)) - rows[row]
    at = np.flatnonzero(np.isin(place % PERIOD, COVER) & (np.arange(len(values)) + ANCHOR <= rows[row + 1]) & (np.diff(rows)[row] >= WORDS))
    first, last = np.maximum(at - PERIOD + 1, rows[row[at]]), np.minimum(at + WORDS, rows[row[at] + 1])
    own = np.zeros(len(at), _RECORD)
    own["key"] = _range_hashes(values, at, at + ANCHOR)
    # Passages count as cut off where the text begins or ends: there are fewer around such an anchor.
    own["content"] = arrays.mix(_range_hashes(values, first, last) + ((at - first) * WORDS + last - at).astype(np.uint64))
    own["doc"], own["place"] = batch.column("doc_id").to_numpy()[row[at]], place[at]
    return own


def _passages(batch: pa.RecordBatch) -> np.ndarray:
    """A record for each passage of 13 words that starts in one of the row's ``runs``."""
    values, rows = _word_hashes(batch.column("text"))
    number = np.repeat(np.arange(len(batch)), np.diff(batch.column("runs").offsets.to_numpy()))
    runs = batch.column("runs").flatten()
    start, stop = (runs.field(name).to_numpy() for name in ("start", "stop"))
    # Runs can begin before the text or reach beyond its last passage; they can also overlap.
    wanted = np.zeros(len(values) + 1, np.int64)
    first, last = rows[number], np.maximum(rows[number + 1] - WORDS + 1, rows[number])
    np.add.at(wanted, np.clip(first + start, first, last), 1)
    np.add.at(wanted, np.clip(first + stop, first, last), -1)
    at = np.flatnonzero(np.cumsum(wanted)[:-1] > 0)
    row = np.searchsorted(rows, at, side="right") - 1
    own = np.zeros(len(at), _RECORD)
    own["key"] = own["content"] = _range_hashes(values, at, at + WORDS)
    own["doc"], own["place"] = batch.column("doc_id").to_numpy()[row], at - rows[row]
    return own


def _settle(own: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort records; tell those whose content stands in an earlier document, and those whose key has several contents."""
    own = own[np.lexsort((own["doc"], own["content"], own["key"]))]
    if not len(own):
        return own, np.empty(0, bool), np.empty(0, bool)
    new_key = np.append(True, own["key"][1:] != own["key"][:-1])
    new_content = new_key | np.append(True, own["content"][1:] != own["content"][:-1])
    repeat = own["doc"] > own["doc"][np.maximum.accumulate(np.where(new_content, np.arange(len(own)), 0))]
    group, starts = np.cumsum(new_key) - 1, np.flatnonzero(new_key)
    several = np.add.reduceat(new_content, starts, dtype=np.int64) > 1
    # Within one document there is nothing to remove. A silent record speaks for several documents.
    apart = (np.minimum.reduceat(own["doc"], starts) < np.maximum.reduceat(own["doc"], starts)) | np.logical_or.reduceat(own["silent"], starts)
    return own, repeat, (several & apart)[group]


def _runs(own: np.ndarray, before: int, after: int, is_open: bool) -> np.ndarray:
    """The ranges around the places of records, joined where they touch."""
    own = own[np.lexsort((own["place"], own["doc"]))]
    start, stop = own["place"] - before, own["place"] + after
    new = np.append(True, (own["doc"][1:] != own["doc"][:-1]) | (start[1:] > stop[:-1]))[:len(own)]
    runs = np.zeros(np.count_nonzero(new), _RUN)
    runs["doc"], runs["start"], runs["stop"], runs["open"] = own["doc"][new], start[new], stop[np.append(new[1:], True)[:len(own)]], is_open
    return runs


def _found(own: np.ndarray, repeat: np.ndarray, mixed: np.ndarray, reach: tuple[int, int]) -> np.ndarray:
    """Words to remove, and (``open``) starts of passages that have to be compared one by one."""
    return np.concatenate([_runs(own[repeat & ~own["silent"]], *reach, False), _runs(own[mixed & ~repeat & ~own["silent"]], PERIOD - 1, 1, True)])


def _packed(own: np.ndarray) -> bytes:
    """Records byte by byte: all first bytes, then all second ones. Small and sorted numbers then compress well."""
    return own.view(np.uint8).reshape(len(own), own.dtype.itemsize).T.tobytes()


def _unpacked(parts: pd.Series, kind: np.dtype) -> np.ndarray:
    return np.concatenate([np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(kind.itemsize, -1).T).view(kind).ravel() for data in parts])


def _repeats(rows: DataFrame, records: Callable[[pa.RecordBatch], np.ndarray], reach: tuple[int, int], buckets: int) -> DataFrame:
    """Runs (``doc_id``, ``start``, ``stop``, ``open``) around the records whose content stands in an earlier document.

    Tasks settle what they can among their own records. Of a content they pass
    on its first document only; of a key with several contents, two records
    that tell the others. So a passage found everywhere stays small.
    """

    def passed_on(parts: list[np.ndarray]) -> pa.RecordBatch:
        own, repeat, mixed = _settle(np.concatenate(parts))
        found = _found(own, repeat, mixed, reach)
        first = np.append(True, own["key"][1:] != own["key"][:-1])[:len(own)]
        last = np.append(first[1:], True)[:len(own)]
        own["silent"] = mixed
        own = own[np.where(mixed, first | last, ~repeat)]
        bucket = ((own["key"] >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int32)  # in order, as the keys are
        filled, cuts = np.unique(bucket, return_index=True)
        columns = [pa.array(filled), pa.array([_packed(part) for part in np.split(own, cuts[1:])], pa.binary()),
                   pa.array([_packed(part) for part in np.array_split(found, len(filled))], pa.binary())]
        return pa.RecordBatch.from_arrays(columns, ["bucket", "records", "found"])

    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in arrays.slices(batches, "text"):
            parts.append(records(batch))
            size += len(parts[-1])
            if size > GATHERED:
                yield passed_on(parts)
                parts, size = [], 0
        if size:
            yield passed_on(parts)

    def settled(group: pd.DataFrame) -> pd.DataFrame:
        runs = np.concatenate([_unpacked(group["found"], _RUN), _found(*_settle(_unpacked(group["records"], _RECORD)), reach)])
        return pd.DataFrame({"doc_id": runs["doc"], "start": runs["start"], "stop": runs["stop"], "open": runs["open"]})

    return (rows.mapInArrow(gathered, "bucket int, records binary, found binary").groupBy("bucket")
            .applyInPandas(settled, "doc_id long, start long, stop long, open boolean"))


def _by_document(runs: DataFrame) -> DataFrame:
    return runs.groupBy("doc_id").agg(F.collect_set(F.struct("start", "stop")).alias("runs"))


def repeated_runs(documents: DataFrame) -> DataFrame:
    """Ranges of words (``doc_id``, ``start``, ``stop``) to remove. They overlap and can reach beyond the text.

    ``documents`` has ``doc_id`` (long) and ``text``, both without nulls.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = size // BUCKET_BYTES + 16
    found = stored(_repeats(documents, _anchors, (PERIOD - 1, WORDS), buckets), "shared-anchors")
    edges = documents.join(_by_document(found.filter("open")), "doc_id")
    return found.filter("not open").unionByName(_repeats(edges, _passages, (0, WORDS), buckets)).drop("open")


def remove_repeated_words(documents: DataFrame) -> DataFrame:
    """Texts without the words of 13-word passages that also stand in an earlier document.

    ``documents`` has ``doc_id`` (long) and ``text``. Earlier is a smaller
    doc_id; repeats within one document stay. Words are separated by ASCII
    white space and compared as they are. Passages are judged as the texts are
    given, not on what is left of them. Returns ``doc_id``, ``n_words``,
    ``kept`` (the remaining words, joined by spaces) and ``n_removed``.

    Null texts are empty. Rows with a null doc_id are returned whole and remove
    nothing. An id stands for one text: rows that share both are treated alike,
    and where texts differ under one id, what is removed from one of them goes
    from the same places of the others.
    """
    documents = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    runs = _by_document(repeated_runs(documents.filter("doc_id is not null")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slices(batches, "text"):
            total, kept, left = [], [], []
            for text, runs in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("runs").to_pylist(), strict=True):
                words, at, parts = text.split(), 0, []
                for run in sorted(runs or (), key=lambda r: r["start"]):
                    parts += words[at:max(run["start"], at)]
                    at = max(at, run["stop"])
                parts += words[at:]
                total.append(len(words))
                left.append(len(words) - len(parts))
                kept.append(b" ".join(parts))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(total, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(left, pa.int64())],
                                             ["doc_id", "n_words", "kept", "n_removed"])

    return documents.join(runs, "doc_id", "left").mapInArrow(cut, "doc_id long, n_words long, kept string, n_removed long")


def without_repeated_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document stand in earlier ones, and a digest of the others."""
    cut = remove_repeated_words(read_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
