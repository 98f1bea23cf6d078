"""Near duplicates: an exact Jaccard join of five-word shingle sets by universe partition.

Sets of like size share a partition of the universe of shingles into segments.
Similar sets differ in so few shingles that they agree in many segments. So
each set is indexed by its parts in the segments, but for the most frequent
ones: a pair agrees in more segments than either set leaves out, so the rarest
part that both hold is indexed for both. Parts that no other set holds are left
out as well. Candidates are verified on the sets themselves.

Before that, sets that can't have a partner are set aside. A partner shares at
least three quarters of a set's shingles. In a fixed part of the universe a
partnered set therefore has few shingles that no other set holds, and a
set with more of them is done.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polarity.llm import arrays
from polarity.llm.graph import components
from polarity.llm.storage import stored
from polarity.session import cut_lineage, read_table

#: Two sets link when 100 * shared >= PERCENT * all.
PERCENT = 75
#: Part of the universe in which shingles without a second holder are counted.
SHARE = 0.4
#: Documents for each bucket of that count, and shingles gathered before a task passes them on.
BUCKET_DOCUMENTS, GATHERED = 8000, 1_000_000
#: Shingles in a segment, on average over the largest sets of a band.
SEGMENT_SHINGLES = 2
#: Words of 64 cells in which two sets are compared before they become a candidate.
PARITY_WORDS = 16
PARITIES = [f"parity_{k}" for k in range(PARITY_WORDS)]
#: Cells in which the holders of parts are counted: 16 MB, whatever the input. They lie in blocks that are added up one by one.
CELLS, BLOCK = 1 << 24, 1 << 16
#: Factor of the logarithm by which a cell keeps its count in a byte. One holder gives just this number, more give larger ones.
LOG_FACTOR = 12
#: Bits of the filter that tells which sets to keep from the second scan: 4 MB, whatever the input.
FILTER_BITS = 1 << 25


def set_key(own: np.ndarray) -> int:
    """An even 64-bit name for a set."""
    return int.from_bytes(hashlib.blake2b(own.tobytes(), digest_size=8).digest(), "little", signed=True) & ~1


def _partnered(documents: DataFrame, buckets: int) -> DataFrame:
    """Keys of the sets that may have a partner.

    Each set starts below zero by the shingles that it must share in the
    watched part of the universe, and gains one for each that another set
    holds too. A task settles the shingles that repeat among its own sets, so
    a shingle in very many documents reaches its bucket twice from each task.
    """
    schema = "bucket int, shingles binary, holders binary, counts binary, gains binary, keys binary"
    limit = np.uint64(int(SHARE * 2 ** 64))

    def gathered(own: dict[int, tuple[np.ndarray, int]]) -> pa.RecordBatch:
        keys = np.array(list(own), np.int64)
        sizes = np.array([len(s) for s, _ in own.values()])
        shingles, holders = np.concatenate([s for s, _ in own.values()]), np.repeat(np.arange(len(keys)), sizes)
        order = np.argsort(shingles, kind="stable")
        shingles, holders = shingles[order], holders[order]
        new = np.append(True, shingles[1:] != shingles[:-1])[:len(shingles)]
        rank = np.arange(len(shingles)) - np.maximum.accumulate(np.where(new, np.arange(len(shingles)), 0))
        repeated = ~new | np.append(~new[1:], False)[:len(shingles)]
        gains = np.bincount(holders[repeated], minlength=len(keys)) - np.array([spare for _, spare in own.values()])
        # Repeated ones go on with two holders that need no answer. A holder that wants one is sent as an odd number.
        sent = ~repeated | (rank < 2)
        shingles, holders, silent = shingles[sent], holders[sent], repeated[sent]
        # By bucket and holder: each holder's name stands before its shingles once.
        name, place, home = keys[holders] | ~silent, (shingles % np.uint64(buckets)).astype(np.int64), keys % buckets
        order, homes = np.lexsort((name, place)), np.argsort(home, kind="stable")
        name, place = name[order], place[order]
        value = (shingles // np.uint64(buckets))[order].astype(np.uint32)
        starts = np.flatnonzero(np.append(True, (name[1:] != name[:-1]) | (place[1:] != place[:-1]))[:len(name)])
        counts = np.diff(np.append(starts, len(name))).astype(np.uint32)
        cut, name_cut, home_cut = (np.searchsorted(x, np.arange(buckets + 1)) for x in (place, place[starts], home[homes]))
        parts = lambda x, at: pa.array([x[a:b].tobytes() for a, b in zip(at[:-1], at[1:], strict=True)], pa.binary())
        columns = [parts(value, cut), parts(name[starts], name_cut), parts(counts, name_cut), parts(gains[homes].astype(np.int32), home_cut), parts(keys[homes], home_cut)]
        return pa.RecordBatch.from_arrays([pa.array(np.arange(buckets), pa.int32()), *columns], [f.split()[0] for f in schema.split(", ")])

    def watched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, size = {}, 0
        for batch in arrays.slices(batches, "text"):
            for whole in arrays.shingle_sets(batch.column("text")):
                if len(whole):
                    part = whole[:np.searchsorted(whole, limit)].copy()  # a view would keep the whole set in memory
                    own[set_key(whole)] = part, len(part) - (len(whole) - -(-len(whole) * PERCENT // 100))
                    size += len(part)
            if size > GATHERED:
                yield gathered(own)
                own, size = {}, 0
        if own:
            yield gathered(own)

    def answered(group: pd.DataFrame) -> pd.DataFrame:
        join = lambda name, kind: np.frombuffer(b"".join(group[name]), kind)
        shingles, holders = join("shingles", np.uint32), np.repeat(join("holders", np.int64), join("counts", np.uint32))
        order = np.lexsort((holders, shingles))
        shingles, holders = shingles[order], holders[order]
        # Shingles with two different holders, by the first and last holder of each.
        starts = np.flatnonzero(np.append(True, shingles[1:] != shingles[:-1])[:len(shingles)])
        ends = np.append(starts[1:], len(shingles)) - 1
        shared = np.repeat((holders[starts] | 1) != (holders[ends] | 1), ends - starts + 1) if len(starts) else np.empty(0, bool)
        keys = np.concatenate([join("keys", np.int64), holders[shared & (holders & 1 == 1)] & ~1])
        gains = np.concatenate([join("gains", np.int32), np.ones(len(keys) - len(join("gains", np.int32)), np.int32)])
        keys, place = np.unique(keys, return_inverse=True)
        return pd.DataFrame({"key": keys, "gain": np.bincount(place, gains, len(keys)).astype(np.int64)})

    return (documents.select("text").mapInArrow(watched, schema).groupBy("bucket").applyInPandas(answered, "key long, gain long")
            .groupBy("key").agg(F.sum("gain").alias("gain")).filter("gain >= 0").select("key"))


#: Lower ends of the size bands. A set's partners are in its own band or in a neighbouring one.
BANDS = [1]
while BANDS[-1] < 1 << 40:
    BANDS.append(BANDS[-1] * 4 // 3 + 1)


def segments(band: int, sets: int) -> tuple[int, int]:
    """Number of segments for pairs whose larger set is in a band, and how many of them every set can leave out.

    Two such sets differ in ``most`` shingles at most, and each difference
    breaks one segment. In all others they agree, and one of those is enough to
    find the pair. Small sets get more segments the more sets there are, so
    that they have enough parts with shingles and don't meet in empty ones.
    """
    size = BANDS[band + 1] - 1
    most = 2 * size * (100 - PERCENT) // (100 + PERCENT)
    count = max(most + 1, size // SEGMENT_SHINGLES, 4 * sets.bit_length())
    return count, count - most - 1


def _parts(own: np.ndarray, band: int, count: int) -> np.ndarray:
    """A name for what a set holds in each segment of a band."""
    mixed = arrays.mix(own ^ np.uint64(band + 1))
    place = (mixed % np.uint64(count)).astype(np.int64)
    order = np.argsort(place, kind="stable")
    total = np.append(np.uint64(0), np.cumsum(mixed[order], dtype=np.uint64))
    cut = np.searchsorted(place[order], np.arange(count + 1))
    name = np.arange(count).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(band)
    return arrays.mix(arrays.mix(name) + total[cut[1:]] - total[cut[:-1]])


def _banded(batch: pa.RecordBatch, plan: dict[int, tuple[int, int]]) -> Iterator[tuple[int, int, int, np.ndarray]]:
    """Key, size, band and parts of each set: for pairs with a set of its own band or below, and for pairs with one of the band above."""
    for key, data in zip(batch.column("key").to_pylist(), batch.column("shingles").to_pylist(), strict=True):
        own = np.frombuffer(data, np.uint64)
        band = int(np.searchsorted(BANDS, len(own), side="right")) - 1
        for b in (band, band + 1):
            if b in plan:
                yield key, len(own), b, _parts(own, b, plan[b][0])


def _holders(sets: DataFrame, plan: dict[int, tuple[int, int]]) -> Broadcast:
    """About how many sets hold a part: counts by cell, on a logarithmic scale."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def sent() -> pa.RecordBatch:
            cells, counts = np.unique((np.concatenate(held) % np.uint64(CELLS)).astype(np.uint32), return_counts=True)
            cut = np.searchsorted(cells, np.arange(0, CELLS + 1, BLOCK))
            filled = np.flatnonzero(np.diff(cut))
            columns = [[x[cut[k]:cut[k + 1]].tobytes() for k in filled] for x in ((cells % BLOCK).astype(np.uint16), counts.astype(np.uint32))]
            return pa.RecordBatch.from_arrays([pa.array(filled, pa.int32()), *[pa.array(c, pa.binary()) for c in columns]], ["block", "cells", "counts"])

        held, size = [], 0
        for batch in arrays.slices(batches, "shingles"):
            for _, _, _, parts in _banded(batch, plan):
                held.append(parts)
                size += len(parts)
            if size > GATHERED:
                yield sent()
                held, size = [], 0
        if held:
            yield sent()

    def added(group: pd.DataFrame) -> pd.DataFrame:
        cells, counts = np.frombuffer(b"".join(group["cells"]), np.uint16), np.frombuffer(b"".join(group["counts"]), np.uint32)
        total = np.bincount(cells, counts, BLOCK)
        scaled = np.minimum(255, LOG_FACTOR * np.log2(1 + total)).astype(np.uint8)
        return pd.DataFrame({"block": group["block"][:1], "scaled": [scaled.tobytes()]})

    blocks = (sets.select("key", "shingles").mapInArrow(counted, "block int, cells binary, counts binary")
              .groupBy("block").applyInPandas(added, "block int, scaled binary").collect())
    whole = bytearray(CELLS)
    for row in blocks:
        whole[row["block"] * BLOCK:(row["block"] + 1) * BLOCK] = row["scaled"]
    return sets.sparkSession.sparkContext.broadcast(bytes(whole))


def _index(sets: DataFrame, plan: dict[int, tuple[int, int]]) -> DataFrame:
    """Entries of all sets: the rarest parts of each, without those that it holds alone.

    ``common`` tells how widely a set's parts are held. Among copies with
    changes it is highest for the text that they have in common.
    """
    holders = _holders(sets, plan)

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scaled = np.frombuffer(holders.value, np.uint8)
        for batch in arrays.slices(batches, "shingles"):
            kept = []
            for key, size, band, parts in _banded(batch, plan):
                count, spare = plan[band]
                # A partner is no larger than the band and the set allow, so small sets can leave out more.
                largest = min(BANDS[band + 1] - 1, size * 100 // PERCENT)
                most = (size + largest) * (100 - PERCENT) // (100 + PERCENT)
                often = scaled[parts % np.uint64(CELLS)]
                rare = np.lexsort((parts, often))[:min(count - spare, most + 1)]
                kept.append((key, size, int(100 * often.mean()), parts[rare[often[rare] > LOG_FACTOR]].view(np.int64)))
            if kept:
                repeat = lambda k: np.repeat([x[k] for x in kept], [len(x[3]) for x in kept])
                yield pa.RecordBatch.from_arrays(list(map(pa.array, [np.concatenate([x[3] for x in kept]), *map(repeat, range(3))])), ["entry", "key", "size", "common"])

    return sets.select("key", "shingles").mapInArrow(indexed, "entry long, key long, size long, common long")


def _histogram(own: np.ndarray) -> bytes:
    """How many shingles fall into each cell, up to 255; about four shingles to a cell."""
    cells = 1 << max(5, (len(own) // 4).bit_length())
    counts = np.bincount((own >> np.uint64(20)).astype(np.int64) % cells, minlength=cells)
    return np.minimum(counts, 255).astype(np.uint8).tobytes()


def _parities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each cell, whether an odd number of shingles falls into it. Two sets differ in no more cells than shingles."""
    for batch in batches:
        cells = [np.bincount((np.frombuffer(data, np.uint64) >> np.uint64(20)).astype(np.int64) % (64 * PARITY_WORDS), minlength=64 * PARITY_WORDS) & 1
                 for data in batch.column("shingles").to_pylist()]
        words = np.packbits(np.array(cells, np.uint8).reshape(-1, 64 * PARITY_WORDS), axis=1).view(np.int64)
        yield pa.RecordBatch.from_arrays([batch.column("key"), *[pa.array(words[:, k].copy()) for k in range(PARITY_WORDS)]],
                                         ["key", *PARITIES])


def _plausible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Leave out pairs whose histograms differ in more shingles than similar sets can."""
    for batch in batches:
        keep = []
        sizes = batch.column("size_a").to_numpy() + batch.column("size_b").to_numpy()
        for left, right, size in zip(batch.column("left").to_pylist(), batch.column("right").to_pylist(), sizes.tolist(), strict=True):
            cells = min(len(left), len(right))
            # The larger histogram is folded onto the cells of the smaller one. Full cells tell nothing.
            a, b = (np.frombuffer(x, np.uint8).reshape(-1, cells).sum(axis=0, dtype=np.int64) for x in (left, right))
            keep.append(b"\xff" in left or b"\xff" in right or int(np.abs(a - b).sum()) * (100 + PERCENT) <= size * (100 - PERCENT))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for left, right in zip(batch.column("left"), batch.column("right"), strict=True):
            both = np.sort(np.concatenate([np.frombuffer(x.as_buffer(), np.uint64) for x in (left, right)]), kind="stable")
            shared = int((both[1:] == both[:-1]).sum())
            keep.append(100 * shared >= PERCENT * (len(both) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs of keys whose sets are similar enough. Histograms tell most of the others."""
    side = lambda key, column, *more: sets.select(F.col("key").alias(key), F.col(column).alias("left" if key == "a" else "right"), *more)
    plausible = (pairs.join(side("a", "histogram", F.col("size").alias("size_a")), "a").join(side("b", "histogram", F.col("size").alias("size_b")), "b")
                 .mapInArrow(_plausible, "a long, b long"))
    plausible = stored(plausible, "plausible-pairs")  # of known size: the sets are not shuffled for a few pairs
    return cut_lineage(plausible.join(side("a", "shingles"), "a").join(side("b", "shingles"), "b").mapInArrow(_similar, "a long, b long"))


def _groups(sets: DataFrame) -> DataFrame:
    """Connected components of the similar sets.

    Entries with the same holders bring the same sets together, so one of them
    is kept. Sets that share an entry are first compared with only one among
    them, whose parts are held most widely. Nearly all changed copies of a text
    are similar to that one, which joins large groups at once. After that, all
    pairs that share an entry and are still unconnected are compared, but for
    those that differ in too many cells.
    """
    counts = dict(sets.groupBy("band").count().collect())
    plan = {b: segments(b, counts.get(b, 0) + counts.get(b - 1, 0)) for b in counts}
    entries = _index(sets, plan).filter("entry is not null").repartition("entry")  # one shuffle for both uses
    near = lambda a, b: (F.greatest(a, b) * PERCENT <= F.least(a, b) * 100)
    held = [F.bit_xor(F.xxhash64("key", F.lit(k))).alias(f"held_{k}") for k in range(2)]
    first = (entries.groupBy("entry").agg(F.max_by(F.struct("key", "size"), F.struct("common", "key")).alias("first"), F.count("*").alias("n"), *held)
             .filter("n > 1").groupBy("held_0", "held_1").agg(F.min(F.struct("entry", "first")).alias("kept")).select("kept.*"))
    shared = stored(entries.join(first, "entry"), "shared-entries")
    pairs = cut_lineage(shared.filter((F.col("key") != F.col("first.key")) & near(F.col("size"), F.col("first.size")))
                        .select(F.greatest("key", "first.key").alias("a"), F.least("key", "first.key").alias("b")).distinct())
    links = _verified(pairs, sets)
    groups = components(links)
    parities = sets.select("key", "shingles").mapInArrow(_parities, ", ".join(["key long", *[f"{p} long" for p in PARITIES]]))
    known = cut_lineage(parities.join(groups, F.col("key") == F.col("node"), "left").select("key", F.coalesce("component", "key").alias("component"), *PARITIES))
    left = shared.join(known, "key").select("entry", "key", "size", "component", *PARITIES)
    mixed = left.groupBy("entry").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high").select("entry")
    left = left.join(mixed, "entry")
    right = left.select("entry", *[F.col(c).alias(f"{c}_b") for c in left.columns[1:]])
    differing = sum((F.bit_count(F.col(p).bitwiseXOR(F.col(f"{p}_b"))) for p in PARITIES), F.lit(0))
    alike = differing * (100 + PERCENT) <= (F.col("size") + F.col("size_b")) * (100 - PERCENT)
    more = (left.join(right, "entry").filter("component < component_b").filter(near(F.col("size"), F.col("size_b"))).filter(alike)
            .select(F.greatest("key", "key_b").alias("a"), F.least("key", "key_b").alias("b")).distinct().join(pairs, ["a", "b"], "left_anti"))
    more = _verified(more, sets)
    return groups if more.isEmpty() else components(links.unionByName(more))


def _key_filter(keys: DataFrame) -> Broadcast:
    """A bitmap in which every key's bit is set, built in parts by the tasks."""
    bit = F.pmod(F.shiftright("key", 1), F.lit(FILTER_BITS)) + 1  # Spark counts the bits of its bitmaps from 1
    parts = (keys.withColumn("part", F.bitmap_bucket_number(bit)).groupBy("part")
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect())
    whole = bytearray(FILTER_BITS // 8)
    for row in parts:
        whole[(row["part"] - 1) * 4096:row["part"] * 4096] = row["bits"]
    return keys.sparkSession.sparkContext.broadcast(bytes(whole))


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """The group of near duplicates of each document.

    ``documents`` has ``doc_id`` (long) and ``text``. Words are runs without
    white space, A-Z as a-z; a text of one to four words is one shingle. Returns
    ``doc_id``, ``n_shingles`` (distinct ones) and ``component_id``, the smallest
    doc_id that links lead to. Texts without words, null ones included, link
    with nothing; neither do rows with a null doc_id, whose component is null.
    Repeated rows are returned as often as given.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    partnered = cut_lineage(_partnered(documents.filter("doc_id is not null"), documents.count() // BUCKET_DOCUMENTS + 16))
    schema = "doc_id long, size long, key long, shingles binary, histogram binary, band int"
    wanted = _key_filter(partnered)

    def with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in arrays.slices(batches, "text"):
            rows = []
            for doc_id, own in zip(batch.column("doc_id").to_pylist(), arrays.shingle_sets(batch.column("text")), strict=True):
                key = set_key(own) if len(own) else None
                bit = (key or 0) // 2 % FILTER_BITS
                if key is None or doc_id is None or key in seen or not wanted.value[bit >> 3] >> (bit & 7) & 1:
                    rows.append((doc_id, len(own), key, None, None, None))
                else:
                    seen.add(key)
                    rows.append((doc_id, len(own), key, own.tobytes(), _histogram(own), int(np.searchsorted(BANDS, len(own), side="right")) - 1))
            if len(seen) > GATHERED:
                seen.clear()
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int32()]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, map(list, zip(*rows, strict=True)), kinds)), [f.split()[0] for f in schema.split(", ")])

    keyed = stored(documents.mapInArrow(with_sets, schema), "shingle-sets")
    sets = keyed.filter("shingles is not null").drop("doc_id").join(partnered, "key", "left_semi").dropDuplicates(["key"])
    groups = _groups(stored(sets, "partnered-sets"))
    keyed = (keyed.select("doc_id", F.col("size").alias("n_shingles"), "key").join(groups, F.col("key") == F.col("node"), "left")
             .withColumn("group", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "key"))))
    smallest = keyed.filter("group is not null").groupBy("group").agg(F.min("doc_id").alias("component_id"), F.count("*").alias("n")).filter("n > 1").drop("n")
    return keyed.join(smallest, "group", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near duplicates in the document table."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))
