"""Benchmark decontamination: find benchmark items inside documents.

A document is read through windows as long as the items. Every window that
could be similar enough gets a SimHash fingerprint. Fingerprints are cut into
blocks; two that differ in at most ``RADIUS`` bits differ little in one block at
least, so tables by block find every item within the radius. The candidates are
then verified exactly: both sides' shingles with their counts as weights.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polarity.llm import arrays
from polarity.session import read_table

SIMILARITY = 0.75
#: Two texts at the least similarity differ in 11 of 64 bits on average, with a deviation of 3.
RADIUS, BLOCKS = 23, 8
#: Items handled at once, and so broadcast at once. A larger benchmark takes one pass for each such part.
ITEMS = 20_000

_BITS = np.arange(64, dtype=np.uint64)
_ONES = np.array([bin(x).count("1") for x in range(256)])


def _signs(hashes: np.ndarray) -> np.ndarray:
    """Each bit of each hash as 1 or -1."""
    return ((hashes[:, None] >> _BITS) & np.uint64(1)).astype(np.int32) * 2 - 1


def _fingerprints(sums: np.ndarray) -> np.ndarray:
    """The SimHash of each row of summed signs, as eight bytes."""
    return np.packbits(sums > 0, axis=1)


class Items:
    """Benchmark items, ready for comparison with windows."""

    def __init__(self, ids: list[int], shingles: list[np.ndarray]):
        self.ids, self.counts, self.sizes = ids, [Counter(s.tolist()) for s in shingles], np.array([len(s) for s in shingles])
        self.known = np.unique(np.concatenate(shingles))
        self.prints = np.concatenate([_fingerprints(_signs(s).sum(axis=0)[None]) for s in shingles])
        # By item size, for each block and value of it: which items differ from it in few enough bits.
        values, self.tables = np.arange(256, dtype=np.uint8), {}
        for size in np.unique(self.sizes):
            own = np.flatnonzero(self.sizes == size)
            self.tables[int(size)] = own, [_ONES[values[:, None] ^ self.prints[own, b]] <= RADIUS // BLOCKS for b in range(BLOCKS)]

    def within_radius(self, prints: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Windows (by row of ``prints``) and items of a size whose fingerprints are within the radius."""
        own, tables = self.tables[size]
        near = tables[0][prints[:, 0]]
        for table, values in zip(tables[1:], prints.T[1:], strict=True):
            near = near | table[values]
        windows, items = np.nonzero(near)
        close = _ONES[prints[windows] ^ self.prints[own[items]]].sum(axis=1) <= RADIUS
        return windows[close], own[items[close]]

    def find(self, hashes: np.ndarray, known: np.ndarray) -> dict[int, tuple[float, int, int]]:
        """For each item in a document: the best similarity, with first shingle and length of that window."""
        best: dict[int, tuple[float, int, int]] = {}
        hits, sums = np.append(0, np.cumsum(known)), None
        for size in self.tables:
            length = min(size, len(hashes))  # a document shorter than the item is one window
            # A similar window shares so many shingles with the item at least.
            least = SIMILARITY / (1 + SIMILARITY) * (size + length)
            starts = np.flatnonzero(hits[length:] - hits[:len(hits) - length] >= least - 1e-9)
            if not len(starts):
                continue
            if sums is None:
                first, last = np.flatnonzero(known)[[0, -1]]
                first, last = max(0, first - self.sizes.max()), min(len(hashes), last + self.sizes.max() + 1)
                sums = np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(_signs(hashes[first:last]), axis=0, dtype=np.int32)])
            windows, items = self.within_radius(_fingerprints(sums[starts + length - first] - sums[starts - first]), size)
            for start, item in zip(starts[windows], items, strict=True):
                window, own = Counter(hashes[start:start + length].tolist()), self.counts[item]
                shared = sum((window & own).values())
                similarity = shared / (length + size - shared)
                if similarity >= SIMILARITY and similarity > best.get(item, (0,))[0]:
                    best[item] = (similarity, int(start), int(length))
        return best


def _parts(benchmark: DataFrame) -> Iterator[Items]:
    """The items in parts of bounded size. Items without words are left out: no window can hold them."""
    benchmark = benchmark.select("item_id", "text").filter("item_id is not null and text is not null")
    parts = -(-benchmark.count() // (ITEMS // 2))  # half, as parts by hash vary in size
    for part in range(parts):
        rows = benchmark.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        hashes, begins = arrays.shingle_hashes(pc.utf8_lower(pa.array([r["text"] for r in rows], pa.string())))
        own = [(r["item_id"], hashes[a:b]) for r, a, b in zip(rows, begins[:-1], begins[1:], strict=True) if b > a]
        if own:
            yield Items(*map(list, zip(*own, strict=True)))


def find_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every benchmark item found in each document.

    Returns ``doc_id``, ``item_id``, ``similarity`` (0.75 to 1, over five-word
    shingles with their counts) and the words ``first_word`` to ``last_word`` of
    the most similar window, counted from 0. Case plays no role. Null and empty texts hold nothing;
    repeated documents and items give repeated rows.
    """
    spark, schema = documents.sparkSession, "doc_id long, item_id long, similarity double, first_word long, last_word long"
    found = spark.createDataFrame([], schema)
    for items in _parts(benchmark):
        shared = spark.sparkContext.broadcast(items)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            items = shared.value
            for batch in arrays.slices(batches, "text"):
                hashes, begins = arrays.shingle_hashes(pc.utf8_lower(batch.column("text")))
                at = np.minimum(np.searchsorted(items.known, hashes), len(items.known) - 1)
                known = items.known[at] == hashes
                rows = []
                for k in np.unique(np.searchsorted(begins, np.flatnonzero(known), side="right") - 1):
                    own = slice(begins[k], begins[k + 1])
                    doc_id = batch.column("doc_id")[int(k)].as_py()
                    rows += [(doc_id, items.ids[i], s, a, a + n + arrays.SHINGLE_WORDS - 2) for i, (s, a, n) in sorted(items.find(hashes[own], known[own]).items())]
                columns = list(zip(*rows, strict=True)) or [()] * 5
                kinds = [pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, map(list, columns), kinds)), [f.split()[0] for f in schema.split(", ")])

        found = found.unionByName(documents.select("doc_id", "text").mapInArrow(search, schema))
    return found


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark items found in the document table."""
    return find_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
