"""Fill-in-the-middle training texts: a document is cut in three and the middle part moves to the end.

Cuts are drawn in units: characters, words or lines. Texts lie end to end in
fixed blocks of bytes. A Fenwick tree over the blocks holds how many units and
characters start in each. Binary lifting over the tree finds the block of a cut,
and only that block is searched for the place. All cuts of a slice of texts go
down the tree together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from polarity.llm import arrays
from polarity.session import read_table

BLOCK = 256
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
UNITS = ("character", "word", "line")
_ADDED = T.StructType([T.StructField(name, kind) for name, kind in (
    ("n_units", T.LongType()), ("prefix_chars", T.LongType()), ("middle_chars", T.LongType()), ("output", T.StringType()))])


class BlockCounts:
    """Where units and characters start in a run of bytes, counted by block in a Fenwick tree."""

    def __init__(self, units: np.ndarray, characters: np.ndarray):
        self.size, self.starts = len(units), (units, characters)
        blocks = -(-self.size // BLOCK)
        sums = np.zeros((blocks + 1, 2), np.int64)
        if blocks:
            edges = np.arange(0, self.size, BLOCK)
            for k, starts in enumerate(self.starts):
                np.cumsum(np.add.reduceat(starts, edges, dtype=np.int64), out=sums[1:, k])
        number = np.arange(blocks + 1)
        self.tree = sums - sums[number & (number - 1)]  # entry i covers the last (i & -i) blocks up to i

    def _window(self, which: int, block: np.ndarray) -> np.ndarray:
        at = block[:, None] * BLOCK + np.arange(BLOCK)
        return self.starts[which][np.minimum(at, self.size - 1)] & (at < self.size)

    def before(self, places: np.ndarray) -> np.ndarray:
        """How many units and characters start before each byte."""
        block = places // BLOCK
        total, at = np.zeros((len(places), 2), np.int64), block.copy()
        while at.any():
            total += self.tree[at]  # entry 0 is empty
            at &= at - 1
        if self.size:
            inside = np.arange(BLOCK) < (places % BLOCK)[:, None]
            for which in range(2):
                total[:, which] += (self._window(which, block) & inside).sum(axis=1)
        return total

    def place(self, unit: np.ndarray) -> np.ndarray:
        """The byte at which each unit (from 0) starts; the end for the first number beyond the last unit."""
        block, left = np.zeros(len(unit), np.int64), unit.astype(np.int64)
        step = 1 << (len(self.tree) - 1).bit_length()
        while step := step >> 1:
            ahead = np.minimum(block + step, len(self.tree) - 1)
            go = (block + step < len(self.tree)) & (self.tree[ahead, 0] <= left)
            left -= np.where(go, self.tree[ahead, 0], 0)
            block = np.where(go, ahead, block)
        if not self.size:
            return block
        reached = np.cumsum(self._window(0, block), axis=1, dtype=np.int32) > left[:, None]
        return np.where(reached.any(axis=1), block * BLOCK + reached.argmax(axis=1), self.size)


def _counts(data: np.ndarray, offsets: np.ndarray, unit: str) -> BlockCounts:
    characters = (data & 0xC0) != 0x80
    if unit == "character":
        return BlockCounts(characters, characters)
    starts = np.zeros(len(data) + 1, bool)
    if unit == "word":
        starts[1:-1] = arrays.WHITE[data[:-1]] & ~arrays.WHITE[data[1:]]
    else:
        starts[1:-1] = data[:-1] == ord("\n")
    starts[offsets] = True
    return BlockCounts(starts[:-1], characters)


def _draw(seed: str, number: int) -> Column:
    """The given group of eight digits of a document's digest, as a number."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * number - 7, 8), 16, 10).cast("long")


def fill_in_middle(documents: DataFrame, unit: str = "character", seed: str = "1", plain: int = 10, suffix_first: int = 20) -> DataFrame:
    """Rearrange documents for training a model to fill in a missing middle.

    ``documents`` has ``doc_id`` and ``text``. A text of n units (``unit`` is
    ``character``, ``word`` with the white space after it, or ``line``) is cut at
    two places drawn from 0 to n. ``plain`` percent of the texts stay as they
    are, and so do empty texts and those that hold a marker. Of the others,
    ``suffix_first`` percent take the form ``spm``, the rest ``psm``:

    * ``psm``: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle
    * ``spm``: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle

    All columns stay, and ``n_units``, ``form``, ``prefix_chars``,
    ``middle_chars`` (both null for plain texts) and ``output`` are added,
    replacing those of the same names. A null text is empty. Draws depend on the
    seed and the doc_id alone: rows that repeat are cut alike, and a null doc_id
    counts as an empty one.
    """
    if unit not in UNITS:
        raise ValueError(f"unit must be one of {UNITS}, not {unit!r}")
    own = [c for c in documents.columns if c not in ("form", *_ADDED.names)]
    marked = F.coalesce(F.length("text") == 0, F.lit(True))
    for marker in (PREFIX, SUFFIX, MIDDLE):
        marked |= F.contains("text", F.lit(marker))
    form = (F.when(marked | (_draw(seed, 3) % 100 >= 100 - plain), "plain")
            .when(_draw(seed, 4) % 100 < suffix_first, "spm").otherwise("psm"))
    drawn = documents.select(*own, form.alias("form"), _draw(seed, 1).alias("n_units"), _draw(seed, 2).alias("prefix_chars"))

    def rearranged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slices(batches, "text"):
            data, offsets = arrays.text_bytes(batch.column("text"))
            counts = _counts(data, offsets, unit)
            units = counts.before(offsets)[:, 0]
            sizes = np.diff(units)
            first, second = (batch.column(name).to_numpy() % (sizes + 1) for name in ("n_units", "prefix_chars"))
            # A cut after the last unit is the text's end, also where empty texts follow.
            cuts = [np.minimum(counts.place(units[:-1] + cut), offsets[1:]) for cut in (np.minimum(first, second), np.maximum(first, second))]
            characters = [counts.before(place)[:, 1] for place in (offsets[:-1], *cuts)]
            forms, raw, output = batch.column("form").to_pylist(), data.tobytes(), []
            for form, start, a, b, end in zip(forms, offsets[:-1].tolist(), *(c.tolist() for c in cuts), offsets[1:].tolist(), strict=True):
                if form == "plain":
                    output.append(raw[start:end])
                else:
                    prefix, suffix = (PREFIX.encode(), raw[start:a]), (SUFFIX.encode(), raw[b:end])
                    output.append(b"".join((*prefix, *suffix, MIDDLE.encode(), raw[a:b]) if form == "psm" else (*suffix, *prefix, MIDDLE.encode(), raw[a:b])))
            whole = np.array([form == "plain" for form in forms], bool)
            added = [pa.array(sizes), pa.array(characters[1] - characters[0], mask=whole), pa.array(characters[2] - characters[1], mask=whole), pa.array(output, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in (*own, "form")] + added, [*own, "form", *_ADDED.names])

    return drawn.mapInArrow(rearranged, T.StructType([*drawn.schema.fields[:-2], *_ADDED.fields]))


def restored(output: Column, form: Column) -> Column:
    """The text that an output of the given form was made from."""
    head, middle = F.substring_index(output, MIDDLE, 1), F.substring_index(output, MIDDLE, -1)
    first = lambda marker: F.substring(F.substring_index(head, marker, 1), len(PREFIX) + 1, 2 ** 31 - 1)
    last = lambda marker: F.substring_index(head, marker, -1)
    return (F.when(form == "psm", F.concat(first(SUFFIX), middle, last(SUFFIX)))
            .when(form == "spm", F.concat(last(PREFIX), middle, first(PREFIX))).otherwise(output))


def middle_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document rearranged by characters, and of the text restored from it."""
    made = fill_in_middle(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return made.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
