"""Longest common prefixes of suffixes, by a distributed merge sort that never compares a known prefix again.

Each task sorts its suffixes and cuts them into ranges. A range travels as a
front-coded run: for each suffix the length it shares with the one before, and
the rest. One task merges the runs of a range with a loser tree. Each waiting
suffix carries the length it shares with the last one put out; of two, the one
that shares more is smaller, and only equal lengths need a look at the bytes.
"""

from __future__ import annotations

import pickle
from bisect import bisect_right
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polarity.llm.storage import stored

#: Suffixes that a task sorts at once, and suffixes sampled for each range.
GATHERED, SAMPLED = 200_000, 20


def shared_length(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix of two strings that share ``known`` bytes at least."""
    low, high = known, min(len(a), len(b))
    if a[low:high] == b[low:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


def front_coded(run: list[bytes]) -> list[tuple[int, bytes]]:
    """A sorted run as shared length and rest."""
    coded, before = [], b""
    for text in run:
        shared = shared_length(before, text, 0)
        coded.append((shared, text[shared:]))
        before = text
    return coded


def merged(runs: list[list[tuple[int, bytes]]]) -> Iterator[tuple[int, int, int, bytes]]:
    """Merge front-coded runs: number of the run, place in it, length shared with the suffix before, and the suffix."""
    leaves = 1
    while leaves < len(runs):
        leaves *= 2
    place, text, shared = [-1] * leaves, [None] * leaves, [0] * leaves  # no text: the run is over

    def advance(run: int) -> None:
        place[run] += 1
        if run < len(runs) and place[run] < len(runs[run]):
            shared[run], rest = runs[run][place[run]]
            text[run] = (text[run] or b"")[:shared[run]] + rest
        else:
            text[run], shared[run] = None, -1

    def beats(a: int, b: int) -> bool:
        """Whether run a's suffix comes first. The loser learns what it shares with the winner."""
        if shared[a] != shared[b]:
            return shared[a] > shared[b]
        if text[a] is None:
            return True
        common = shared_length(text[a], text[b], shared[a])
        first = text[a][common:common + 1] <= text[b][common:common + 1]
        shared[b if first else a] = common
        return first

    for run in range(leaves):
        advance(run)
    losers, winners = [0] * leaves, list(range(leaves))
    for node in range(leaves - 1, 0, -1):
        left = winners[2 * node - leaves] if 2 * node >= leaves else losers[2 * node] >> 32
        right = winners[2 * node + 1 - leaves] if 2 * node + 1 >= leaves else losers[2 * node + 1] >> 32
        first = beats(left, right)
        losers[node] = (left if first else right) << 32 | (right if first else left)
    winner = losers[1] >> 32 if leaves > 1 else 0
    losers = [x & 0xFFFFFFFF for x in losers]
    while text[winner] is not None:
        yield winner, place[winner], shared[winner], text[winner]
        advance(winner)
        node = (winner + leaves) // 2
        while node:
            if not beats(winner, losers[node]):
                winner, losers[node] = losers[node], winner
            node //= 2


def longest_shared(rows: DataFrame, suffix: Callable[[dict], bytes], answer: Callable[[dict, int], dict | None], ranges: int) -> DataFrame:
    """Give every row the longest prefix that its suffix shares with any other row's.

    ``suffix`` takes a row's suffix from it. ``answer`` gets the row and the
    length and returns the row to put out, of the same columns, or None. At the
    border of two ranges the length may be given as the whole suffix: it is
    never too small.
    """
    spark, schema = rows.sparkSession, rows.schema
    arrow = pa.schema([(f.name, {"bigint": pa.int64(), "int": pa.int32(), "binary": pa.binary()}[f.dataType.simpleString()]) for f in schema])

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([suffix(r) for r in batch.to_pylist()], pa.binary())], ["suffix"])

    sample = rows.filter(F.pmod(F.xxhash64(*rows.columns), F.lit(64)) == 0).mapInArrow(suffixes, "suffix binary")
    sample = sorted(r[0] for r in sample.orderBy(F.xxhash64("suffix"), "suffix").limit(ranges * SAMPLED).collect())
    borders = spark.sparkContext.broadcast(sorted({bytes(sample[k]) for k in range(SAMPLED, len(sample), SAMPLED)}))
    put_out = lambda found: pa.array([pickle.dumps(found)], pa.binary())

    def sorted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def run(own: list[dict]) -> Iterator[pa.RecordBatch]:
            keyed = sorted(((suffix(r), k) for k, r in enumerate(own)))
            parts, answered, at = {}, [], 0
            while at < len(keyed):
                end = at + 1
                while end < len(keyed) and keyed[end][0] == keyed[at][0]:
                    end += 1
                # Equal suffixes know their answer; one of them goes on to tell the others.
                text = keyed[at][0]
                if end > at + 1:
                    answered += [a for _, k in keyed[at:end] if (a := answer(own[k], len(text)))]
                parts.setdefault(bisect_right(borders.value, text), []).append((text, own[keyed[at][1]] if end == at + 1 else None))
                at = end
            for number, part in parts.items():
                yield pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), put_out((front_coded([t for t, _ in part]), [r for _, r in part]))], ["range", "data"])
            for k in range(0, len(answered), 10_000):
                yield pa.RecordBatch.from_arrays([pa.array([None], pa.int32()), put_out(answered[k:k + 10_000])], ["range", "data"])

        own: list[dict] = []
        for batch in batches:
            own += batch.to_pylist()
            if len(own) > GATHERED:
                yield from run(own)
                own = []
        if own:
            yield from run(own)

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        runs, payloads = zip(*map(pickle.loads, group["data"]), strict=True)
        found, before, length = [], None, 0
        for run, place, shared, text in merged(list(runs)):
            shared = len(text) if before is None else shared  # the neighbour may be in the range before
            if before and (a := answer(before, max(length, shared))):
                found.append(a)
            before, length = payloads[run][place] or {}, shared
            last = len(text)
        if before and (a := answer(before, last)):
            found.append(a)
        return pd.DataFrame({f: [r[f] for r in found] for f in arrow.names})

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column("data").to_pylist():
                yield pa.RecordBatch.from_pylist(pickle.loads(data), schema=arrow)

    runs = stored(rows.mapInArrow(sorted_runs, "range int, data binary"), "suffix-runs")
    return (runs.filter("range is not null").groupBy("range").applyInPandas(merge, schema)
            .unionByName(runs.filter("range is null").select("data").mapInArrow(unpacked, schema)))
