"""Clustering vectors around centroids, with exact whole-number arithmetic.

Vectors are put in the order of a Hilbert curve and packed into blocks, each
with the smallest and largest value of every component. From that box follows
which centroids can be the nearest one for any vector of the block. The vectors
are compared with those alone. Blocks are written once and read in each round,
and a round returns one sum for each centroid and component.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polarity.llm.storage import stored
from polarity.session import read_table

BLOCK_ROWS = 256
#: Bits of each component that the order along the curve follows.
ORDER_BITS = 2


def hilbert_keys(cells: np.ndarray, bits: int = ORDER_BITS) -> np.ndarray:
    """The place of each grid cell (a row of coordinates below ``2**bits``) on a Hilbert curve, as bytes that sort alike."""
    x = cells.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for k in range(len(x)):
            # Where the coordinate lies in the upper half, the sub-curve is mirrored; elsewhere two axes are swapped.
            upper = (x[k] >> level & 1).astype(bool)
            swap = np.where(upper, 0, (x[0] ^ x[k]) & low)
            x[0] ^= np.where(upper, low, swap)
            x[k] ^= swap
    planes = np.concatenate([x >> level & 1 for level in range(bits - 1, -1, -1)])
    # Running parity over all bits, the highest first, turns the Gray code into its number.
    return np.packbits(np.cumsum(planes, axis=0) & 1, axis=0).T.astype(np.uint8)


def _exact(size: float, dimensions: int) -> bool:
    """Whether squared distances between components up to ``size`` are exact in floating point."""
    return 4 * dimensions * size ** 2 < 2.0 ** 53


def _distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances as exact whole numbers."""
    if _exact(max(np.abs(vectors).max(initial=0), np.abs(centroids).max(initial=0)), vectors.shape[1]):
        return (vectors ** 2).sum(axis=1)[:, None] - 2 * (vectors @ centroids.T) + (centroids ** 2).sum(axis=1)
    whole = np.frompyfunc(int, 1, 1)
    return np.stack([((whole(vectors) - whole(c)) ** 2).sum(axis=1) for c in centroids], axis=1)


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The centroids that can be nearest to some vector in the box from ``low`` to ``high``, in order."""
    squares = (centroids ** 2).sum(axis=1)
    best = np.argmin(squares - centroids @ (low + high))
    apart = centroids - centroids[best]
    # How much nearer than the best one each gets in its most favourable corner.
    least = squares - squares[best] - 2 * (np.where(apart > 0, high, low) * apart).sum(axis=1)
    return np.flatnonzero(least <= 1e-9 * (squares + squares[best] + (np.maximum(abs(low), abs(high)) ** 2).sum()))


def _nearest(vectors: np.ndarray, low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of and squared distance to the nearest centroid; of equally near ones the first."""
    possible = candidates(low, high, centroids)
    distances = _distances(vectors, centroids[possible])
    nearest = distances.argmin(axis=1)
    return possible[nearest], distances[np.arange(len(vectors)), nearest]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]]:
    """Vectors, box and ids of each stored block."""
    for batch in batches:
        for ids, vectors, low, high in zip(batch.column("ids"), *(batch.column(c).to_pylist() for c in ("vectors", "low", "high")), strict=True):
            yield np.frombuffer(vectors).reshape(len(ids.values), -1), np.array(low), np.array(high), ids.values


def _packed(vectors: DataFrame, starts: np.ndarray) -> DataFrame:
    """Blocks of neighbouring vectors, written to the shared folder."""
    low, width = starts.min(axis=0), np.maximum(np.ptp(starts, axis=0), 1)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.frombuffer(b"".join(batch.column("vector").to_pylist())).reshape(len(batch), -1)
            keys = hilbert_keys(np.clip((values - low) / width * 2 ** ORDER_BITS, 0, 2 ** ORDER_BITS - 1))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([k.tobytes() for k in keys], pa.binary())], ["vec_id", "vector", "place"])

    def blocked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for at in range(0, len(batch), BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                data = b"".join(part.column("vector").to_pylist())
                values = np.frombuffer(data).reshape(len(part), -1)
                rows.append((part.column("vec_id").to_pylist(), data, values.min(axis=0).tolist(), values.max(axis=0).tolist()))
            kinds = [pa.list_(pa.int64()), pa.binary(), pa.list_(pa.float64()), pa.list_(pa.float64())]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], ["ids", "vectors", "low", "high"])

    # The id spreads vectors that are equal over several ranges.
    ordered = vectors.mapInArrow(placed, "vec_id long, vector binary, place binary").repartitionByRange("place", F.xxhash64("vec_id"))
    return stored(ordered.sortWithinPartitions("place").select("vec_id", "vector")
                  .mapInArrow(blocked, "ids array<long>, vectors binary, low array<double>, high array<double>"), "vector-blocks")


def _moved(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid at the rounded-down mean of its vectors; one without vectors stays."""

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, dimensions = centroids.shape
        sums = np.zeros((count, dimensions + 1), object)  # the last column counts
        for vectors, low, high, _ in _blocks(batches):
            nearest, _ = _nearest(vectors, low, high, centroids)
            exact = _exact(np.abs(vectors).max(initial=0), len(vectors))
            for cluster in np.unique(nearest):
                own = vectors[nearest == cluster]
                sums[cluster, :-1] += own.sum(axis=0).astype(np.int64) if exact else np.frompyfunc(int, 1, 1)(own).sum(axis=0)
                sums[cluster, -1] += len(own)
        cluster, component = np.nonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(cluster, pa.int32()), pa.array(component, pa.int32()), pa.array([Decimal(int(s)) for s in sums[cluster, component]], pa.decimal128(38, 0))],
                                         ["cluster", "component", "total"])

    totals = np.zeros((len(centroids), centroids.shape[1] + 1), object)
    summed = blocks.mapInArrow(added, "cluster int, component int, total decimal(38,0)").groupBy("cluster", "component").agg(F.sum("total").alias("total"))
    for row in summed.collect():  # one row for each centroid and component
        totals[row["cluster"], row["component"]] = int(row["total"])
    return np.array([[float(s // n) for s in sums] if n else old for (*sums, n), old in zip(totals.tolist(), centroids.tolist(), strict=True)])


def cluster_vectors(vectors: DataFrame, k: int = 8, rounds: int = 10, dimensions: int = 64, scale: int = 1024, seed: str = "3") -> tuple[DataFrame, np.ndarray]:
    """Assign vectors to ``k`` centroids that move to the middle of their vectors in each of ``rounds`` rounds.

    ``vectors`` has ``vec_id`` (long) and ``embedding`` (array of numbers).
    Those without exactly ``dimensions`` components, or with one that is null,
    not finite or beyond 1e15, take no part. Components are multiplied by
    ``scale`` and rounded down. The centroids start as the ``k`` vectors whose ids
    have the smallest digests; a vector equally near to several joins the first.
    Rows that repeat count each time. With fewer than ``k`` vectors there are
    fewer centroids; without any, none, and the result is empty.

    Returns ``vec_id``, ``cluster`` and ``distance`` (squared; null if beyond 64
    bits) for each vector, and the centroids.
    """
    value = F.col("embedding")
    usable = (F.size(value) == dimensions) & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) <= 1e15))

    def rounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.floor(batch.column("embedding").flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
            rows = [row.tobytes() for row in values.reshape(len(batch), dimensions)]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(rows, pa.binary())], ["vec_id", "vector"])

    vectors = vectors.filter(usable).select(F.col("vec_id").cast("long"), "embedding").mapInArrow(rounded, "vec_id long, vector binary")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    starts = vectors.orderBy(digest.asc_nulls_last(), "vector").limit(k).collect()
    result = "vec_id long, cluster int, distance long"
    if not starts:
        return vectors.sparkSession.createDataFrame([], result), np.empty((0, dimensions))
    centroids = np.array([np.frombuffer(row["vector"]) for row in starts])
    blocks = _packed(vectors, centroids)
    for _ in range(rounds):
        centroids = _moved(blocks, centroids)

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for vectors, low, high, ids in _blocks(batches):
            nearest, distance = _nearest(vectors, low, high, centroids)
            distance = [d if d < 2 ** 63 else None for d in map(int, distance)]
            yield pa.RecordBatch.from_arrays([ids, pa.array(nearest, pa.int32()), pa.array(distance, pa.int64())], ["vec_id", "cluster", "distance"])

    return blocks.mapInArrow(assigned, result), centroids


def clustered_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The embeddings in eight clusters, with the spread of each cluster and of all."""
    found, centroids = cluster_vectors(read_table(spark, tables_dir, "embeddings"))
    found = stored(found, "clusters")
    spread = found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("spread")).collect()
    total = sum(int(row["spread"] or 0) for row in spread)
    rows = [(row["cluster"], int(row["spread"] or 0), total, hashlib.sha256(",".join(str(int(x)) for x in centroids[row["cluster"]]).encode()).hexdigest()) for row in spread]
    clusters = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
