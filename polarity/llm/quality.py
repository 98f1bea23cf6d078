"""Quality classifier: supervised subword embeddings.

A document is the average of learned vectors, one for each hashed word, word
pair and character n-gram; a softmax layer turns the average into the
probability of good quality. The vectors are trained by stochastic gradient
descent in numpy on a bounded sample of labelled documents, in one Spark task.
Averages are linear, so for scoring each hash bucket is reduced to one number,
and a document of any length is scored in one vectorised pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from polarity.llm import arrays
from polarity.session import read_table

#: Hash buckets of the model; the broadcast model has one float for each.
BUCKETS = 1 << 17
DIMENSIONS = 8
CHAR_NGRAMS = (3, 4)
#: Most labelled documents that the model is fitted on, chosen by a hash of their id.
TRAINING_DOCUMENTS = 8000
EPOCHS = 6
RATE = 0.5
#: Text bytes handled at once. Every byte begins several n-grams, so their arrays take over 100 times as much.
SLICE_BYTES = 200_000


def features(data: np.ndarray, offsets: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Hash buckets of words, word pairs and character n-grams, each kind with its rows' starts."""
    starts, ends, rows = arrays.words(data, offsets)
    single = arrays.span_hashes(data, starts, ends)
    kinds = [(single, rows)]
    pairs = np.flatnonzero(np.repeat(np.arange(len(rows) - 1), np.diff(rows))[1:]
                           == np.repeat(np.arange(len(rows) - 1), np.diff(rows))[:-1]) if len(single) > 1 else np.empty(0, int)
    kinds.append((arrays.mix(single[pairs] * np.uint64(3) + single[pairs + 1]) if len(pairs) else single[:0],
                  np.searchsorted(pairs, rows)))
    # Characters: a position for each byte that begins one.
    begins = np.flatnonzero((data & 0xC0) != 0x80)
    chars = np.searchsorted(begins, offsets)
    edge = np.append(begins, len(data))
    for n in CHAR_NGRAMS:
        at = np.arange(max(0, len(begins) - n + 1))
        row_end = np.repeat(chars[1:], np.diff(chars))[:len(at)]
        at = at[at + n <= row_end]
        kinds.append((arrays.span_hashes(data, edge[at], edge[at + n]), np.searchsorted(at, chars)))
    return [((h % np.uint64(BUCKETS)).astype(np.int64), np.asarray(r)) for h, r in kinds]


def _document_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slices(batches, "text", SLICE_BYTES):
        kinds = features(*arrays.text_bytes(batch.column("text")))
        ids, counts = [], []
        for k in range(batch.num_rows):
            own, n = np.unique(np.concatenate([h[r[k]:r[k + 1]] for h, r in kinds]), return_counts=True)
            ids.append(own.astype(np.int32).tobytes())
            counts.append(np.minimum(n, 65535).astype(np.uint16).tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column("label").cast(pa.int32()), batch.column("position").cast(pa.int64()), pa.array(ids, pa.binary()), pa.array(counts, pa.binary())],
            ["label", "position", "ids", "counts"])


def _train(sample: pa.Table) -> pa.Table:
    """Softmax over averaged vectors, one document at a time; returns one number for each bucket and the bias."""
    # Views of the batch's own memory, in an order that doesn't depend on how rows arrive.
    columns = (sample.column(n) for n in ("position", "ids", "counts", "label"))
    rows = [(np.frombuffer(i.as_buffer(), np.int32), np.frombuffer(c.as_buffer(), np.uint16), y.as_py())
            for _, i, c, y in sorted(zip(*columns, strict=True), key=lambda r: r[0].as_py()) if i.as_buffer().size]
    random = np.random.default_rng(7)
    vectors = random.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS)).astype(np.float32)
    output, bias = np.zeros((2, DIMENSIONS), np.float32), np.zeros(2, np.float32)
    steps, done = max(1, EPOCHS * len(rows)), 0
    for _ in range(EPOCHS):
        for k in random.permutation(len(rows)):
            ids, counts, label = rows[k]
            share = counts.astype(np.float32) / counts.sum()
            own = vectors[ids]
            hidden = share @ own
            logits = output @ hidden + bias
            logits -= logits.max()
            error = np.exp(logits) / np.exp(logits).sum()
            error[label] -= 1
            rate = RATE * (1 - done / steps)
            # Each vector moves by its share of the largest one, so long documents teach as much as short ones.
            vectors[ids] = own - np.outer(share / share.max() * rate, error @ output)
            output -= rate * np.outer(error, hidden)
            bias -= rate * 0.1 * error
            done += 1
    weights = vectors @ (output[1] - output[0])
    return pa.table({"weights": pa.array([weights.astype(np.float32).tobytes()], pa.binary()), "bias": [float(bias[1] - bias[0])]})


def fit(documents: DataFrame, labels: DataFrame, usable: Column | None = None) -> tuple[np.ndarray, float]:
    """Fit on at most ``TRAINING_DOCUMENTS`` labelled rows.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1; other rows are ignored).
    ``usable`` may hold further labels back. Rows with a repeated id count as
    often as they occur. Without labels every weight is zero and every score 0.5.
    """
    known = labels.filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
    if usable is not None:
        known = known.filter(usable)
    chosen = (known.select("doc_id", F.col("quality").alias("label"), F.xxhash64("doc_id", F.lit(11)).alias("position"))
              .dropDuplicates(["doc_id"]).orderBy("position").limit(TRAINING_DOCUMENTS))
    sample = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
              .select("label", "position", "text")
              .mapInArrow(_document_features, "label int, position long, ids binary, counts binary"))
    model = sample.withColumn("model", F.lit(0)).groupBy("model").applyInArrow(_train, "weights binary, bias double").first()
    if model is None:
        return np.zeros(BUCKETS, np.float32), 0.0
    return np.frombuffer(model["weights"], np.float32), model["bias"]


def score(documents: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """Add ``quality_score`` (0 to 1, higher is better) to every row.

    Null and empty texts have no features and get the score of the bias alone.
    A column of that name is replaced; all others stay.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    documents = documents.drop("quality_score")

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias = shared.value
        for batch in arrays.slices(batches, "text", SLICE_BYTES):
            total, count = np.zeros(batch.num_rows), np.zeros(batch.num_rows)
            for hashed, rows in features(*arrays.text_bytes(batch.column("text"))):
                sums = np.concatenate([[0.0], np.cumsum(weights[hashed], dtype=np.float64)])
                total += sums[rows[1:]] - sums[rows[:-1]]
                count += np.diff(rows)
            logit = bias + total / np.maximum(count, 1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(1 / (1 + np.exp(-np.clip(logit, -50, 50))))],
                                             [*batch.schema.names, "quality_score"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)
    return documents.mapInArrow(scored, f"{kinds}, quality_score double")


def remainder(doc_id: str = "doc_id") -> Column:
    """A stable split of ids into three parts."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; labels of one part of the ids in three are held out of the fit."""
    documents, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    model = fit(documents, labels, remainder() != 1)
    return score(documents.select("doc_id", "text"), model).select(
        "doc_id", (remainder() == 1).alias("held_out"), F.col("quality_score").alias("score"),
        F.when(F.col("quality_score") >= 0.5, 1).otherwise(0).alias("predicted"))
