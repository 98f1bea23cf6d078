"""Review corpus scan: file rows -> labelled raw reviews, quarantine and balance.

The corpus arrives as one row per file (``path``, ``length``,
``modification_time``, ``content``), either from a stored file table or from a
directory tree read with Spark's ``binaryFile`` source. Only paths of the form
``aclImdb/(train|test)/(pos|neg)/<number>_<rating>.txt`` are labelled reviews;
everything else in the tree (unsupervised reviews, READMEs, vocabularies,
editor backups, wrongly cased folders) is skipped. Labelled files that are too
large or not valid UTF-8 are refused and listed with the reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# A labelled review path: split, sentiment, review number and star rating.
REVIEW_PATH = r"^aclImdb/(train|test)/(pos|neg)/([0-9]+)_([0-9]+)\.txt\z"
MAX_FILE_BYTES = 2_097_152


def read_file_tree(spark: SparkSession, root: str) -> DataFrame:
    """Scan a directory tree into file rows with paths that start at ``aclImdb``.

    ``root`` is the folder that contains ``aclImdb``. Every file below it is
    listed; the file bytes are loaded lazily per task by the binaryFile source.
    """
    files = (spark.read.format("binaryFile")
             .option("recursiveFileLookup", "true")
             .load(root))
    # Whatever scheme and host the file system puts in front.
    inside = F.regexp_extract(F.col("path"), r"(?s)/(aclImdb/.*)\z", 1)
    return files.select(
        F.when(inside != "", inside).otherwise(F.col("path")).alias("path"),
        F.col("length"),
        F.col("modificationTime").alias("modification_time"),
        F.col("content"),
    )


def _labelled(files: DataFrame) -> DataFrame:
    path = F.col("path")
    return (files
            .where(path.rlike(REVIEW_PATH))
            .select(
                "path", "content",
                F.regexp_extract(path, REVIEW_PATH, 1).alias("split"),
                F.regexp_extract(path, REVIEW_PATH, 2).alias("sentiment"),
                F.regexp_extract(path, REVIEW_PATH, 3).alias("number"),
                F.regexp_extract(path, REVIEW_PATH, 4).alias("rating_text"),
                F.octet_length("content").cast("bigint").alias("n_bytes"),
            ))


def _refusal(max_bytes: int) -> F.Column:
    return (F.when(F.col("n_bytes") > max_bytes, F.lit("too_large"))
            .when(~F.is_valid_utf8(F.col("content").cast("string")), F.lit("invalid_utf8")))


def reject_bad_review_files(files: DataFrame, max_bytes: int = MAX_FILE_BYTES) -> DataFrame:
    """Labelled files the scan refuses: path, reason, byte length."""
    return (_labelled(files)
            .withColumn("reason", _refusal(max_bytes))
            .where(F.col("reason").isNotNull())
            .select("path", "reason", F.col("n_bytes").alias("length")))


def ingest_review_files(files: DataFrame, max_bytes: int = MAX_FILE_BYTES) -> DataFrame:
    """Accepted labelled reviews: id, split, label, rating, text (decoded, unchanged)."""
    return (_labelled(files)
            .where(_refusal(max_bytes).isNull())
            .select(
                F.concat_ws("/", "split", "sentiment", "number").alias("id"),
                F.col("split"),
                (F.col("sentiment") == "pos").cast("int").alias("label"),
                F.col("rating_text").try_cast("int").alias("rating"),
                F.col("content").cast("string").alias("text"),
            ))


def corpus_balance(reviews: DataFrame, expected_per_group: int | None = None) -> DataFrame:
    """Reviews per (split, label) and whether all four groups are equal.

    ``balanced`` is true only when train/test x 0/1 are all present with equal
    counts (and equal to ``expected_per_group`` when given).
    """
    counts = reviews.groupBy("split", "label").agg(F.count(F.lit(1)).alias("rows"))
    everything = Window.partitionBy()  # at most four rows: one small task
    expected_pairs = F.sum(F.when(
        F.col("split").isin("train", "test") & F.col("label").isin(0, 1), 1).otherwise(0)).over(everything)
    balanced = ((expected_pairs == 4)
                & (F.count(F.lit(1)).over(everything) == 4)
                & (F.min("rows").over(everything) == F.max("rows").over(everything)))
    if expected_per_group is not None:
        balanced = balanced & (F.min("rows").over(everything) == expected_per_group) \
            & (F.max("rows").over(everything) == expected_per_group)
    return counts.select("split", "label", "rows", balanced.alias("balanced"))


def assert_balanced(balance: DataFrame) -> None:
    """Fail the run when the corpus is not balanced."""
    if balance.where(~F.col("balanced")).limit(1).count() > 0 or balance.limit(1).count() == 0:
        raise ValueError("review corpus is not balanced across split and label")


# DuckDB statements of the scan over a ``review_files`` view (strict UTF-8 via decode).
LABELLED_REVIEWS_SQL = r"""
SELECT path, content,
       regexp_extract(path, '^aclImdb/(train|test)/(pos|neg)/([0-9]+)_([0-9]+)[.]txt$', 1) AS split,
       regexp_extract(path, '^aclImdb/(train|test)/(pos|neg)/([0-9]+)_([0-9]+)[.]txt$', 2) AS sentiment,
       regexp_extract(path, '^aclImdb/(train|test)/(pos|neg)/([0-9]+)_([0-9]+)[.]txt$', 3) AS number,
       regexp_extract(path, '^aclImdb/(train|test)/(pos|neg)/([0-9]+)_([0-9]+)[.]txt$', 4) AS rating_text,
       octet_length(content) AS n_bytes,
       try(decode(content)) AS decoded
FROM review_files
WHERE regexp_full_match(path, 'aclImdb/(train|test)/(pos|neg)/[0-9]+_[0-9]+[.]txt')
"""

INGEST_REVIEW_FILES_SQL = f"""
SELECT split || '/' || sentiment || '/' || number AS id, split,
       CAST(sentiment = 'pos' AS INTEGER) AS label, TRY_CAST(rating_text AS INTEGER) AS rating,
       decoded AS text
FROM ({LABELLED_REVIEWS_SQL}) l
WHERE n_bytes <= 2097152 AND decoded IS NOT NULL
"""

REJECT_BAD_REVIEW_FILES_SQL = f"""
SELECT path, CASE WHEN n_bytes > 2097152 THEN 'too_large' ELSE 'invalid_utf8' END AS reason,
       CAST(n_bytes AS BIGINT) AS length
FROM ({LABELLED_REVIEWS_SQL}) l
WHERE n_bytes > 2097152 OR decoded IS NULL
"""

CORPUS_BALANCE_SQL = f"""
WITH c AS (SELECT split, label, COUNT(*) AS rows FROM ({INGEST_REVIEW_FILES_SQL}) r GROUP BY split, label)
SELECT split, label, CAST(rows AS BIGINT) AS rows,
       (SELECT COUNT(*) = 4 AND MIN(rows) = MAX(rows)
               AND COUNT(*) FILTER (WHERE split IN ('train', 'test') AND label IN (0, 1)) = 4 FROM c) AS balanced
FROM c
"""
