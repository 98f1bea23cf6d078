"""Session-level helpers: table access and the shared storage folder.

Every job that persists something (clean table, models, exports, stream
checkpoints) writes below the folder the cluster names in
``spark.checkpoint.dir``. On a cluster that folder is shared storage, so a lost
executor or a restarted driver finds the data again. The library never invents
a machine-local folder: when the setting is missing it raises.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def spread_small_scan(df: DataFrame, key: str) -> DataFrame:
    """Hash-spread a scan that yields fewer partitions than the session has cores.

    A table stored as a few unsplittable files arrives as a few partitions, and
    every per-row step before the first shuffle (decoding, cleaning, hashing)
    would run on that many cores. Spreading by ``key`` is deterministic, so a
    recomputed task gets the same rows. A large input already has at least one
    split per core and is returned unchanged: no shuffle is added at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, key)


def storage_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables."""
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a shared folder for checkpoints "
            "and written tables in the session configuration")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder below the storage root for one run of ``job``."""
    return f"{storage_root(spark)}/polarity/{job}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point Dataset.checkpoint() at the storage root when it has no folder yet."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{storage_root(spark)}/checkpoints")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a small table into the shared checkpoint folder and cut its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table as Parquet into a new folder and read it back."""
    folder = new_run_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def bucket_count(spark: SparkSession, size: int, bucket_bytes: int) -> int:
    """Buckets for ``size`` bytes of text: one for each core at least, and never more than Spark allows."""
    most = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    return min(most, max(spark.sparkContext.defaultParallelism, -(-size // bucket_bytes)))


def bucketed(df: DataFrame, name: str, key: str, buckets: int) -> DataFrame:
    """Write a table as Parquet in buckets of ``key`` and read it back.

    Steps that group or join the result by ``key`` need no shuffle, nor does
    writing another table with the same key and number of buckets from it. The
    files stay in a new folder of the shared storage; the session's catalog
    only names them.
    """
    folder = new_run_dir(df.sparkSession, name)
    table = f"polarity_{name}_{uuid.uuid4().hex[:12]}"
    df.repartition(buckets, key).write.format("parquet").bucketBy(buckets, key).option("path", folder).saveAsTable(table)
    return df.sparkSession.table(table)
