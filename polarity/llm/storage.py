"""Intermediate tables in the cluster's shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from polarity.session import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table as Parquet into a new folder and read it back, so that no later failure computes it again."""
    folder = new_run_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
