"""Mixing sources to target weights by Poisson replication, in DataFrame operations only.

Each source gets a mean repetition rate that brings it to its target share.
How often a document is repeated follows a Poisson distribution with that
mean: a hash of the document is a uniform number, and the inverse of the
distribution turns it into a count. The copies are then shuffled globally.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from polarity.session import read_table


def _rates(documents: DataFrame, weights: dict[str, float] | None, epochs: float) -> DataFrame:
    """One row for each source: its mean repetition rate and the Poisson distribution function of that mean."""
    counts = documents.groupBy(F.col("source").alias("mix_source")).agg(F.count("*").alias("n"))
    if weights is None:
        share = F.lit(1.0)
    else:
        share = F.coalesce(*[F.when(F.col("mix_source") == s, F.lit(float(w))) for s, w in weights.items()], F.lit(0.0)) if weights else F.lit(0.0)
    counts = counts.withColumn("weight", share)
    total = counts.agg(F.sum("n").alias("all_n"), F.sum("weight").alias("all_weight"))
    rates = (counts.join(F.broadcast(total))  # one row
             .withColumn("rate", F.when(F.col("weight") > 0, F.col("weight") / F.col("all_weight") * F.col("all_n") * epochs / F.col("n")).otherwise(0.0)))
    # Terms in logarithms, so that no mean underflows; the tail beyond the last term is below 1e-16.
    last = F.ceil(F.col("rate") + 12 * F.sqrt("rate") + 30).cast("int")
    by_count = Window.partitionBy("mix_source").orderBy("k")
    terms = (rates.filter("rate > 0").select("mix_source", "rate", F.explode(F.sequence(F.lit(0), last)).alias("k"))
             .withColumn("log_factorial", F.sum(F.when(F.col("k") > 0, F.log("k")).otherwise(0.0)).over(by_count))
             .withColumn("below", F.sum(F.exp(F.col("k") * F.log("rate") - F.col("rate") - F.col("log_factorial"))).over(by_count)))
    return terms.groupBy("mix_source").agg(F.sort_array(F.collect_list("below")).alias("mix_below"))


def _uniform(*columns: Column) -> Column:
    """A number in (0, 1) from a hash: its upper 53 bits."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 11) + 0.5) / float(1 << 53)


def mix_sources(documents: DataFrame, weights: dict[str, float] | None = None, epochs: float = 1.0, seed: int = 1) -> DataFrame:
    """Repeat and drop documents so that sources reach their target shares, in random order.

    ``documents`` has ``doc_id``, ``text`` and ``source``. ``weights`` maps
    sources to relative target shares of the documents; a source not named gets
    none. Without weights all sources, the null one included, count equally.
    ``epochs`` is the expected number of rows returned for each row given.

    All columns stay, and ``copy`` (from 1) is added, replacing one of that
    name. The result depends on the rows and the seed only. Repeated rows get
    equal counts, null texts count as any other, and an empty table stays empty.
    """
    own = [F.col(f"`{name}`") for name in documents.columns if name != "copy"]
    rates = _rates(documents, weights, epochs)
    # The columns travel in a struct, so that none of them can clash with those added here.
    rows = documents.select(F.struct(*own).alias("document"), _uniform(F.lit(seed), "doc_id", "text").alias("draw"))
    count = F.size(F.filter("mix_below", lambda below: below <= F.col("draw")))
    copies = (rows.join(rates, F.col("document.source").eqNullSafe(F.col("mix_source")))
              .select("document", count.alias("count")).filter("count > 0")
              .select("document", F.explode(F.sequence(F.lit(1), F.col("count"))).alias("copy")))
    # A random partition and a random place in it: no sampling pass, no hot range.
    order = F.xxhash64(F.lit(seed + 1), "document.doc_id", "copy", "document.text")
    return copies.withColumn("order", order).repartition("order").sortWithinPartitions("order").select("document.*", "copy")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The document table with all sources brought to equal weight."""
    return mix_sources(read_table(spark, tables_dir, "documents"))
