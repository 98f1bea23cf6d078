"""A training corpus from raw documents, in stages that are written and read again one by one.

1. Documents that the quality classifier rejects go.
2. Of each group of near duplicates one document stays.
3. Documents that hold a benchmark item go.
4. Personal data is replaced by its kind.
5. Sources are repeated or thinned out to equal weight, in random order.

Stages 2 and 3 judge each row by its text, also where a doc_id is null or stands
for several texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polarity.llm import decontamination, mixing, near_duplicates, personal_data, quality
from polarity.session import new_run_dir, read_table


def _numbered(docs: DataFrame) -> DataFrame:
    """Documents read from Parquet files, with a unique ``_row`` that is the same in every reading.

    It joins the number of the file and the place in it: a doc_id can be null or stand twice.
    """
    placed = docs.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_place"))
    names = sorted(row["_file"] for row in placed.select("_file").distinct().collect())
    files = docs.sparkSession.createDataFrame([(name, n << 40) for n, name in enumerate(names)], "_file string, _first long")
    return placed.join(F.broadcast(files), "_file").select(*docs.columns, (F.col("_first") + F.col("_place")).alias("_row"))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier finds likelier good than bad."""
    model = quality.fit(docs, read_table(spark, sf_dir, "labels"))
    return quality.score(docs, model).filter("quality_score >= 0.5").select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates, once; one without an id only if none has one.

    Texts without words are near nothing: of them, only rows with the same id and text count as one.
    """
    rows = _numbered(docs)
    groups = near_duplicates.near_duplicate_groups(rows.select(F.col("_row").alias("doc_id"), "text"))
    wordless = F.when(F.coalesce("text", F.lit("")).rlike(r"\S"), None).otherwise(F.struct("doc_id", "text"))
    known = rows.select("_row", "doc_id", wordless.alias("_wordless"))
    groups = groups.select(F.col("doc_id").alias("_row"), "component_id").join(known, "_row")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))
    kept = groups.groupBy(F.when(F.col("_wordless").isNull(), F.col("component_id")), "_wordless").agg(first.alias("first")).select("first._row")
    return rows.join(kept, "_row", "left_semi").select(docs.columns)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a benchmark item."""
    rows = _numbered(docs)
    found = decontamination.find_items(rows.select(F.col("_row").alias("doc_id"), "text"), read_table(spark, sf_dir, "benchmark"))
    return rows.join(found.select(F.col("doc_id").alias("_row")).distinct(), "_row", "left_anti").select(docs.columns)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    cleaned = personal_data.redact(docs)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The final corpus: all sources at equal weight, shuffled."""
    return mixing.mix_sources(docs)


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each),
    ("benchmark items", keep_uncontaminated),
    ("personal data", redact),
    ("source mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the document table. Each stage reads what the one before has written."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
