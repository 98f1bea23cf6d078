"""Cleaning and audit of the raw review table.

Cleaning rules, in order:

1. clean every text with the shared rule and drop rows that end up empty;
2. within each split, drop every row of a text (by SHA-256 of the clean text)
   that carries both labels;
3. within each split, keep only the smallest id of each remaining text;
4. drop test rows whose text survives in train. A text that conflicted in
   train never evicts its test copy; rows never move between splits.

Plan: every decision depends only on the rows that share one ``text_hash``, so
the whole cleaning is ONE aggregation grouped by the hash. It carries ids,
labels and counts but no text. Survivors, conflicts, repeats, cross-split overlap
and every audit number are projections of its result, and the survivors are
joined to their texts by id. A hot text that a third of the corpus repeats
costs nothing extra: the partial aggregation collapses it to one buffer per task
before the shuffle, unlike a window, which would pull the whole group into one
task.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from polarity.config import LABELS, SPLITS
from polarity.functions import text as T

CLEAN_COLUMNS = ("id", "split", "label", "rating", "text", "text_hash")


def review_guards(raw: DataFrame) -> DataFrame:
    """Violations of the raw table: repeated ids, labels outside {0,1}, null ids."""
    dup = (raw.where(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("rows"))
           .where(F.col("rows") > 1)
           .select("id", F.lit("duplicate_id").alias("problem"), "rows"))
    bad_label = (raw.where(F.col("label").isNull() | ~F.col("label").isin(0, 1))
                 .select("id", F.lit("bad_label").alias("problem"), F.lit(1).cast("bigint").alias("rows")))
    null_id = (raw.where(F.col("id").isNull())
               .select(F.col("id"), F.lit("null_id").alias("problem"), F.lit(1).cast("bigint").alias("rows")))
    return dup.unionByName(bad_label).unionByName(null_id)


def assert_no_guard_violation(raw: DataFrame) -> None:
    bad = review_guards(raw).limit(1).collect()
    if bad:
        raise ValueError(f"raw review table violates a guard: {bad[0].asDict()}")


def clean_text_table(raw: DataFrame) -> DataFrame:
    """id and clean text of every raw review; empty results are kept."""
    return raw.select("id", T.clean_text(F.col("text")).alias("text"))


def review_text_profile(raw: DataFrame) -> DataFrame:
    """Per non-empty clean review: hash, word count, length group and excerpt."""
    clean = raw.select("id", "split", "label", T.clean_text(F.col("text")).alias("text"))
    words = T.word_count(F.col("text"))
    return (clean.where(F.col("text") != "")
            .select("id", "split", "label",
                    T.text_hash(F.col("text")).alias("text_hash"),
                    words.cast("int").alias("word_count"),
                    T.length_group(words).alias("length_group"),
                    T.excerpt(F.col("text")).alias("excerpt")))


def cleaned_reviews(raw: DataFrame) -> DataFrame:
    """Every raw review with its clean text, the text's hash (null for an empty text) and its number of words."""
    clean = raw.select("id", "split", "label", "rating", T.clean_text(F.col("text")).alias("text"))
    return clean.select("*", F.when(F.col("text") != "", T.text_hash(F.col("text"))).alias("text_hash"),
                        T.word_count(F.col("text")).alias("words"))


def text_verdicts(reviews: DataFrame) -> DataFrame:
    """What becomes of each text of a split, told by its first review.

    One row per split and distinct text: the smallest ``id`` with its ``label``
    and ``words``, ``rows`` of which ``positives``, and a ``verdict``:

    * ``empty``: nothing is left after cleaning;
    * ``conflict``: the text has both labels in this split, so all its rows go;
    * ``overlap``: a test text that is kept in train (``train_id``);
    * ``kept``: the first review stays, its repeats go.

    Texts take no part in the aggregation, only their hashes do.
    """
    stats = [F.max("words").alias("words")]
    for split in SPLITS:
        inside = F.col("split") == split
        stats += [F.count_if(inside).alias(f"{split}_rows"), F.count_if(inside & (F.col("label") == 1)).alias(f"{split}_positives"),
                  F.min(F.when(inside, F.col("id"))).alias(f"{split}_id")]
    single = lambda s: F.col(f"{s}_positives").isin(0) | (F.col(f"{s}_positives") == F.col(f"{s}_rows"))
    kept_in_train = (F.col("train_rows") > 0) & single("train")

    def entry(split: str) -> F.Column:
        verdict = F.when(F.col("text_hash").isNull(), "empty").when(~single(split), "conflict")
        if split == "test":
            verdict = verdict.when(kept_in_train, "overlap")
        train_id = F.when(F.lit(split == "test") & kept_in_train, F.col("train_id"))
        return F.struct(F.col(f"{split}_id").alias("id"), F.lit(split).alias("split"), (F.col(f"{split}_positives") > 0).cast("int").alias("label"), "words",
                        F.col(f"{split}_rows").alias("rows"), F.col(f"{split}_positives").alias("positives"),
                        verdict.otherwise("kept").alias("verdict"), train_id.alias("train_id"))

    return reviews.groupBy("text_hash").agg(*stats).select("text_hash", F.inline(F.array(*map(entry, SPLITS)))).where("rows > 0")


def audit_counts() -> dict[str, F.Column]:
    """The numbers of the audit as aggregates over verdicts, or over rows that hold a text's verdict once."""
    verdict, kept = F.col("verdict"), F.col("verdict") == "kept"
    total = lambda value, when: F.coalesce(F.sum(F.when(when, value)), F.lit(0))
    counts = {"original_rows": total(F.col("rows"), verdict.isNotNull()), "empty_removed": total(F.col("rows"), verdict == "empty"),
              "overlap": F.count_if(verdict == "overlap"), "clean_rows": F.count_if(kept)}
    for split in SPLITS:
        inside = F.col("split") == split
        counts[f"{split}_conflicting"] = total(F.col("rows"), inside & (verdict == "conflict"))
        counts[f"{split}_duplicates"] = total(F.col("rows") - 1, inside & verdict.isin("kept", "overlap"))
        for label in LABELS:
            counts[f"{split}_{label}"] = F.count_if(kept & inside & (F.col("label") == label))
        words = F.when(kept & inside, F.col("words"))
        counts |= {f"{split}_median": F.percentile(words, F.lit(0.5)), f"{split}_p95": F.percentile(words, F.lit(0.95)),
                   f"{split}_mean": F.avg(words.cast("double"))}
    return counts


def audit_row(spark: SparkSession, counts: dict) -> DataFrame:
    """The values of ``audit_counts`` as a table of one row."""
    kinds = [f"{name} {'double' if name.endswith(('median', 'p95', 'mean')) else 'bigint'}" for name in counts]
    return spark.createDataFrame([tuple(counts.values())], ", ".join(kinds))


def audit_table(counts: DataFrame) -> DataFrame:
    """The one row of audit counts as a long table (metric, split, label, value)."""
    col = F.col

    def entry(metric: str, value: F.Column, split: str | None = None, label: int | None = None) -> F.Column:
        return F.struct(F.lit(metric).alias("metric"), F.lit(split).cast("string").alias("split"), F.lit(label).cast("int").alias("label"),
                        value.cast("double").alias("value"))

    entries = [entry("original_rows", col("original_rows")), entry("empty_removed", col("empty_removed")),
               entry("cross_split_test_duplicates_removed", col("overlap"), "test"), entry("clean_rows", col("clean_rows")),
               entry("total_removed", col("original_rows") - col("clean_rows"))]
    for split in SPLITS:
        entries += [entry("conflicting_rows_removed", col(f"{split}_conflicting"), split), entry("duplicate_rows_removed", col(f"{split}_duplicates"), split)]
        entries += [entry("count", col(f"{split}_{label}"), split, label) for label in LABELS]
        entries += [entry(metric, col(f"{split}_{metric}"), split) for metric in ("median", "mean", "p95")]
    return counts.select(F.inline(F.array(*entries))).where("value is not null")


def counted_while_written(judged: DataFrame) -> tuple[DataFrame, Observation]:
    """``judged`` reviews that count the audit as they are written, and the observation that holds the counts then.

    Nothing is read a second time for it. A task that runs again after a failure counts once.
    """
    seen = Observation()
    return judged.observe(seen, *[value.alias(name) for name, value in audit_counts().items()]), seen


def split_rows(counts: dict) -> tuple[int, int]:
    """Clean train and test reviews by the values of ``audit_counts``."""
    return tuple(sum(counts[f"{split}_{label}"] for label in LABELS) for split in SPLITS)


@dataclass
class Cleaning:
    """The cleaning of one raw review table: its cleaned rows and what becomes of each text."""

    reviews: DataFrame   # see cleaned_reviews
    verdicts: DataFrame  # see text_verdicts

    @classmethod
    def of(cls, raw: DataFrame) -> "Cleaning":
        reviews = cleaned_reviews(raw)
        return cls(reviews, text_verdicts(reviews))

    @property
    def kept(self) -> DataFrame:
        """The surviving reviews without their texts: id, split, label, words, text_hash."""
        return self.verdicts.where(F.col("verdict") == "kept").select("id", "split", "label", "words", "text_hash")

    def judged_reviews(self, *more: str) -> DataFrame:
        """All reviews; the first one of each text holds its verdict, and ``more`` columns of the verdicts."""
        told = self.verdicts.select("id", "rows", "verdict", *more)
        return self.reviews.join(told, "id", "left")

    def clean_reviews(self) -> DataFrame:
        """Surviving reviews: id, split, label, rating, text, text_hash."""
        return self.reviews.join(self.kept.select("id"), "id").select(*CLEAN_COLUMNS)

    # -- per-group listings ----------------------------------------------
    def label_conflicts(self) -> DataFrame:
        return self.verdicts.where(F.col("verdict") == "conflict").select("split", "text_hash", "rows", "positives")

    def duplicate_groups(self) -> DataFrame:
        repeated = F.col("verdict").isin("kept", "overlap") & (F.col("rows") >= 2)
        return self.verdicts.where(repeated).select("split", "text_hash", F.col("id").alias("kept_id"), (F.col("rows") - 1).alias("removed"))

    def cross_split_overlap(self) -> DataFrame:
        return self.verdicts.where(F.col("verdict") == "overlap").select(F.col("id").alias("test_id"), "text_hash", "train_id")

    # -- audit -------------------------------------------------------------
    def audit(self) -> DataFrame:
        """One row with the counts of the audit, from the verdicts alone."""
        return self.verdicts.agg(*[value.alias(name) for name, value in audit_counts().items()])

    def data_audit(self) -> DataFrame:
        """Long audit table (metric, split, label, value)."""
        return audit_table(self.audit())


def class_counts(clean: DataFrame) -> DataFrame:
    """Clean reviews per split and label, all four pairs, with the split share."""
    spark = clean.sparkSession
    frame = spark.createDataFrame([(s, lab) for s in SPLITS for lab in (0, 1)], "split string, label int")
    counts = clean.groupBy("split", "label").agg(F.count(F.lit(1)).alias("rows"))
    filled = frame.join(counts, ["split", "label"], "left").fillna(0, ["rows"])
    split_total = F.sum("rows").over(Window.partitionBy("split"))
    return filled.select("split", "label", F.col("rows").cast("bigint").alias("rows"),
                         F.try_divide(F.col("rows").cast("double"), F.nullif(split_total, F.lit(0))).alias("share"))


def _words(clean: DataFrame) -> F.Column:
    """Words of each review: already counted, or from its text."""
    return F.col("words") if "words" in clean.columns else T.word_count(F.col("text"))


def word_length_stats(clean: DataFrame) -> DataFrame:
    """Exact median, mean and p95 of words per clean review, per split.

    ``percentile`` keeps a value->frequency map per group; word counts have a
    few thousand distinct values at most, so the exact answer stays cheap at
    any corpus size.
    """
    return (clean.select("split", _words(clean).alias("n"))
            .groupBy("split")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.percentile(F.col("n"), F.array(F.lit(0.5), F.lit(0.95))).alias("q"),
                 F.avg(F.col("n").cast("double")).alias("mean"))
            .select("split", "rows", F.col("q")[0].alias("median"), "mean", F.col("q")[1].alias("p95")))


def word_length_stats_approx(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """As word_length_stats with sketch percentiles (rank error <= n/accuracy)."""
    return (clean.select("split", _words(clean).alias("n"))
            .groupBy("split")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.percentile_approx(F.col("n"), [0.5, 0.95], accuracy).alias("q"),
                 F.avg(F.col("n").cast("double")).alias("mean"))
            .select("split", "rows", F.col("q")[0].cast("double").alias("median"), "mean",
                    F.col("q")[1].cast("double").alias("p95")))


def length_histogram(clean: DataFrame, bin_words: int = 50, max_words: int = 1500) -> DataFrame:
    """Reviews per split and 50-word bin up to 1,500 words (last bin closed)."""
    last = max_words // bin_words - 1
    b = F.least(F.floor(F.col("n") / bin_words), F.lit(last)).cast("int")
    return (clean.select("split", _words(clean).alias("n"))
            .where(F.col("n") <= max_words)
            .groupBy("split", b.alias("bin"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select("split", "bin", (F.col("bin") * bin_words).cast("int").alias("lo"), "rows"))


def leakage_check(clean: DataFrame) -> DataFrame:
    """Hashes present in both splits of a clean table, with their counts."""
    return (clean.groupBy("text_hash")
            .agg(F.count_if(F.col("split") == "train").alias("train_rows"),
                 F.count_if(F.col("split") == "test").alias("test_rows"))
            .where((F.col("train_rows") > 0) & (F.col("test_rows") > 0)))


def assert_sound(reviews: DataFrame, clean: DataFrame) -> None:
    """Stop if the raw table violates a guard or a clean text stands in both splits. One job checks both."""
    bad_label = F.col("label").isNull() | ~F.col("label").isin(0, 1)
    ids = reviews.groupBy("id").agg(F.count(F.lit(1)).alias("rows"), F.count_if(bad_label).alias("bad"))
    broken = ids.agg(F.count_if(F.col("id").isNull() | (F.col("rows") > 1) | (F.col("bad") > 0)).alias("broken"))
    found = broken.crossJoin(leakage_check(clean).agg(F.count(F.lit(1)).alias("leaks"))).first()
    if found["broken"]:
        assert_no_guard_violation(reviews)
    if found["leaks"]:
        raise AssertionError("text leakage: a clean text appears in both train and test")


def min_samples_guard(clean: DataFrame, min_samples: int = 10_000) -> DataFrame:
    """Whether the clean table is large enough and both splits are non-empty."""
    return clean.agg(
        F.count(F.lit(1)).alias("clean_rows"),
        F.count_if(F.col("split") == "train").alias("train_rows"),
        F.count_if(F.col("split") == "test").alias("test_rows"),
    ).select("clean_rows", "train_rows", "test_rows",
             F.lit(min_samples).cast("bigint").alias("min_samples"),
             ((F.col("clean_rows") >= min_samples) & (F.col("train_rows") > 0)
              & (F.col("test_rows") > 0)).alias("ok"))


def assert_min_samples(train_rows: int, test_rows: int, min_samples: int) -> None:
    """Stop unless there are ``min_samples`` clean reviews and both splits have some."""
    if train_rows + test_rows < min_samples or not train_rows or not test_rows:
        raise ValueError(f"clean corpus too small: {train_rows + test_rows} rows (train {train_rows}, "
                         f"test {test_rows}), at least {min_samples} required with both splits present")
