"""TF-IDF n-gram features in long form: (document, term, weight).

The long table is the core representation: vocabulary fitting, naive Bayes and
scoring are joins and aggregations over it, and sparse vectors for MLlib are
assembled from it at the end.

Partitioning: every per-document step (term counting, L2 norm, scoring
margins, vector assembly) groups by the document key ``id``. The document table
is hash-partitioned by ``id`` once (moving the text, the smallest form of a
document), so these steps run without another shuffle: grouping by
(id, ..., term) or by id is satisfied by that partitioning. The only other
shuffles are the document-frequency aggregation (map-side combined, one row per
term and task) and the small vocabulary top-k. The vocabulary has at most
``max_features`` rows, so it is broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from polarity.config import ExperimentConfig
from polarity.functions import text as T


def tokenize_reviews(clean: DataFrame) -> DataFrame:
    """Tokens of each clean review in text order, and their number."""
    toks = clean.select("id", "split", T.tokens(F.col("text")).alias("tokens"))
    return toks.withColumn("n_tokens", F.size("tokens"))


def _counted(terms: Column) -> Column:
    """Each term of a sorted array once, with the number of its occurrences: array<struct<term, tf>>."""
    starts = F.filter(F.sequence(F.lit(1), F.size(terms) + 1),
                      lambda i: (i == 1) | (i > F.size(terms)) | (F.get(terms, i - 1) != F.get(terms, i - 2)))
    runs = F.zip_with(starts, F.slice(starts, F.lit(2), F.size(terms) + 1), lambda start, end: F.struct(
        F.get(terms, start - 1).alias("term"), (end - start).cast("bigint").alias("tf")))
    return F.filter(runs, lambda run: run["tf"].isNotNull())


def packed_counts(docs: DataFrame, cols: list[str], ngram_max: int = 2, text_col: str = "text",
                  unique: bool = False) -> DataFrame:
    """One row per document: ``cols`` and ``terms``, its distinct terms with their counts.

    Terms are sorted and counted inside the row, so a task holds those of one
    document at a time, however large its partition is. Rows that agree in all
    of ``cols`` are one document; ``unique`` says that there are none.
    """
    texts = (docs.select(*cols, F.array(text_col).alias("_texts")) if unique
             else docs.groupBy(*cols).agg(F.collect_list(text_col).alias("_texts")))
    # Each step is a column first, or the lambdas would repeat it for every term.
    tokens = texts.select(*cols, F.transform("_texts", T.tokens).alias("_tokens"))
    terms = tokens.select(*cols, F.sort_array(F.flatten(F.transform(
        "_tokens", lambda toks: T.terms_from_tokens(toks, ngram_max)))).alias("_terms"))
    return terms.select(*cols, _counted(F.col("_terms")).alias("terms"))


def term_counts(docs: DataFrame, keys: list[str], ngram_max: int = 2,
                text_col: str = "text", carry: list[str] = ()) -> DataFrame:
    """tf per (document, term) for 1..ngram_max-grams.

    ``keys`` identify a document; ``carry`` are per-document columns kept as
    they are (split, label). Documents without terms produce no rows.
    """
    cols = list(keys) + [c for c in carry if c not in keys]
    # A plain ``inline`` would make Spark test the size of ``terms`` further down, where each step is repeated for every term.
    return packed_counts(docs, cols, ngram_max, text_col).select(*cols, F.inline_outer("terms")).where(F.col("term").isNotNull())


def doc_frequency(counts: DataFrame) -> DataFrame:
    """Documents containing each term (df) and its total count (tf)."""
    return counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.sum("tf").alias("tf"))


@dataclass
class Vocabulary:
    """A fitted vocabulary: table (term, idx, df, tf, idf) and its fitted corpus size."""

    table: DataFrame
    n_docs: DataFrame  # one row, column n

    def broadcastable(self, cfg: ExperimentConfig) -> DataFrame:
        """The table, broadcast when its size is bounded by the cap."""
        if cfg.max_features is not None and cfg.max_features <= cfg.broadcast_vocabulary_limit:
            return F.broadcast(self.table)
        return self.table


def fit_vocabulary(counts: DataFrame, n_docs: DataFrame, cfg: ExperimentConfig) -> Vocabulary:
    """Fit the vocabulary and smoothed IDF on the documents of ``counts``.

    Keep terms with df >= min_df and df <= max_df * N; above the cap keep the
    terms with the largest total count, ties by term; columns are numbered in
    term order; idf = ln((1 + N) / (1 + df)) + 1.
    """
    n = F.col("n").cast("double")
    freq = doc_frequency(counts).crossJoin(F.broadcast(n_docs))
    kept = freq.where((F.col("df") >= cfg.min_df) & (F.col("df") <= F.lit(cfg.max_df) * n))
    if cfg.max_features is not None:
        kept = top_terms(kept, cfg.max_features)
        # At most max_features rows remain, so numbering them in one task is cheap.
        idx = F.row_number().over(Window.orderBy("term")) - 1
        table = kept.select("term", idx.cast("int").alias("idx"), "df", "tf", "n")
    else:
        from polarity.operators.ordering import with_position
        table = with_position(kept, ["term"]).withColumnRenamed("position", "idx") \
            .withColumn("idx", F.col("idx").cast("int"))
    idf = F.log((1.0 + F.col("n").cast("double")) / (1.0 + F.col("df").cast("double"))) + 1.0
    return Vocabulary(table=table.select("term", "idx", "df", "tf", idf.alias("idf")), n_docs=n_docs)


def top_terms(freq: DataFrame, cap: int) -> DataFrame:
    """The ``cap`` terms with the largest ``tf``, ties by term in code-point order.

    A plain top-k sends every task's best ``cap`` rows to one merging task
    (tasks x cap rows). Here a histogram of tf values (one row per distinct tf)
    gives the cap-th largest tf first; only terms at or above it reach the
    top-k, so the merge sees about ``cap`` rows plus the ties at the cut.
    """
    hist = freq.groupBy("tf").agg(F.count(F.lit(1)).alias("_terms"))
    # One row per distinct tf value: a small table, numbered in one task.
    at_least = F.sum("_terms").over(Window.orderBy(F.col("tf").desc())
                                    .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cut = (hist.select("tf", at_least.alias("_at_least"))
           .where(F.col("_at_least") >= cap).agg(F.max("tf").alias("_cut")))
    candidates = (freq.crossJoin(F.broadcast(cut))
                  .where(F.col("_cut").isNull() | (F.col("tf") >= F.col("_cut"))).drop("_cut"))
    return candidates.orderBy(F.col("tf").desc(), F.col("term").asc()).limit(cap)


def count_docs(docs: DataFrame) -> DataFrame:
    return docs.agg(F.count(F.lit(1)).alias("n"))


def tfidf(counts: DataFrame, vocab: Vocabulary, keys: list[str], cfg: ExperimentConfig,
          carry: list[str] = ()) -> DataFrame:
    """L2-normalised (1 + ln tf) * idf weights of in-vocabulary terms per document."""
    cols = list(keys) + [c for c in carry if c not in keys]
    v = vocab.broadcastable(cfg).select("term", "idx", "idf")
    joined = counts.join(v, "term")
    tf = (1.0 + F.log(F.col("tf").cast("double"))) if cfg.sublinear_tf else F.col("tf").cast("double")
    raw = joined.select(*cols, "term", "idx", (tf * F.col("idf")).alias("raw"))
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy(*keys)))
    return raw.select(*cols, "term", "idx", (F.col("raw") / norm).alias("weight"))


def known_feature_count(docs: DataFrame, weights: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct vocabulary terms per document (0 when none), left from ``docs``."""
    per_doc = weights.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_features"))
    return (docs.join(per_doc, keys, "left")
            .withColumn("n_features", F.coalesce(F.col("n_features"), F.lit(0)).cast("int")))


def feature_arrays(docs: DataFrame, weights: DataFrame, keys: list[str]) -> DataFrame:
    """Per document: ascending vocabulary indices and matching weights (empty if none)."""
    packed = weights.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("idx", "weight"))).alias("_p"))
    joined = docs.join(packed, keys, "left")
    empty_i = F.array().cast("array<int>")
    empty_w = F.array().cast("array<double>")
    return (joined
            .withColumn("indices", F.coalesce(F.col("_p.idx"), empty_i))
            .withColumn("weights", F.coalesce(F.col("_p.weight"), empty_w))
            .drop("_p"))


@dataclass
class FeatureSet:
    """Features of one fit: the vocabulary and the weights of every document."""

    vocab: Vocabulary
    weights: DataFrame  # keys + carry + term, idx, weight


def fit_features(docs: DataFrame, counts: DataFrame, fit_filter: Column, keys: list[str],
                 cfg: ExperimentConfig, carry: list[str] = ()) -> FeatureSet:
    """Fit vocabulary and IDF on the documents selected by ``fit_filter``; weight all.

    ``fit_filter`` must be expressible on both ``docs`` and ``counts`` (for
    example ``split = 'train'`` or ``fold <> k``). N counts every selected
    document, also those without any term.
    """
    vocab = fit_vocabulary(counts.where(fit_filter), count_docs(docs.where(fit_filter)), cfg)
    return FeatureSet(vocab=vocab, weights=tfidf(counts, vocab, keys, cfg, carry))
