"""Stratified folds, cross-validated search and model selection.

The search reuses work across candidates: a fold's vocabulary, IDF and
weights depend only on the fold, so they are fitted once per fold and shared
by every model and parameter value (k feature sets instead of one per
candidate and fold). Linear fits are submitted from a small driver thread pool
so several MLlib jobs run at once.
"""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from polarity.config import LOGISTIC, NAIVE_BAYES, SVM, ExperimentConfig
from polarity.operators.features import FeatureSet, Vocabulary, fit_features, tfidf
from polarity.operators.metrics import confusion_matrix, metrics_from_counts
from polarity.operators.models import LinearTextModel, fit_linear, fit_naive_bayes, training_vectors
from polarity.operators.ordering import with_position


def fold_key(seed: int) -> F.Column:
    """The shuffle key of a review: md5 of '<seed>:<id>' in lower-case hex."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col("id")))


def fold_table(docs: DataFrame, k: int, seed: int) -> DataFrame:
    """id and fold of every train row: per label, position in key order mod k.

    Works on (id, label, key) only. Positions are exact but numbered by many
    tasks (``ordering.with_position``), so a label holding most of the corpus
    is not sorted in one task.
    """
    train = docs.where(F.col("split") == "train").select("id", "label", fold_key(seed).alias("_key"))
    positioned = with_position(train, ["_key", "id"], group_cols=["label"])
    return positioned.select("id", (F.col("position") % k).cast("int").alias("fold"))


def assign_folds(docs: DataFrame, k: int, seed: int) -> DataFrame:
    """``docs`` plus ``fold`` (null for test rows), joined on id."""
    return docs.join(fold_table(docs, k, seed), "id", "left")


def solver_partitions(docs: DataFrame, cfg: ExperimentConfig) -> int:
    """Partitions for solver input: one per ``solver_rows_per_partition`` rows."""
    n = docs.count()
    return max(1, -(-n // cfg.solver_rows_per_partition))


def candidates(grid: DataFrame) -> DataFrame:
    """Tuning candidates in configuration order (model_pos, param_pos)."""
    order = Window.orderBy("model_pos", "param_pos")
    # The grid is a handful of configuration rows.
    return grid.select("model", "model_pos", "param", "param_pos", "value",
                       (F.row_number().over(order) - 1).cast("int").alias("candidate"))


def macro_f1_by_side(preds: DataFrame) -> DataFrame:
    """macro-F1 per side ('train' / 'valid') of a fold's predictions."""
    counts = confusion_matrix(preds.withColumn("model", F.col("side")))
    return metrics_from_counts(counts).select(F.col("model").alias("side"), "macro_f1")


def side_column(k: int) -> F.Column:
    return F.when(F.col("fold") == k, F.lit("valid")).otherwise(F.lit("train"))


@dataclass
class FoldData:
    """Everything one fold shares across candidates."""

    k: int
    features: FeatureSet
    vocabulary_size: int
    vectors: DataFrame | None = None


@dataclass
class SearchResult:
    scores: DataFrame  # model, value, fold, side, macro_f1
    runs: list         # (model, start, end) of every fit with its evaluation, in seconds of one clock
    fits: list         # (model, value, fold, iterations) of every fit
    fitted: dict       # (model, value, fold) -> the model fitted on the other folds


def elapsed_shares(runs: list[tuple]) -> dict[str, float]:
    """Seconds of each model, where fits that run at the same time share it equally. They add up to the time that passed."""
    seconds = {name: 0.0 for name, _, _ in runs}
    moments = sorted({moment for _, start, end in runs for moment in (start, end)})
    for begin, stop in zip(moments[:-1], moments[1:], strict=True):
        running = [name for name, start, end in runs if start <= begin and stop <= end]
        for name in running:
            seconds[name] += (stop - begin) / len(running)
    return seconds


def prepare_folds(train_docs: DataFrame, train_counts: DataFrame, cfg: ExperimentConfig,
                  cut=lambda df: df, keep=lambda df: df) -> list[FoldData]:
    """Vocabulary, IDF and weights of every fold, fitted on the fold's training part.

    ``train_docs``: id, label, fold; ``train_counts``: id, label, fold, term, tf.
    ``cut`` materialises the small vocabularies and ``keep`` the weights, so every
    candidate starts from stored weights instead of recomputing the fold.
    """
    folds: list[FoldData] = []
    for k in range(cfg.cv_folds):
        fs = fit_features(train_docs, train_counts, F.col("fold") != k, ["id"], cfg, carry=["label", "fold"])
        vocab = cut(fs.vocab.table)
        v = Vocabulary(table=vocab, n_docs=fs.vocab.n_docs)
        weights = keep(tfidf(train_counts, v, ["id"], cfg, carry=["label", "fold"]))
        folds.append(FoldData(k=k, features=FeatureSet(vocab=v, weights=weights), vocabulary_size=vocab.count()))
    return folds


def search(train_docs: DataFrame, folds: list[FoldData], grid_rows: list, cfg: ExperimentConfig,
           models: tuple[str, ...]) -> SearchResult:
    """Cross-validate every candidate of ``grid_rows`` (model, param, value) over ``folds``.

    Each fit reads its fold's stored weights; its predictions on the held-out
    and fitting reviews come from the same weights (one join to the model
    table and one sum per review). Fits are independent Spark jobs submitted
    from a driver thread pool, so short jobs of several candidates overlap.
    """
    spark = train_docs.sparkSession
    keys = ["id"]
    docs = train_docs.select("id", "label", "fold")
    rows: list[tuple] = []
    fits: list[tuple] = []
    runs: list[tuple] = []
    fitted: dict[tuple, LinearTextModel] = {}

    def evaluate(model: LinearTextModel, fold: FoldData) -> list[tuple]:
        m = model.margins_from_weights(fold.features.weights, docs, keys, cfg)
        preds = m.withColumn("prediction", (F.col("margin") > 0).cast("int"))
        scored = macro_f1_by_side(preds.withColumn("side", side_column(fold.k))).collect()
        return [(model.name, float(model.value), fold.k, r["side"], float(r["macro_f1"])) for r in scored]

    def run_one(task):
        name, value, fold = task
        start = time.perf_counter()
        fit_filter = F.col("fold") != fold.k
        if name == NAIVE_BAYES:
            model = fit_naive_bayes(fold.features, train_docs, fit_filter, value,
                                    vocabulary_size=fold.vocabulary_size)
        else:
            model = fit_linear(name, value, fold.features, train_docs, keys, fit_filter, cfg,
                               vocabulary_size=fold.vocabulary_size, vectors=fold.vectors)
        fitted[name, float(value), fold.k] = model
        out = evaluate(model, fold)
        return (name, start, time.perf_counter()), out, (name, float(value), fold.k, model.iterations)

    linear = [m for m in models if m in (LOGISTIC, SVM)]
    if linear:
        parts = solver_partitions(train_docs, cfg)
        for fold in folds:
            if fold.vectors is None:
                fold.vectors = training_vectors(fold.features, train_docs, keys, F.col("fold") != fold.k,
                                                fold.vocabulary_size, parts, cfg.penalised_intercept)
    tasks = [(m, v, fold) for (m, _, v) in grid_rows if m in models for fold in folds]
    # Each fit is a chain of small jobs; running every candidate at once keeps the cores busy.
    workers = cfg.fit_parallelism or max(spark.sparkContext.defaultParallelism, len(tasks))
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(tasks)))) as pool:
        for run, out, fit in pool.map(run_one, tasks):
            runs.append(run)
            rows.extend(out)
            fits.append(fit)
    scores = spark.createDataFrame(rows, "model string, value double, fold int, side string, macro_f1 double")
    return SearchResult(scores=scores, runs=runs, fits=fits, fitted=fitted)


def cv_results_table(scores: DataFrame, grid: DataFrame, k: int) -> DataFrame:
    """One row per candidate: split0..k-1, mean/std (population) of valid, train mean, rank."""
    valid = scores.where(F.col("side") == "valid")
    splits = [F.max(F.when(F.col("fold") == i, F.col("macro_f1"))).alias(f"split{i}") for i in range(k)]
    per = valid.groupBy("model", "value").agg(
        *splits, F.avg("macro_f1").alias("mean_valid"), F.stddev_pop("macro_f1").alias("std_valid"))
    train = (scores.where(F.col("side") == "train").groupBy("model", "value")
             .agg(F.avg("macro_f1").alias("mean_train")))
    table = per.join(train, ["model", "value"])
    # rank = 1 + number of the model's candidates with a strictly higher mean (min rank).
    rank = F.rank().over(Window.partitionBy("model").orderBy(F.col("mean_valid").desc()))
    table = table.withColumn("rank", rank.cast("int"))
    order = grid.select("model", "value", "model_pos", "param_pos")
    return (table.join(order, ["model", "value"])
            .orderBy("model_pos", "param_pos")
            .select("model", "value", *[f"split{i}" for i in range(k)],
                    "mean_valid", "std_valid", "mean_train", "rank"))


def select_best_params(table: DataFrame, grid: DataFrame) -> DataFrame:
    """Per model: value with the highest mean validation macro-F1, ties to the first."""
    g = grid.select("model", "value", "param", "param_pos", "model_pos")
    joined = table.join(g, ["model", "value"])
    best = F.max_by(F.struct("value", "param", "mean_valid", "std_valid", "mean_train", "model_pos"),
                    F.struct(F.col("mean_valid"), -F.col("param_pos")))
    return (joined.groupBy("model").agg(best.alias("b"))
            .select("model", F.col("b.param").alias("param"), F.col("b.value").alias("value"),
                    F.col("b.mean_valid").alias("cv_macro_f1"), F.col("b.std_valid").alias("cv_std"),
                    (F.col("b.mean_train") - F.col("b.mean_valid")).alias("generalisation_gap"),
                    F.col("b.model_pos").alias("model_pos"))
            .orderBy("model_pos"))


def select_winner(best: DataFrame, k: int) -> DataFrame:
    """The model with the highest CV macro-F1 (ties to the first in the configuration)."""
    win = best.agg(F.max_by("model", F.struct(F.col("cv_macro_f1"), -F.col("model_pos"))).alias("winner"))
    return win.select("winner", F.lit(f"training {k}-fold CV macro-F1").alias("criterion"),
                      F.lit(False).alias("test_used_for_selection"), F.lit(k).cast("int").alias("cv_folds"))


# DuckDB statement over an ``experiment_grid`` view.
TUNING_CANDIDATES_SQL = """
SELECT model, model_pos, param, param_pos, value,
       CAST(row_number() OVER (ORDER BY model_pos, param_pos) - 1 AS INTEGER) AS candidate
FROM experiment_grid
"""
