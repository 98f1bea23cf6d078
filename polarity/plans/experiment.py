"""The experiment as one object: every stage built lazily, shared tables materialised once.

``Experiment(spark, tables_dir)`` reads the input tables and exposes each stage
as a property: the raw and clean review tables, folds, term counts, the
train-fitted vocabulary, models, predictions, metrics and report tables. Each
stage is computed on first use and reused by the later ones; tables read many
times (the document table, term counts, fold weights) are written as Parquet in
buckets of the review id below ``spark.checkpoint.dir``, so a lost executor
recomputes from stored data, not from the raw files.

Scientific invariants kept by construction:

* vocabulary, IDF and model parameters only ever see the fitting reviews
  (the train split, or a fold's training part);
* the train/test boundary of the files is never reshuffled;
* the selection record is written before any test prediction is made, and
  selection only reads cross-validation scores;
* only the text is a feature.
"""

from __future__ import annotations

import threading
import time
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property, reduce

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from polarity.config import (BASELINE, LOGISTIC, NAIVE_BAYES, SCORE_TYPES, SPLITS, SVM, DEFAULT_CONFIG,
                             ExperimentConfig)
from polarity.operators import audit as A
from polarity.operators import features as FT
from polarity.operators import metrics as M
from polarity.operators import tuning as TU
from polarity.operators.models import (LinearTextModel, fit_linear, fit_naive_bayes, naive_bayes_parameters,
                                       training_vectors)
from polarity.session import bucket_count, bucketed, cut_lineage, new_run_dir, read_table, spread_small_scan, stored
from polarity.sources import reviews as R

KEYS = ["id"]
DOC_CARRY = ["split", "label", "fold"]


class Experiment:
    """One experiment over the tables in ``tables_dir``."""

    def __init__(self, spark: SparkSession, tables_dir: str, cfg: ExperimentConfig = DEFAULT_CONFIG,
                 persist: bool = True, run_dir: str | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self.cfg = cfg
        self.persist = persist
        self._run_dir = run_dir
        self.timings: dict[str, dict[str, float]] = {}
        self._folds: list[TU.FoldData] | None = None
        self._fold_lock = threading.Lock()
        self.fitted_models: dict[str, LinearTextModel] = {}  # as fitted, before storage
        self.finished = False  # whether a whole run has stored its results

    # -- storage ------------------------------------------------------------------
    @property
    def run_dir(self) -> str:
        if self._run_dir is None:
            self._run_dir = new_run_dir(self.spark, "experiment")
        return self._run_dir

    def cut(self, df: DataFrame) -> DataFrame:
        return cut_lineage(df) if self.persist else df

    def by_id(self, df: DataFrame, name: str) -> DataFrame:
        """Store a table in buckets of the review id: steps by id then need no shuffle."""
        return bucketed(df, name, "id", self.buckets) if self.persist else df

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    # -- scan and cleaning ----------------------------------------------------------
    @cached_property
    def files(self) -> DataFrame:
        return spread_small_scan(self.table("review_files"), "path")

    @cached_property
    def raw(self) -> DataFrame:
        return R.ingest_review_files(self.files, self.cfg.max_file_bytes)

    @cached_property
    def _cleaning_and_size(self) -> tuple[A.Cleaning, int]:
        cleaning = A.Cleaning.of(self.raw)
        if not self.persist:
            return cleaning, 0
        seen = Observation()
        reviews = stored(cleaning.reviews.observe(seen, F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("size")), "reviews")
        return A.Cleaning(reviews, stored(A.text_verdicts(reviews), "verdicts")), seen.get["size"]

    @property
    def cleaning(self) -> A.Cleaning:
        """The cleaned reviews, written by the one pass over the raw files, and the verdict on each text."""
        return self._cleaning_and_size[0]

    @cached_property
    def buckets(self) -> int:
        return bucket_count(self.spark, self._cleaning_and_size[1], self.cfg.bucket_bytes)

    @cached_property
    def clean(self) -> DataFrame:
        """id, split, label, rating, text, text_hash of the surviving reviews."""
        return self.cleaning.clean_reviews()

    @cached_property
    def _docs_and_audit(self) -> tuple[DataFrame, dict]:
        folds = TU.fold_table(self.cleaning.kept, self.cfg.cv_folds, self.cfg.seed)
        judged = A.Cleaning(self.cleaning.reviews, self.cleaning.verdicts.join(folds, "id", "left")).judged_reviews("fold")
        if self.persist:
            judged, seen = A.counted_while_written(judged)
        docs = self.by_id(judged.where(F.col("verdict") == "kept").select(*A.CLEAN_COLUMNS, "fold"), "reviews")
        counts = seen.get if self.persist else self.cleaning.audit().first().asDict()
        A.assert_min_samples(*A.split_rows(counts), self.cfg.min_samples)
        A.assert_sound(self.cleaning.reviews, docs)
        return docs, counts

    @property
    def docs(self) -> DataFrame:
        """The clean table with folds (null for test reviews), kept by id for the per-document steps.

        Everything that is trained starts here, so this stops a run whose reviews
        violate a guard, are too few or leak from train to test.
        """
        return self._docs_and_audit[0]

    @property
    def audit(self) -> DataFrame:
        """One row with the counts of the audit, which were taken while the clean table was written."""
        return A.audit_row(self.spark, self._docs_and_audit[1])

    @cached_property
    def counts(self) -> DataFrame:
        """Term counts of every clean review: id, split, label, fold, term, tf."""
        cols = [*KEYS, *DOC_CARRY]
        # Grouping by id keeps one task per bucket; without it Spark would deal the files anew.
        packed = self.by_id(FT.packed_counts(self.docs, cols, self.cfg.ngram_max), "term_counts")
        return packed.select(*cols, F.inline("terms"))

    @property
    def train_docs(self) -> DataFrame:
        return self.docs.where(F.col("split") == "train")

    @property
    def train_counts(self) -> DataFrame:
        return self.counts.where(F.col("split") == "train")

    # -- features on the full training split ------------------------------------------
    @cached_property
    def vocab(self) -> FT.Vocabulary:
        """Vocabulary and IDF fitted on the training split only."""
        train = F.col("split") == "train"
        fitted = FT.fit_vocabulary(self.counts.where(train), FT.count_docs(self.docs.where(train)), self.cfg)
        return FT.Vocabulary(table=self.cut(fitted.table), n_docs=fitted.n_docs)

    @cached_property
    def features(self) -> FT.FeatureSet:
        """Weights of every clean review under the training vocabulary.

        Read by the naive Bayes fits, the training vectors and test scoring:
        stored once, still partitioned by id.
        """
        weights = self.by_id(FT.tfidf(self.counts, self.vocab, KEYS, self.cfg, carry=DOC_CARRY), "weights")
        return FT.FeatureSet(vocab=self.vocab, weights=weights)

    @cached_property
    def vocabulary_size(self) -> int:
        return self.vocab.table.count()

    @cached_property
    def train_rows(self) -> int:
        return self.train_docs.count()

    # -- naive Bayes at a fixed smoothing ---------------------------------------------------
    def naive_bayes(self, alpha: float = 1.0) -> LinearTextModel:
        return fit_naive_bayes(self.features, self.docs, F.col("split") == "train", alpha,
                               vocabulary_size=self.vocabulary_size)

    def naive_bayes_table(self, alpha: float = 1.0) -> DataFrame:
        return naive_bayes_parameters(self.features, self.docs, F.col("split") == "train", alpha)

    def test_predictions(self, model: LinearTextModel) -> DataFrame:
        """id, model, label, prediction, score over every clean test review.

        Every refitted model shares the full-training vocabulary, so the test
        reviews' stored weights are joined to the model table directly.
        """
        test = self.docs.where(F.col("split") == "test").select("id", "label")
        weights = self.features.weights.where(F.col("split") == "test")
        margins = model.margins_from_weights(weights, test, KEYS, self.cfg)
        return margins.select("id", F.lit(model.name).alias("model"), "label",
                              (F.col("margin") > 0).cast("int").alias("prediction"),
                              model.score_column().alias("score"))

    @cached_property
    def nb_test_predictions(self) -> DataFrame:
        return self.cut(self.test_predictions(self.naive_bayes(1.0)))

    @cached_property
    def baseline_predictions(self) -> DataFrame:
        return M.majority_baseline(self.cleaning.kept)

    @property
    def nb_and_baseline(self) -> DataFrame:
        return self.nb_test_predictions.unionByName(self.baseline_predictions)

    # -- tuning ------------------------------------------------------------------------------
    @cached_property
    def grid(self) -> DataFrame:
        return self.table("experiment_grid")

    @cached_property
    def grid_rows(self) -> list[tuple]:
        rows = self.grid.orderBy("model_pos", "param_pos").collect()
        return [(r["model"], r["param"], float(r["value"])) for r in rows]

    @cached_property
    def folds(self) -> list[TU.FoldData]:
        """Per-fold vocabularies and weights, shared by every model and candidate."""
        with self._fold_lock:
            if self._folds is None:
                docs = self.train_docs.select("id", "label", "fold")
                counts = self.train_counts.select("id", "label", "fold", "term", "tf")
                self._folds = TU.prepare_folds(docs, counts, self.cfg, cut=self.cut,
                                               keep=lambda df: self.by_id(df, "fold_weights"))
            return self._folds

    def search(self, models: tuple[str, ...]) -> TU.SearchResult:
        docs = self.train_docs.select("id", "label", "fold")
        return TU.search(docs, self.folds, self.grid_rows, self.cfg, models)

    @cached_property
    def nb_search(self) -> TU.SearchResult:
        return self.search((NAIVE_BAYES,))

    @cached_property
    def linear_search(self) -> TU.SearchResult:
        return self.search(tuple(m for m in (LOGISTIC, SVM) if m in self.cfg.models))

    @cached_property
    def cv_scores(self) -> DataFrame:
        """Scores of both searches; they share the folds and run side by side."""
        self.folds
        with ThreadPoolExecutor(max_workers=2) as pool:
            nb, linear = pool.submit(lambda: self.nb_search), pool.submit(lambda: self.linear_search)
            scores = nb.result().scores.unionByName(linear.result().scores)
        return self.cut(scores) if self.persist else scores

    @cached_property
    def search_seconds(self) -> dict[str, float]:
        return TU.elapsed_shares(self.nb_search.runs + self.linear_search.runs)

    @cached_property
    def cv_table(self) -> DataFrame:
        return TU.cv_results_table(self.cv_scores, self.grid, self.cfg.cv_folds)

    @cached_property
    def best_params(self) -> DataFrame:
        return TU.select_best_params(self.cv_table, self.grid)

    @cached_property
    def best_rows(self) -> list:
        return self.best_params.collect()

    @cached_property
    def held_out_predictions(self) -> DataFrame:
        """Every training review as each model sees it that was fitted, at its selected value, on the other folds only."""
        fitted = {**self.nb_search.fitted, **self.linear_search.fitted}
        parts = []
        for row in self.best_rows:
            for fold in self.folds:
                model, inside = fitted[row["model"], row["value"], fold.k], F.col("fold") == fold.k
                margins = model.margins_from_weights(fold.features.weights.where(inside), self.train_docs.where(inside).select("id", "label"), KEYS, self.cfg)
                parts.append(margins.select("id", F.lit(model.name).alias("model"), "label", (F.col("margin") > 0).cast("int").alias("prediction"),
                                            model.score_column().alias("score")))
        return stored(reduce(DataFrame.unionByName, parts), "held-out-predictions")

    @cached_property
    def selection(self) -> DataFrame:
        """The selection record, written before any test prediction and read back."""
        record = TU.select_winner(self.best_params, self.cfg.cv_folds)
        path = f"{self.run_dir}/selection"
        record.coalesce(1).write.mode("overwrite").json(path)
        return self.spark.read.schema(record.schema).json(path)

    @cached_property
    def winner(self) -> str:
        return self.selection.first()["winner"]

    # -- refit, store, load --------------------------------------------------------------------
    def model_path(self, name: str) -> str:
        return f"{self.run_dir}/models/{name}"

    @cached_property
    def refit_models(self) -> dict[str, LinearTextModel]:
        """Each model refitted at its best value on the full training split, stored and reloaded.

        The fits are independent, so they are submitted concurrently.
        """
        train = F.col("split") == "train"
        self.selection  # the selection record exists before any model sees test data
        if any(r["model"] != NAIVE_BAYES for r in self.best_rows):
            self.train_vectors  # shared input of the linear fits, materialised once

        def refit(row) -> tuple[str, LinearTextModel]:
            start = time.perf_counter()
            if row["model"] == NAIVE_BAYES:
                model = self.naive_bayes(row["value"])
            else:
                model = fit_linear(row["model"], row["value"], self.features, self.docs, KEYS, train,
                                   self.cfg, vocabulary_size=self.vocabulary_size,
                                   vectors=self.train_vectors)
            self.fitted_models[row["model"]] = model
            model.save(self.model_path(row["model"]))
            self.timings.setdefault(row["model"], {})["refit_seconds"] = time.perf_counter() - start
            return row["model"], LinearTextModel.load(self.spark, self.model_path(row["model"]))

        with ThreadPoolExecutor(max_workers=max(1, len(self.best_rows))) as pool:
            fitted = dict(pool.map(refit, self.best_rows))
        return {r["model"]: fitted[r["model"]] for r in self.best_rows}

    @cached_property
    def train_vectors(self) -> DataFrame:
        return training_vectors(self.features, self.docs, KEYS, F.col("split") == "train", self.vocabulary_size,
                                TU.solver_partitions(self.train_docs, self.cfg), self.cfg.penalised_intercept)

    def load_selected(self) -> LinearTextModel:
        """The winner as stored by the refit, loaded from storage (never refitted)."""
        self.refit_models
        return LinearTextModel.load(self.spark, self.model_path(self.winner))

    @cached_property
    def all_predictions(self) -> DataFrame:
        """Every refitted model and the baseline over the clean test rows, written and timed model by model."""
        path = f"{self.run_dir}/predictions"
        self.features  # shared by all models, so it counts for none of them
        tables = {name: lambda m=model: self.test_predictions(m) for name, model in self.refit_models.items()}
        for name, predictions in {**tables, BASELINE: lambda: self.baseline_predictions}.items():
            start = time.perf_counter()
            typed = predictions().withColumn("score_type", _score_type(F.col("model")))
            typed.drop("model").write.mode("overwrite").parquet(f"{path}/model={name}")
            self.timings.setdefault(name, {})["predict_and_score_seconds"] = time.perf_counter() - start
        return self.spark.read.parquet(path).select("id", "model", "label", "prediction", "score", "score_type")

    # -- evaluation -------------------------------------------------------------------------------
    @cached_property
    def test_metrics(self) -> DataFrame:
        return M.classification_metrics(self.all_predictions)

    @cached_property
    def bootstrap_all(self) -> DataFrame:
        models = [r["model"] for r in self.best_rows] + [BASELINE]
        return self.cut(M.paired_bootstrap(self.all_predictions, models, self.cfg.bootstrap_repeats,
                                           self.cfg.seed))

    def model_comparison(self) -> DataFrame:
        best = self.best_params.select("model", "cv_macro_f1", "cv_std", "model_pos")
        timing_rows = [(m, float(self.search_seconds.get(m, 0.0)),
                        float(self.timings.get(m, {}).get("refit_seconds", 0.0)),
                        float(self.timings.get(m, {}).get("predict_and_score_seconds", 0.0)),
                        int(self.refit_models[m].vocabulary_size)) for m in self.refit_models]
        timing = self.spark.createDataFrame(
            timing_rows, "model string, search_seconds double, refit_seconds double, "
                         "predict_and_score_seconds double, vocabulary_size bigint")
        return (best.join(self.test_metrics, "model").join(timing, "model").orderBy("model_pos")
                .select("model", "cv_macro_f1", "cv_std", "accuracy", "precision", "recall", "f1",
                        "macro_f1", "roc_auc", "search_seconds", "refit_seconds",
                        "predict_and_score_seconds", "vocabulary_size"))

    def report_model_table(self) -> DataFrame:
        ci = M.accuracy_ci(self.bootstrap_all, self.all_predictions).select(
            "model", F.col("lo").alias("ci_lo"), F.col("hi").alias("ci_hi"))
        return self.model_comparison().join(ci, "model").select(
            "model", "cv_macro_f1", "accuracy", "precision", "recall", "macro_f1", "roc_auc",
            "search_seconds", "ci_lo", "ci_hi")

    def report_headline(self) -> DataFrame:
        sizes = self.audit.select("original_rows", "clean_rows", *[(F.col(f"{s}_0") + F.col(f"{s}_1")).alias(f"{s}_rows") for s in SPLITS])
        table = self.report_model_table()
        win = table.join(self.selection.select(F.col("winner").alias("model")), "model").select(
            F.col("model").alias("winner"), "accuracy", "macro_f1", "ci_lo", "ci_hi")
        base = self.all_predictions.where(F.col("model") == BASELINE).agg(
            F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("baseline_accuracy"))
        return (sizes.crossJoin(win).crossJoin(base)
                .select(F.col("clean_rows").cast("bigint"), "train_rows", "test_rows",
                        (F.col("original_rows") - F.col("clean_rows")).cast("bigint").alias("removed"),
                        "winner", "accuracy", "macro_f1", "ci_lo", "ci_hi", "baseline_accuracy",
                        (100.0 * (F.col("accuracy") - F.col("baseline_accuracy"))).alias("gain_points")))

    def report_fit_details(self) -> DataFrame:
        n_cand = {m: sum(1 for (g, _, _) in self.grid_rows if g == m) for m in self.refit_models}
        rows = [(m, float(self.search_seconds.get(m, 0.0)) / max(1, n_cand[m] * self.cfg.cv_folds),
                 float(self.timings.get(m, {}).get("refit_seconds", 0.0)),
                 int(self.refit_models[m].vocabulary_size)) for m in self.refit_models]
        extra = self.spark.createDataFrame(
            rows, "model string, fit_seconds_per_fold double, refit_seconds double, vocabulary_size bigint")
        return (self.best_params.join(extra, "model").orderBy("model_pos")
                .select("model", "param", "value", "cv_std", "generalisation_gap", "vocabulary_size",
                        "fit_seconds_per_fold", "refit_seconds"))

    def test_leader(self) -> DataFrame:
        comp = self.model_comparison().join(self.best_params.select("model", "model_pos"), "model")
        leader = comp.agg(F.max_by(F.struct("model", "accuracy"),
                                   F.struct(F.col("accuracy"), -F.col("model_pos"))).alias("l"))
        win = comp.join(self.selection.select(F.col("winner").alias("model")), "model") \
            .select(F.col("model").alias("winner"), F.col("accuracy").alias("winner_accuracy"))
        return leader.crossJoin(win).select(
            F.col("l.model").alias("leader"), F.col("l.accuracy").alias("leader_accuracy"), "winner",
            (100.0 * (F.col("l.accuracy") - F.col("winner_accuracy"))).alias("gap_points"))

    def fastest_model(self) -> DataFrame:
        comp = self.model_comparison()
        fast = comp.agg(F.min_by(F.struct("model", "search_seconds", "accuracy"),
                                 F.col("search_seconds")).alias("f"))
        win = comp.join(self.selection.select(F.col("winner").alias("model")), "model") \
            .select(F.col("model").alias("winner"), F.col("accuracy").alias("winner_accuracy"))
        return fast.crossJoin(win).select(
            F.col("f.model").alias("fastest"), F.col("f.search_seconds").alias("search_seconds"),
            F.col("f.accuracy").alias("accuracy"), "winner",
            (100.0 * (F.col("f.accuracy") - F.col("winner_accuracy"))).alias("accuracy_gap_points"))

    def linear_feature_weights(self, count: int = 18) -> DataFrame:
        parts = [extreme_weights(self.refit_models[m].table, count).withColumn("model", F.lit(m))
                 for m in (LOGISTIC, SVM) if m in self.refit_models]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.select("model", "direction", "rank", "term", "weight")


def _score_type(model: F.Column) -> F.Column:
    expr = None
    for name, kind in SCORE_TYPES.items():
        expr = F.when(model == name, F.lit(kind)) if expr is None else expr.when(model == name, F.lit(kind))
    return expr


def extreme_weights(table: DataFrame, count: int = 18) -> DataFrame:
    """The ``count`` lowest (ascending) and highest (descending) term weights, ties by term."""
    low = table.orderBy(F.col("weight").asc(), F.col("term").asc()).limit(count)
    high = table.orderBy(F.col("weight").desc(), F.col("term").asc()).limit(count)
    lr = F.row_number().over(Window.orderBy(F.col("weight").asc(), F.col("term").asc()))
    hr = F.row_number().over(Window.orderBy(F.col("weight").desc(), F.col("term").asc()))
    # Each side holds ``count`` rows after the top-k, so numbering them in one task is cheap.
    return (low.select(F.lit("negative").alias("direction"), lr.cast("int").alias("rank"), "term", "weight")
            .unionByName(high.select(F.lit("positive").alias("direction"), hr.cast("int").alias("rank"),
                                     "term", "weight")))
