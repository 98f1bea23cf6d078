"""Jobs over an input folder: one function per result table, each ``(spark, tables_dir)``.

Every job reads the tables it needs from ``tables_dir`` (``<name>.parquet``)
and returns a DataFrame; jobs that persist something (clean table, models,
exports) write below the shared storage folder of ``spark.checkpoint.dir``.

Jobs of one session over the same folder share one ``Experiment``, so the
cross-validated search, the refitted models and the selection record are
computed once per session and then read by every report job, the way a team
runs the experiment once and queries its results many times.
"""

from __future__ import annotations

import json
import threading
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polarity.config import BASELINE, LOGISTIC, NAIVE_BAYES, SVM, DEFAULT_CONFIG, SMALL_CONFIG, ExperimentConfig
from polarity.operators import audit as A
from polarity.operators import features as FT
from polarity.operators import metrics as M
from polarity.operators import tuning as TU
from polarity.operators.models import LinearTextModel
from polarity.operators.scoring import explain_texts, rejects, score_texts
from polarity.operators.similarity import near_duplicate_reviews as near_duplicates
from polarity.plans import analysis as AN
from polarity.plans.experiment import KEYS, Experiment, extreme_weights
from polarity.session import new_run_dir, read_table, spread_small_scan, stored
from polarity.sources import manifest as MF
from polarity.sources import pages as PG
from polarity.sources import requests as RQ
from polarity.sources import reviews as R
from polarity.sources.export import read_reviews_csv, write_reviews_csv

_LOCK = threading.Lock()
_EXPERIMENTS: dict[tuple, Experiment] = {}
_defaults = DEFAULT_CONFIG


def configure(**changes) -> None:
    """Change settings of all later jobs that are not given a configuration of their own.

    A corpus with fewer than 10,000 clean reviews is only trained on after, for
    example, ``configure(min_samples=500)``.
    """
    global _defaults
    _defaults = _defaults.with_(**changes).checked()


def experiment(spark: SparkSession, tables_dir: str, cfg: ExperimentConfig | None = None) -> Experiment:
    """The session's experiment over ``tables_dir`` (created on first use). A configuration that can't run is refused."""
    cfg = (cfg or _defaults).checked()
    key = (spark.sparkContext.applicationId, tables_dir.rstrip("/"), cfg)
    with _LOCK:
        if key not in _EXPERIMENTS:
            _EXPERIMENTS[key] = Experiment(spark, tables_dir, cfg)
        return _EXPERIMENTS[key]


def forget_experiments() -> None:
    """Drop the per-session experiments (the next job starts from the tables)."""
    with _LOCK:
        _EXPERIMENTS.clear()


def _files(spark, d):
    return spread_small_scan(read_table(spark, d, "review_files"), "path")


def _raw(spark, d):
    return R.ingest_review_files(_files(spark, d))


def _cleaning(spark, d):
    return A.Cleaning.of(_raw(spark, d))


# -- scan, manifest, pages ------------------------------------------------------------

def ingest_review_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw labelled reviews; writes the raw table, the quarantine and the balance check."""
    files = _files(spark, tables_dir)
    out = new_run_dir(spark, "ingest")
    R.ingest_review_files(files).write.mode("overwrite").parquet(f"{out}/raw_reviews")
    R.reject_bad_review_files(files).write.mode("overwrite").parquet(f"{out}/quarantine")
    raw = spark.read.parquet(f"{out}/raw_reviews")
    R.corpus_balance(raw).write.mode("overwrite").parquet(f"{out}/balance")
    return raw


def reject_bad_review_files(spark, tables_dir):
    return R.reject_bad_review_files(_files(spark, tables_dir))


def corpus_balance(spark, tables_dir):
    return R.corpus_balance(_raw(spark, tables_dir))


def file_manifest(spark, tables_dir):
    out = new_run_dir(spark, "manifest")
    MF.file_manifest(_files(spark, tables_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def verify_file_manifest(spark, tables_dir, strict: bool = False):
    """Current files against the stored manifest. A strict run stores the same table and fails if any file differs."""
    verified = MF.verify_file_manifest(_files(spark, tables_dir), read_table(spark, tables_dir, "file_digests"))
    if strict:
        verified = stored(verified, "manifest")
        MF.assert_manifest_ok(verified)
    return verified


def discover_archive_link(spark, tables_dir):
    return PG.discover_archive_link(read_table(spark, tables_dir, "landing_pages"))


def page_text(spark, tables_dir):
    return PG.page_text(read_table(spark, tables_dir, "landing_pages"))


# -- cleaning and audit ------------------------------------------------------------------

def clean_text(spark, tables_dir):
    return A.clean_text_table(_raw(spark, tables_dir))


def review_text_profile(spark, tables_dir):
    return A.review_text_profile(_raw(spark, tables_dir))


def review_guards(spark, tables_dir):
    return A.review_guards(_raw(spark, tables_dir))


def clean_reviews(spark: SparkSession, tables_dir: str, min_samples: int | None = None) -> DataFrame:
    """The clean table, written partitioned by split; its audit is counted in the same pass. Every guard holds."""
    cleaning = experiment(spark, tables_dir).cleaning
    judged, seen = A.counted_while_written(cleaning.judged_reviews())
    out = new_run_dir(spark, "clean")
    judged.where(F.col("verdict") == "kept").select(*A.CLEAN_COLUMNS).write.partitionBy("split").parquet(f"{out}/reviews")
    A.audit_table(A.audit_row(spark, seen.get)).coalesce(1).write.json(f"{out}/data_audit")
    clean = spark.read.parquet(f"{out}/reviews").select(*A.CLEAN_COLUMNS)
    A.assert_min_samples(*A.split_rows(seen.get), _defaults.min_samples if min_samples is None else min_samples)
    A.assert_sound(cleaning.reviews, clean)
    return clean


def data_audit(spark, tables_dir):
    return _cleaning(spark, tables_dir).data_audit()


def label_conflicts(spark, tables_dir):
    return _cleaning(spark, tables_dir).label_conflicts()


def duplicate_groups(spark, tables_dir):
    return _cleaning(spark, tables_dir).duplicate_groups()


def cross_split_overlap(spark, tables_dir):
    return _cleaning(spark, tables_dir).cross_split_overlap()


def near_duplicate_reviews(spark, tables_dir, threshold: float = 0.8):
    """Reviews that are nearly the same text, before anything is removed; leaks from train to test are flagged."""
    return near_duplicates(experiment(spark, tables_dir).cleaning.reviews, threshold)


def _clean(spark, tables_dir):
    return experiment(spark, tables_dir).clean


def _kept(spark, tables_dir):
    """The clean reviews without their texts."""
    return _cleaning(spark, tables_dir).kept


def leakage_check(spark, tables_dir):
    return A.leakage_check(_kept(spark, tables_dir))


def class_counts(spark, tables_dir):
    return A.class_counts(_kept(spark, tables_dir))


def word_length_stats(spark, tables_dir):
    return A.word_length_stats(_kept(spark, tables_dir))


def word_length_stats_approx(spark, tables_dir):
    return A.word_length_stats_approx(_kept(spark, tables_dir))


def length_histogram(spark, tables_dir):
    return A.length_histogram(_kept(spark, tables_dir))


def min_samples_guard(spark, tables_dir, min_samples: int = DEFAULT_CONFIG.min_samples):
    return A.min_samples_guard(_kept(spark, tables_dir), min_samples)


def export_reviews_csv(spark, tables_dir):
    out = new_run_dir(spark, "export")
    write_reviews_csv(_clean(spark, tables_dir), f"{out}/reviews_csv")
    return read_reviews_csv(spark, f"{out}/reviews_csv")


# -- features ---------------------------------------------------------------------------------

def tokenize_reviews(spark, tables_dir):
    return FT.tokenize_reviews(_clean(spark, tables_dir))


def term_counts(spark, tables_dir):
    e = experiment(spark, tables_dir)
    return e.counts.select("id", "term", "split", "tf")


def doc_frequency(spark, tables_dir):
    e = experiment(spark, tables_dir)
    return FT.doc_frequency(e.train_counts)


def build_vocabulary(spark, tables_dir):
    return experiment(spark, tables_dir).vocab.table


def tfidf_features(spark, tables_dir):
    return experiment(spark, tables_dir).features.weights.select("id", "term", "split", "idx", "weight")


def feature_vectors(spark, tables_dir):
    e = experiment(spark, tables_dir)
    arrays = FT.feature_arrays(e.docs.select("id", "split", "label"), e.features.weights, KEYS)
    return arrays.select("id", "split", "label", F.lit(e.vocabulary_size).cast("int").alias("size"),
                         "indices", "weights")


def known_feature_count(spark, tables_dir):
    e = experiment(spark, tables_dir)
    return FT.known_feature_count(e.docs.select("id", "split"), e.features.weights, KEYS)


def vocabulary_size(spark, tables_dir):
    e = experiment(spark, tables_dir)
    cap = e.cfg.max_features
    return spark.createDataFrame([(e.vocabulary_size, cap, e.vocabulary_size == cap, e.train_rows)],
                                 "vocabulary_size bigint, cap bigint, capped boolean, train_rows bigint")


# -- folds and tuning -------------------------------------------------------------------------

def cv_folds(spark, tables_dir):
    return experiment(spark, tables_dir).train_docs.select("id", "label", "fold")


def fold_vocabularies(spark, tables_dir):
    e = experiment(spark, tables_dir)
    parts = []
    for k in range(e.cfg.cv_folds):
        keep = F.col("fold") != k
        vocab = FT.fit_vocabulary(e.train_counts.where(keep), FT.count_docs(e.train_docs.where(keep)), e.cfg)
        parts.append(vocab.table.select(F.lit(k).alias("fold"), "term", "idx", "df", "idf"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def tuning_candidates(spark, tables_dir):
    return TU.candidates(read_table(spark, tables_dir, "experiment_grid"))


def naive_bayes_fit(spark, tables_dir):
    return experiment(spark, tables_dir).naive_bayes_table(1.0)


def naive_bayes_test_scores(spark, tables_dir):
    return experiment(spark, tables_dir).nb_test_predictions


def nb_feature_weights(spark, tables_dir):
    return extreme_weights(experiment(spark, tables_dir).naive_bayes(1.0).table, 18)


def nb_feature_weights_top12(spark, tables_dir):
    return nb_feature_weights(spark, tables_dir).where(F.col("rank") <= 12)


def cv_search_naive_bayes(spark, tables_dir):
    scores = experiment(spark, tables_dir).nb_search.scores
    return scores.select(F.col("value").alias("alpha"), "fold", "side", "macro_f1")


def cv_search_linear(spark, tables_dir):
    scores = experiment(spark, tables_dir).linear_search.scores
    return scores.select("model", F.col("value").alias("c"), "fold", "side", "macro_f1")


def cv_results_table(spark, tables_dir):
    return experiment(spark, tables_dir).cv_table


def select_best_params(spark, tables_dir):
    return experiment(spark, tables_dir).best_params.drop("model_pos")


def select_winner(spark, tables_dir):
    return experiment(spark, tables_dir).selection


def refit_selected_models(spark, tables_dir):
    """Refit, store and reload each model; ``stored`` is true when the reloaded model scores like the fitted one."""
    e = experiment(spark, tables_dir)
    rows = []
    for name, model in e.refit_models.items():
        same = e.test_predictions(e.fitted_models[name]).select("id", F.col("score").alias("a")).join(
            e.test_predictions(model).select("id", F.col("score").alias("b")), "id", "full_outer")
        close = F.coalesce(F.abs(F.col("a") - F.col("b")) <= 1e-9, F.lit(False))  # sums may differ in their last bits
        stored = same.where(~close).limit(1).count() == 0
        rows.append((name, float(model.value), int(model.vocabulary_size), stored))
    return spark.createDataFrame(rows, "model string, value double, vocabulary_size bigint, stored boolean")


def convergence_guard(spark, tables_dir):
    """Iterations of every linear fit against its limit (a non-converged fit stops the run)."""
    e = experiment(spark, tables_dir)
    limits = {LOGISTIC: e.cfg.lr_max_iter, SVM: e.cfg.svm_max_iter}
    rows = [(m, v, k, it, limits[m], it < limits[m]) for (m, v, k, it) in e.linear_search.fits]
    for name, model in e.refit_models.items():
        if name in limits:
            rows.append((name, model.value, None, model.iterations, limits[name], model.iterations < limits[name]))
    return spark.createDataFrame(
        rows, "model string, value double, fold int, iterations int, max_iter int, converged boolean")


# -- evaluation ---------------------------------------------------------------------------------

def majority_baseline(spark, tables_dir):
    return M.majority_baseline(_kept(spark, tables_dir))


def _nb_and_baseline(spark, tables_dir):
    return experiment(spark, tables_dir).nb_and_baseline


def confusion_matrix(spark, tables_dir):
    return M.confusion_matrix(_nb_and_baseline(spark, tables_dir))


def classification_metrics(spark, tables_dir):
    return M.classification_metrics(_nb_and_baseline(spark, tables_dir))


def classification_report(spark, tables_dir):
    return M.classification_report(_nb_and_baseline(spark, tables_dir))


def roc_curve(spark, tables_dir):
    return M.roc_curve(experiment(spark, tables_dir).nb_test_predictions)


def paired_bootstrap(spark, tables_dir):
    e = experiment(spark, tables_dir)
    return M.paired_bootstrap(e.nb_and_baseline, [NAIVE_BAYES, BASELINE], e.cfg.bootstrap_repeats, e.cfg.seed)


def accuracy_ci(spark, tables_dir):
    e = experiment(spark, tables_dir)
    boot = e.cut(M.paired_bootstrap(e.nb_and_baseline, [NAIVE_BAYES, BASELINE], e.cfg.bootstrap_repeats,
                                    e.cfg.seed))
    return M.accuracy_ci(boot, e.nb_and_baseline).select("model", "accuracy", "lo", "hi")


def winner_difference_ci(spark, tables_dir):
    e = experiment(spark, tables_dir)
    boot = M.paired_bootstrap(e.nb_and_baseline, [NAIVE_BAYES, BASELINE], e.cfg.bootstrap_repeats, e.cfg.seed)
    return M.difference_ci(boot, NAIVE_BAYES)


def accuracy_by_length(spark, tables_dir):
    e = experiment(spark, tables_dir)
    return M.accuracy_by_length(e.nb_test_predictions, e.docs.where(F.col("split") == "test"))


def error_examples(spark, tables_dir):
    e = experiment(spark, tables_dir)
    return M.error_examples(e.nb_test_predictions, e.docs.where(F.col("split") == "test"))


def error_examples_display(spark, tables_dir, show: str = "all"):
    return M.error_examples_display(error_examples(spark, tables_dir), show)


def error_counts_by_direction(spark, tables_dir):
    return M.error_counts_by_direction(_nb_and_baseline(spark, tables_dir))


def correctness_patterns(spark, tables_dir):
    return M.correctness_patterns(_nb_and_baseline(spark, tables_dir))


# -- all models and report tables ---------------------------------------------------------------

def predict_test_all_models(spark, tables_dir):
    return experiment(spark, tables_dir).all_predictions


MODEL_ORDER = (NAIVE_BAYES, LOGISTIC, SVM, BASELINE)


def bootstrap_all_models(spark, tables_dir):
    return experiment(spark, tables_dir).bootstrap_all.select("rep", "model", "accuracy")


def model_agreement(spark, tables_dir):
    e = experiment(spark, tables_dir)
    return AN.model_agreement(e.all_predictions, list(e.refit_models))


def linear_objectives(spark, tables_dir):
    return AN.linear_objectives(experiment(spark, tables_dir))


def pipeline_search(spark, tables_dir):
    return AN.pipeline_search(experiment(spark, tables_dir))


def _winner_tables(e: Experiment) -> dict[str, DataFrame]:
    return {
        "winner_differences": AN.winner_differences(e.bootstrap_all, e.all_predictions, e.winner),
        "winner_analysis": AN.winner_analysis(e.all_predictions, e.docs.where(F.col("split") == "test"), e.load_selected()),
    }


def _stored_winner_table(e: Experiment, name: str) -> DataFrame:
    table = _winner_tables(e)[name]
    _write_table(e.spark, f"{e.run_dir}/results", name, table, "csv")
    return table


def winner_differences(spark, tables_dir):
    """The winner against every other model; also stored with the exported results."""
    return _stored_winner_table(experiment(spark, tables_dir), "winner_differences")


def winner_analysis(spark, tables_dir):
    """The winner by review length and its extreme terms; also stored with the exported results."""
    return _stored_winner_table(experiment(spark, tables_dir), "winner_analysis")


def configured_experiment(spark, tables_dir, cfg: ExperimentConfig = SMALL_CONFIG):
    """A whole run under the given configuration, stored with its results; one row per model."""
    e = experiment(spark, tables_dir, cfg)
    summary = AN.run_summary(e)
    _write_tables(spark, f"{e.run_dir}/results", {"run_config": _config_table(e), "summary": summary}, "json")
    return summary


def verify_stored_results(spark, tables_dir, run_dir: str | None = None):
    """Audit the stored results of a whole run, by default of this session's. It runs first only if it has not yet."""
    e = experiment(spark, tables_dir)
    if run_dir is None and not e.finished:
        run_experiment(spark, tables_dir)
    return AN.verify_stored_results(e.cleaning.kept, verify_file_manifest(spark, tables_dir), run_dir or e.run_dir, list(e.cfg.models))


def predictions_wide(preds: DataFrame) -> DataFrame:
    wide = preds.groupBy("id", "label").pivot("model", list(MODEL_ORDER)).agg(
        F.first("prediction").alias("prediction"), F.first("score").alias("score"))
    cols = []
    for m in MODEL_ORDER:
        cols += [F.col(f"{m}_prediction").cast("int"), F.col(f"{m}_score").cast("double")]
    return wide.select("id", "label", *cols)


def predictions_wide_export(spark, tables_dir):
    """Wide predictions written as gzip CSV with an order-insensitive digest of the rows."""
    e = experiment(spark, tables_dir)
    wide = predictions_wide(e.all_predictions)
    out = f"{e.run_dir}/predictions_wide"
    wide.write.mode("overwrite").option("header", True).option("compression", "gzip").csv(f"{out}/csv")
    digest = wide.agg(F.sum(F.xxhash64(*wide.columns).cast("decimal(38,0)")).cast("string").alias("digest"),
                      F.count(F.lit(1)).alias("rows"))
    digest.coalesce(1).write.mode("overwrite").json(f"{out}/digest")
    return wide


def model_comparison(spark, tables_dir):
    return experiment(spark, tables_dir).model_comparison()


def report_model_table(spark, tables_dir):
    return experiment(spark, tables_dir).report_model_table()


def report_headline(spark, tables_dir):
    return experiment(spark, tables_dir).report_headline()


def report_fit_details(spark, tables_dir):
    return experiment(spark, tables_dir).report_fit_details()


def test_leader(spark, tables_dir):
    return experiment(spark, tables_dir).test_leader()


def fastest_model(spark, tables_dir):
    return experiment(spark, tables_dir).fastest_model()


def linear_feature_weights(spark, tables_dir):
    return experiment(spark, tables_dir).linear_feature_weights()


def figure_data(spark, tables_dir):
    """Write the series of the five report figures; returns one row per written table."""
    e = experiment(spark, tables_dir)
    nb_top = extreme_weights(e.refit_models[NAIVE_BAYES].table, 18).where(F.col("rank") <= 12) \
        .withColumn("model", F.lit(NAIVE_BAYES))
    lin_top = e.linear_feature_weights().where(F.col("rank") <= 12)
    series = {
        "comparison": e.model_comparison(),
        "confusion": M.confusion_matrix(e.all_predictions),
        "roc": _roc_all(e),
        "class_balance": A.class_counts(e.cleaning.kept),
        "length_histogram": A.length_histogram(e.cleaning.kept),
        "weights": nb_top.unionByName(lin_top.select(*nb_top.columns)),
    }
    return _write_tables(spark, f"{e.run_dir}/figures", series, "parquet")


def _roc_all(e: Experiment) -> DataFrame:
    parts = [M.roc_curve(e.all_predictions.where(F.col("model") == m)).withColumn("model", F.lit(m))
             for m in e.refit_models]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _write_table(spark, root: str, name: str, df: DataFrame, fmt: str) -> tuple:
    path = f"{root}/{name}"
    writer = df.coalesce(1).write.mode("overwrite") if fmt != "parquet" else df.write.mode("overwrite")
    if fmt == "csv":
        writer.option("header", True).csv(path)
    elif fmt == "json":
        writer.json(path)
    else:
        writer.parquet(path)
    return name, fmt, path, spark.read.format(fmt).option("header", True).load(path).count()


def _write_tables(spark, root: str, tables: dict[str, DataFrame], fmt: str) -> DataFrame:
    """Write each table below ``root``; the writes are independent jobs and run side by side."""
    with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
        rows = list(pool.map(lambda item: _write_table(spark, root, item[0], item[1], fmt), tables.items()))
    return spark.createDataFrame(rows, "table string, format string, path string, rows bigint")


def _config_table(e: Experiment) -> DataFrame:
    return e.spark.createDataFrame([(json.dumps(e.cfg.__dict__, default=list),)], "config string")


def results_export(spark, tables_dir):
    """Write every result table: JSON for records, CSV for tables, Parquet for predictions."""
    e = experiment(spark, tables_dir)
    root = f"{e.run_dir}/results"
    listing = _write_tables(spark, root, {
        "data_audit": A.audit_table(e.audit),
        "selection": e.selection,
        "metrics": e.test_metrics,
        "run_config": _config_table(e),
    }, "json")
    cv = {f"cv_{m}": e.cv_table.where(F.col("model") == m) for m in e.refit_models}
    listing = listing.unionByName(_write_tables(spark, root, {
        **cv,
        "model_comparison": e.model_comparison(),
        # Stored first: the few examples then go to one file without the texts' scan in that task.
        "errors": e.cut(M.error_examples(e.all_predictions.where(F.col("model") == e.winner),
                                         e.docs.where(F.col("split") == "test"))),
        **_winner_tables(e),
    }, "csv"))
    return listing.unionByName(_write_tables(spark, root, {"predictions": e.all_predictions}, "parquet"))


def run_experiment(spark, tables_dir):
    """The whole experiment end to end; returns the headline row of the report."""
    e = experiment(spark, tables_dir)
    # Shared stages first (selection before any test prediction), then the two
    # independent writers side by side.
    e.cv_table, e.selection, e.winner, e.refit_models, e.all_predictions, e.test_metrics, e.bootstrap_all
    with ThreadPoolExecutor(max_workers=2) as pool:
        for done in [pool.submit(results_export, spark, tables_dir), pool.submit(figure_data, spark, tables_dir)]:
            done.result()
    e.finished = True
    return e.report_headline()


# -- scoring requests and documents ------------------------------------------------------------

def distinct_requests(spark, tables_dir):
    return RQ.distinct_requests(read_table(spark, tables_dir, "score_requests"))


def _requests(spark, tables_dir):
    return distinct_requests(spark, tables_dir).withColumnRenamed("first_received_at", "received_at")


def validate_score_requests(spark, tables_dir):
    """Status of every request. It depends on the vocabulary alone, so no model is fitted."""
    e = experiment(spark, tables_dir)
    terms = e.vocab.table.select("term", "idx", "idf", F.lit(0.0).alias("weight"))
    unfitted = LinearTextModel(name=NAIVE_BAYES, param="alpha", value=0.0, table=terms, bias=0.0, vocabulary_size=0)
    scored = score_texts(_requests(spark, tables_dir), "request_id", unfitted, e.cfg, carry=["client_id"], unique=True)
    return scored.select("request_id", "client_id", "status", "n_chars")


def _scored_requests(spark, tables_dir, model, carry=()):
    e = experiment(spark, tables_dir)
    return score_texts(_requests(spark, tables_dir), "request_id", model, e.cfg, carry=list(carry), unique=True)


def score_requests_naive_bayes(spark, tables_dir):
    model = experiment(spark, tables_dir).naive_bayes(1.0)
    return _scored_requests(spark, tables_dir, model).select(
        "request_id", "status", "model", "label", "score", "score_type")


def score_requests_batch(spark, tables_dir):
    model = experiment(spark, tables_dir).load_selected()
    return _scored_requests(spark, tables_dir, model).select(
        "request_id", "status", "model", "label", "score", "score_type")


def explain_requests(spark, tables_dir):
    """The five terms of each scored request that weighed most in the selected model's decision."""
    e = experiment(spark, tables_dir)
    return explain_texts(_requests(spark, tables_dir).select("request_id", "text"), "request_id", e.load_selected(), e.cfg)


def suspect_labels(spark, tables_dir):
    """Training reviews that probably carry the wrong label, for a person to look at."""
    e = experiment(spark, tables_dir)
    return AN.suspect_labels(e.held_out_predictions, e.train_docs)


def calibrated_scores(spark, tables_dir):
    """Test scores of all models as comparable probabilities; each model's calibration is stored beside it."""
    e = experiment(spark, tables_dir)
    return AN.calibrate(e.held_out_predictions, e.all_predictions, {name: f"{e.model_path(name)}/calibration" for name in e.refit_models})


def request_drift(spark, tables_dir):
    return AN.request_drift(experiment(spark, tables_dir), _requests(spark, tables_dir))


def stream_rejects_batch(spark, tables_dir):
    """The rejected requests with reason and excerpt, computed in batch."""
    e = experiment(spark, tables_dir)
    reqs = _requests(spark, tables_dir)
    scored = score_texts(reqs, "request_id", e.naive_bayes(1.0), e.cfg, carry=["client_id", "received_at"], unique=True)
    return rejects(scored, "request_id", reqs, carry=["client_id", "received_at"]).select(
        "request_id", "client_id", "received_at", "reason", "excerpt")


def score_documents_naive_bayes(spark, tables_dir):
    e = experiment(spark, tables_dir)
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text").repartition("doc_id")
    scored = score_texts(docs, "doc_id", e.naive_bayes(1.0), e.cfg)
    return scored.select("doc_id", "status", "label", "score")
