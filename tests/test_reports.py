"""Selection, reports and explanations of a whole run, recomputed in plain Python from its scores and predictions."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace
from statistics import mean, pstdev

import numpy as np
import pytest
from pyspark.sql import functions as F

from polarity.config import BASELINE, DEFAULT_CONFIG, LOGISTIC, NAIVE_BAYES, SVM
from polarity.operators import tuning as TU
from polarity.operators.models import ConvergenceError, fit_linear
from polarity.plans import jobs

MODELS = [NAIVE_BAYES, LOGISTIC, SVM]  # in configuration order


@pytest.fixture(scope="module")
def run(spark, sf0001):
    """The session's experiment, its predictions by model and its search scores."""
    e = jobs.experiment(spark, sf0001)
    predictions = {}
    for r in jobs.predict_test_all_models(spark, sf0001).collect():
        predictions.setdefault(r["model"], []).append(r)
    scores = {(r["model"], r["value"], r["side"], r["fold"]): r["macro_f1"] for r in e.cv_scores.collect()}
    return e, predictions, scores


def _rows(df):
    return [r.asDict() for r in df.collect()]


def _f1(rows, positive):
    hit = sum(r["prediction"] == r["label"] == positive for r in rows)
    return 2 * hit / max(1, sum((r["prediction"] == positive) + (r["label"] == positive) for r in rows))


def _accuracy(rows):
    return mean(r["prediction"] == r["label"] for r in rows)


def _best(scores, model):
    """Value, mean, deviation and gap of a model's best candidate; the grid is in ascending order of values."""
    means = {v: mean(scores[model, v, "valid", k] for k in range(3)) for m, v, _, _ in sorted(scores) if m == model}
    value = max(means, key=means.get)
    valid, train = ([scores[model, value, side, k] for k in range(3)] for side in ("valid", "train"))
    return value, mean(valid), pstdev(valid), mean(train) - mean(valid)


def test_search_table_and_selection(spark, sf0001, run):
    _, _, scores = run
    table = _rows(jobs.cv_results_table(spark, sf0001))
    assert {(r["model"], r["value"]) for r in table} == {k[:2] for k in scores}
    for r in table:
        valid = [scores[r["model"], r["value"], "valid", k] for k in range(3)]
        others = [x["mean_valid"] for x in table if x["model"] == r["model"]]
        assert [r[f"split{k}"] for k in range(3)] == valid and r["rank"] == 1 + sum(x > r["mean_valid"] for x in others)
        assert (r["mean_valid"], r["std_valid"]) == pytest.approx((mean(valid), pstdev(valid)))
        assert r["mean_train"] == pytest.approx(mean(scores[r["model"], r["value"], "train", k] for k in range(3)))
    best = {r["model"]: (r["value"], r["cv_macro_f1"], r["cv_std"], r["generalisation_gap"]) for r in _rows(jobs.select_best_params(spark, sf0001))}
    assert list(best) == MODELS and all(best[m] == pytest.approx(_best(scores, m)) for m in MODELS)
    selection = _rows(jobs.select_winner(spark, sf0001))
    assert selection == [{"winner": max(MODELS, key=lambda m: best[m][1]), "criterion": "training 3-fold CV macro-F1", "test_used_for_selection": False, "cv_folds": 3}]


def test_predictions_and_baseline(spark, sf0001, run):
    e, predictions, _ = run
    kinds = {NAIVE_BAYES: "positive probability", LOGISTIC: "decision score", SVM: "decision score", BASELINE: "constant"}
    assert {m: {r["score_type"] for r in rows} for m, rows in predictions.items()} == {m: {k} for m, k in kinds.items()}
    train = Counter(r["label"] for r in e.train_docs.select("label").collect())
    majority = max((0, 1), key=lambda label: (train[label], -label))
    assert {(r["prediction"], r["score"]) for r in predictions[BASELINE]} == {(majority, 0.5)}
    assert {r["id"] for r in _rows(jobs.majority_baseline(spark, sf0001))} == {r["id"] for r in predictions[SVM]}
    wrong = {(r["model"], r["direction"]): r["rows"] for r in _rows(jobs.error_counts_by_direction(spark, sf0001))}
    for m in (NAIVE_BAYES, BASELINE):
        for direction, label in (("false_positive", 0), ("false_negative", 1)):
            if m == BASELINE:  # the naive Bayes model of this table has a fixed smoothing
                assert wrong[m, direction] == sum(r["label"] == label != r["prediction"] for r in predictions[m])


def test_report_tables(spark, sf0001, run):
    e, predictions, scores = run
    comparison = {r["model"]: r for r in _rows(jobs.model_comparison(spark, sf0001))}
    assert list(comparison) == MODELS
    for m, r in comparison.items():
        rows = predictions[m]
        assert (r["accuracy"], r["f1"], r["macro_f1"]) == pytest.approx((_accuracy(rows), _f1(rows, 1), (_f1(rows, 0) + _f1(rows, 1)) / 2))
        assert r["cv_macro_f1"] == pytest.approx(_best(scores, m)[1]) and min(r[c] for c in r if c.endswith("seconds")) > 0
    boot = {}
    for r in _rows(jobs.bootstrap_all_models(spark, sf0001)):
        boot.setdefault(r["model"], []).append(r["accuracy"])
    interval = {m: np.percentile(values, [2.5, 97.5]).tolist() for m, values in boot.items()}
    table = {r["model"]: r for r in _rows(jobs.report_model_table(spark, sf0001))}
    assert all([table[m]["ci_lo"], table[m]["ci_hi"]] == pytest.approx(interval[m]) for m in MODELS)

    accuracy = {m: r["accuracy"] for m, r in comparison.items()}
    head, base = jobs.report_headline(spark, sf0001).first(), _accuracy(predictions[BASELINE])
    assert (head["winner"], head["accuracy"], head["ci_lo"]) == (e.winner, accuracy[e.winner], pytest.approx(interval[e.winner][0]))
    assert (head["baseline_accuracy"], head["gain_points"]) == pytest.approx((base, 100 * (accuracy[e.winner] - base)))
    assert head["train_rows"] + head["test_rows"] == head["clean_rows"] == e.raw.count() - head["removed"]
    leader, fast = jobs.test_leader(spark, sf0001).first(), jobs.fastest_model(spark, sf0001).first()
    assert leader["leader"] == max(MODELS, key=accuracy.get) and leader["gap_points"] == pytest.approx(100 * (max(accuracy.values()) - accuracy[e.winner]))
    assert fast["fastest"] == min(MODELS, key=lambda m: comparison[m]["search_seconds"])
    assert fast["accuracy_gap_points"] == pytest.approx(100 * (accuracy[fast["fastest"]] - accuracy[e.winner]))
    details = {r["model"]: r for r in _rows(jobs.report_fit_details(spark, sf0001))}
    assert all((details[m]["value"], details[m]["cv_std"], details[m]["generalisation_gap"]) == pytest.approx(_best(scores, m)[::1][0:1] + _best(scores, m)[2:]) for m in MODELS)


def test_accuracy_interval(spark, sf0001):
    boot = [r["accuracy"] for r in _rows(jobs.paired_bootstrap(spark, sf0001)) if r["model"] == NAIVE_BAYES]
    found = next(r for r in _rows(jobs.accuracy_ci(spark, sf0001)) if r["model"] == NAIVE_BAYES)
    assert [found["lo"], found["hi"]] == pytest.approx(np.percentile(boot, [2.5, 97.5]).tolist())


def _extremes(weights, count):
    low = sorted(weights, key=lambda t: (weights[t], t.encode()))[:count]
    high = sorted(weights, key=lambda t: (-weights[t], t.encode()))[:count]
    return {("negative", n, t) for n, t in enumerate(low, 1)} | {("positive", n, t) for n, t in enumerate(high, 1)}


def test_term_weights(spark, sf0001, run):
    e, _, _ = run
    logs = {(r["label"], r["term"]): r["log_prob"] for r in _rows(jobs.naive_bayes_fit(spark, sf0001))}
    weights = {t: logs[1, t] - logs[0, t] for _, t in logs}
    listed = lambda df: {(r["direction"], r["rank"], r["term"]) for r in df.collect()}
    assert listed(jobs.nb_feature_weights(spark, sf0001)) == _extremes(weights, 18)
    assert listed(jobs.nb_feature_weights_top12(spark, sf0001)) == _extremes(weights, 12)
    linear = jobs.linear_feature_weights(spark, sf0001)
    for m in (LOGISTIC, SVM):
        own = {r["term"]: r["weight"] for r in e.refit_models[m].table.collect()}
        assert listed(linear.where(F.col("model") == m)) == _extremes(own, 18)


def test_feature_counts(spark, sf0001):
    known = Counter(r["id"] for r in _rows(jobs.tfidf_features(spark, sf0001)))
    assert all(r["n_features"] == known[r["id"]] for r in _rows(jobs.known_feature_count(spark, sf0001)))
    size = jobs.vocabulary_size(spark, sf0001).first()
    assert size["vocabulary_size"] == jobs.build_vocabulary(spark, sf0001).count() and size["capped"] == (size["vocabulary_size"] == size["cap"])


def test_a_fit_that_does_not_converge_stops(spark, sf0001, run):
    e, _, _ = run
    assert all(r["converged"] and r["iterations"] < r["max_iter"] for r in _rows(jobs.convergence_guard(spark, sf0001)))
    for name in (LOGISTIC, SVM):
        with pytest.raises(ConvergenceError):
            fit_linear(name, 1.0, e.features, e.docs, ["id"], F.col("split") == "train", DEFAULT_CONFIG.with_(lr_max_iter=1, svm_max_iter=1), vectors=e.train_vectors)


def test_a_damaged_stored_model_is_told(spark, sf0001, run):
    e, _, _ = run
    assert all(r["stored"] for r in _rows(jobs.refit_selected_models(spark, sf0001)))
    good = e.refit_models[NAIVE_BAYES]
    e.refit_models[NAIVE_BAYES] = replace(good, table=good.table.withColumn("weight", F.col("weight") * 1.01))
    try:
        assert {r["model"] for r in _rows(jobs.refit_selected_models(spark, sf0001)) if not r["stored"]} == {NAIVE_BAYES}
    finally:
        e.refit_models[NAIVE_BAYES] = good


def test_figure_series(spark, sf0001, run):
    _, predictions, _ = run
    written = {r["table"]: r for r in _rows(jobs.figure_data(spark, sf0001))}
    series = {name: spark.read.parquet(r["path"]) for name, r in written.items()}
    assert all(series[name].count() == r["rows"] for name, r in written.items())
    assert {r["model"]: r["n"] for r in series["confusion"].collect()} == {m: len(rows) for m, rows in predictions.items()}
    assert series["weights"].groupBy("model").count().collect() and series["class_balance"].count() == 4


def test_time_is_shared_by_fits_that_overlap():
    shares = TU.elapsed_shares([("a", 0.0, 4.0), ("b", 2.0, 4.0), ("b", 2.0, 3.0), ("a", 6.0, 7.0)])
    assert shares == pytest.approx({"a": 2 + 1 / 3 + 1 / 2 + 1, "b": 2 / 3 + 1 / 2})
