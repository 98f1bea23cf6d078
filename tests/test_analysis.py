"""Comparison of models, selection with ties, configuration checks and the audit of stored results."""

from __future__ import annotations

from threading import Barrier

import pytest
from pyspark.sql import functions as F

from polarity.config import DEFAULT_CONFIG, SMALL_CONFIG
from polarity.operators import tuning as TU
from polarity.plans import analysis as AN
from polarity.plans import jobs

PREDICTIONS = "id string, model string, label int, prediction int"


def test_agreement_ignores_the_truth(spark):
    votes = {"a": [1, 1, 0, 0], "b": [1, 0, 0, 0], "c": [0, 0, 1, 1]}
    rows = [(str(i), m, i % 2, p) for m, ps in votes.items() for i, p in enumerate(ps)]
    got = AN.model_agreement(spark.createDataFrame(rows, PREDICTIONS), ["a", "b", "c"]).collect()
    assert [tuple(r) for r in got] == [("a", "b", 4, 0.75), ("a", "c", 4, 0.0), ("b", "c", 4, 0.25)]


def test_differences_have_all_three_verdicts(spark):
    boot = [(r, m, a + r / 1000) for r in range(100) for m, a in (("w", 0.8), ("low", 0.6), ("high", 0.85))]
    boot += [(r, "near", 0.8 + r / 1000 + (0.01 if r % 2 else -0.01)) for r in range(100)]
    preds = [(str(i), m, 1, int(i < right)) for m, right in (("w", 8), ("low", 6), ("high", 9), ("near", 8)) for i in range(10)]
    table = AN.winner_differences(spark.createDataFrame(boot, "rep int, model string, accuracy double"),
                                  spark.createDataFrame(preds, PREDICTIONS), "w")
    got = {r["other"]: (round(r["difference"], 9), r["verdict"]) for r in table.collect()}
    assert got == {"low": (0.2, "winner better"), "high": (-0.1, "other better"), "near": (0.0, "cannot distinguish")}


def test_ties_go_to_the_first_value_and_the_first_model(spark):
    grid = spark.createDataFrame([("m", 0, "C", 0, 5.0), ("m", 0, "C", 1, 0.1), ("n", 1, "C", 0, 3.0), ("n", 1, "C", 1, 4.0)],
                                 "model string, model_pos int, param string, param_pos int, value double")
    means = {("m", 5.0): (0.7, 0.9), ("m", 0.1): (0.9, 0.7), ("n", 3.0): (0.6, 0.6), ("n", 4.0): (0.8, 0.8)}
    rows = [(m, v, k, side, s) for (m, v), scores in means.items() for k, s in enumerate(scores) for side in ("train", "valid")]
    scores = spark.createDataFrame(rows, "model string, value double, fold int, side string, macro_f1 double")
    best = TU.select_best_params(TU.cv_results_table(scores, grid, 2), grid)
    assert [(r["model"], r["value"]) for r in best.collect()] == [("m", 5.0), ("n", 4.0)]
    assert TU.select_winner(best, 2).first()["winner"] == "m"


@pytest.mark.parametrize("change", [{"cv_folds": 1}, {"bootstrap_repeats": 99}, {"models": ("linear_svm",)}, {"max_df": 0.0}])
def test_unusable_configurations_are_refused_before_reading(spark, change):
    with pytest.raises(ValueError, match=next(iter(change))):
        jobs.configured_experiment(spark, "/no/such/folder", SMALL_CONFIG.with_(**change))
    assert DEFAULT_CONFIG.checked() is DEFAULT_CONFIG


def test_audit_finds_changed_results(spark, sf0001):
    first = {r["check"]: r["failed"] for r in jobs.verify_stored_results(spark, sf0001).collect()}
    assert first.pop("manifest") > 0 and not any(first.values()), first
    e = jobs.experiment(spark, sf0001)
    # Made up for the test: a stored winner that no model matches, and a metric moved by a little.
    spark.createDataFrame([("nobody",)], "winner string").write.mode("overwrite").json(f"{e.run_dir}/results/selection")
    metrics = spark.createDataFrame(e.test_metrics.withColumn("accuracy", F.col("accuracy") + 1e-6).collect(), e.test_metrics.schema)
    metrics.write.mode("overwrite").json(f"{e.run_dir}/results/metrics")
    second = {r["check"]: r["failed"] for r in jobs.verify_stored_results(spark, sf0001).collect()}
    assert (second["selection"], second["metrics"], second["cv"]) == (1, 3, 0)


def test_cross_validation_of_whole_pipelines_finds_the_scores_of_the_search(spark, sf0001):
    table = {r["value"]: r for r in jobs.cv_results_table(spark, sf0001).where("model = 'multinomial_nb'").collect()}
    found = jobs.pipeline_search(spark, sf0001).collect()
    assert {r["alpha"]: r["mean_macro_f1"] for r in found} == pytest.approx({v: r["mean_valid"] for v, r in table.items()})
    assert sum(r["selected"] for r in found) == 1


def test_objectives_of_the_linear_models(spark, sf0001, monkeypatch):
    started, fit = Barrier(6, timeout=120), AN.fit_linear  # no fit goes on before all six have begun
    monkeypatch.setattr(AN, "fit_linear", lambda *args: (started.wait(), fit(*args))[1])
    rows = {(r["model"], r["loss"], r["penalised_intercept"]): r for r in jobs.linear_objectives(spark, sf0001).collect()}
    assert len(rows) == 6
    # The run's own models have a free intercept, and the SVM the plain hinge loss.
    assert rows["logistic_regression", "logistic", False]["agreement"] == rows["linear_svm", "hinge", False]["agreement"] == 1
    for r in rows.values():
        free = rows[r["model"], r["loss"], False]
        assert not r["penalised_intercept"] or abs(r["intercept"]) <= abs(free["intercept"]) + 1e-3
