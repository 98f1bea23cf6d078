"""The classifiers as Spark ML stages: same scores as the library's own search and scoring, saved or not, in tables and streams."""

from __future__ import annotations

import pytest
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import functions as F

from polarity.config import DEFAULT_CONFIG, NAIVE_BAYES
from polarity.operators import features as FT
from polarity.operators import tuning as TU
from polarity.pipeline import MacroF1, TextClassifier
from tests.made_up import labelled_texts

CFG = DEFAULT_CONFIG.with_(min_samples=1)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(f"d{i:02d}", "train", label, text) for i, (text, label) in enumerate(labelled_texts())]
    rows += [(f"e{i}", "train", i % 2, "lumek drogu mor1 mor2") for i in range(6)]  # contradictory, so that no search is perfect
    return TU.assign_folds(spark.createDataFrame(rows, "id string, split string, label int, text string"), 3, 42).cache()


def test_cross_validator_agrees_with_the_search(spark, docs):
    grid = [(NAIVE_BAYES, "alpha", 0.1), (NAIVE_BAYES, "alpha", 5.0)]
    counts = FT.term_counts(docs, ["id"], 2, carry=["label", "fold"])
    found = TU.search(docs, TU.prepare_folds(docs, counts, CFG), grid, CFG, (NAIVE_BAYES,)).scores
    expected = {r["value"]: r["m"] for r in found.where("side = 'valid'").groupBy("value").agg(F.avg("macro_f1").alias("m")).collect()}
    classifier = TextClassifier(cleaned=True, config=CFG)
    maps = ParamGridBuilder().addGrid(classifier.value, [0.1, 5.0]).build()
    search = CrossValidator(estimator=classifier, estimatorParamMaps=maps, evaluator=MacroF1(), numFolds=3, foldCol="fold")
    assert search.fit(docs).avgMetrics == pytest.approx([expected[0.1], expected[5.0]])
