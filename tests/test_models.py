"""Features, naive Bayes and the linear models against plain-Python statements."""

from __future__ import annotations

from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from polarity.config import DEFAULT_CONFIG, LOGISTIC, NAIVE_BAYES, SQUARED_HINGE, SVM
from polarity.operators import features as FT
from polarity.operators import solvers
from polarity.operators import tuning as TU
from polarity.operators.models import LinearTextModel, fit_linear, fit_naive_bayes, training_vectors
from polarity.plans.experiment import Experiment
from tests.made_up import  labelled_texts

CFG = DEFAULT_CONFIG.with_(min_samples=1)


@pytest.fixture(scope="module")
def experiment(spark, sf001):
    return Experiment(spark, sf001, CFG)


def test_folds_are_stratified_and_reproducible(experiment):
    import hashlib
    rows = experiment.train_docs.select("id", "label", "fold").collect()
    for label in (0, 1):
        ids = sorted((r["id"] for r in rows if r["label"] == label),
                     key=lambda i: (hashlib.md5(f"42:{i}".encode()).hexdigest(), i.encode()))
        expected = {i: pos % 3 for pos, i in enumerate(ids)}
        assert {r["id"]: r["fold"] for r in rows if r["label"] == label} == expected


def test_folds_keep_every_row_across_many_buckets(spark):
    import hashlib
    from polarity.operators import ordering
    # Made-up ids over many input partitions; small buckets force many ranges.
    rows = [(f"train/{'pos' if i % 3 else 'neg'}/{i}", "train", int(i % 3 != 0)) for i in range(3000)]
    rows += [(f"test/pos/{i}", "test", 1) for i in range(50)]
    docs = spark.createDataFrame(rows, "id string, split string, label int").repartition(9)
    saved = ordering.ROWS_PER_BUCKET
    ordering.ROWS_PER_BUCKET = 97
    try:
        got = {r["id"]: r["fold"] for r in TU.assign_folds(docs, 3, 42).collect()}
    finally:
        ordering.ROWS_PER_BUCKET = saved
    assert len(got) == len(rows)
    for label in (0, 1):
        ids = sorted((i for i, s, lab in rows if s == "train" and lab == label),
                     key=lambda i: (hashlib.md5(f"42:{i}".encode()).hexdigest(), i.encode()))
        assert [got[i] for i in ids] == [p % 3 for p in range(len(ids))]
    assert all(got[i] is None for i, s, _ in rows if s == "test")


def test_terms_are_counted_inside_their_row(spark):
    texts = {"a": "it was good it was good", "b": "x", "c": "", "d": None, "e": "zz Öl zz ab"}
    docs = spark.createDataFrame(list(texts.items()), "id string, text string")
    packed = FT.packed_counts(docs, ["id"], 2, unique=True)
    # Grouping by term would keep the terms of a whole partition in memory.
    assert "Aggregate" not in packed._jdf.queryExecution().executedPlan().toString()
    got = {r["id"]: {t["term"]: t["tf"] for t in r["terms"] or []} for r in packed.collect()}
    words = {k: [w for w in (t or "").split() if len(w) > 1] for k, t in texts.items()}
    assert got == {k: Counter(w + [" ".join(p) for p in pairwise(w)]) for k, w in words.items()}


def test_rows_with_one_key_are_counted_as_one_document(spark):
    docs = spark.createDataFrame([("a", "good film"), ("a", "good end"), (None, "good"), (None, "good")], "id string, text string")
    got = {(r["id"], r["term"]): r["tf"] for r in FT.term_counts(docs, ["id"], 2).collect()}
    assert got == {("a", "good"): 2, ("a", "film"): 1, ("a", "end"): 1, ("a", "good film"): 1, ("a", "good end"): 1, (None, "good"): 2}


@pytest.fixture(scope="module")
def toy(spark):
    rows = [(f"d{i:02d}", "train", label, text) for i, (text, label) in enumerate(labelled_texts())]
    docs = spark.createDataFrame(rows, "id string, split string, label int, text string")
    docs = TU.assign_folds(docs, 3, 42).repartition("id")
    counts = FT.term_counts(docs, ["id"], 2, carry=["split", "label", "fold"])
    fs = FT.fit_features(docs, counts, F.col("split") == "train", ["id"], CFG, carry=["split", "label", "fold"])
    return docs, counts, fs


def test_search_runs_three_folds_for_every_candidate(spark, toy):
    docs, counts, _ = toy
    grid = [(NAIVE_BAYES, "alpha", 1.0), (LOGISTIC, "C", 1.0), (SVM, "C", 1.0)]
    train = docs.select("id", "label", "fold")
    folds = TU.prepare_folds(train, counts.select("id", "label", "fold", "term", "tf"), CFG)
    result = TU.search(train, folds, grid, CFG, (NAIVE_BAYES, LOGISTIC, SVM))
    rows = result.scores.collect()
    assert len(rows) == 3 * 3 * 2
    assert all(r["macro_f1"] > 0.9 for r in rows)
    assert all(it is None or it < 2000 for (_, _, _, it) in result.fits)


def test_model_store_round_trip(spark, toy, tmp_path):
    docs, _, fs = toy
    model = fit_naive_bayes(fs, docs, F.col("split") == "train", 0.5)
    model.save(str(tmp_path / "nb"))
    loaded = LinearTextModel.load(spark, str(tmp_path / "nb"))
    assert (loaded.name, loaded.value, loaded.bias) == (model.name, model.value, model.bias)
    assert sorted(map(tuple, loaded.table.collect())) == sorted(map(tuple, model.table.collect()))


@pytest.mark.parametrize("name", [NAIVE_BAYES, LOGISTIC])
def test_margins_from_stored_weights_equal_margins_from_counts(spark, toy, name):
    docs, counts, fs = toy
    train = F.col("split") == "train"
    if name == NAIVE_BAYES:
        model = fit_naive_bayes(fs, docs, train, 0.5)
    else:
        model = fit_linear(name, 2.0, fs, docs, ["id"], train, CFG)
    base = docs.select("id")
    a = {r["id"]: r["margin"] for r in model.margins(counts.select("id", "term", "tf"), base, ["id"], CFG).collect()}
    b = {r["id"]: r["margin"] for r in model.margins_from_weights(fs.weights, base, ["id"], CFG).collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert b[k] == pytest.approx(a[k], abs=1e-12)


def _rows_of(vectors, size):
    """Dense features and labels as -1 and 1."""
    rows = vectors.collect()
    x = np.array([r["features"].toArray() for r in rows]).reshape(len(rows), size)
    return x, 2 * np.array([r["label"] for r in rows]) - 1


def _newton(x, y, c, loss, penalised):
    """Exact minimiser of C * sum(loss) + |w|^2 / 2 over dense rows, by full Newton steps that halve until the value falls."""
    x = np.hstack([x, np.ones((len(x), 1))])
    ridge = np.ones(x.shape[1])
    ridge[-1] = penalised

    def value(w):
        m = y * (x @ w)
        return c * (np.logaddexp(0, -m).sum() if loss == LOGISTIC else (np.maximum(0, 1 - m) ** 2).sum()) + (ridge * w * w).sum() / 2

    w = np.zeros(x.shape[1])
    for _ in range(100):
        m = y * (x @ w)
        if loss == LOGISTIC:
            p = 1 / (1 + np.exp(m))
            first, second = -p * y, p * (1 - p)
        else:
            first, second = -2 * y * np.maximum(0, 1 - m), 2.0 * (m < 1)
        step = np.linalg.solve(c * (x.T * second) @ x + np.diag(ridge + 1e-12), c * x.T @ first + ridge * w)
        while value(w - step) > value(w) and np.abs(step).max() > 1e-12:
            step = step / 2
        w = w - step
    return w


@pytest.mark.parametrize("name,penalised", [(LOGISTIC, True), (LOGISTIC, False), (SVM, True), (SVM, False)])
def test_linear_models_reach_the_exact_optimum(spark, toy, name, penalised):
    docs, _, fs = toy
    train = (F.col("split") == "train") & (F.col("id") > "d12")  # unequal classes, so the intercept matters
    train = train & ((F.col("label") == 1) | (F.col("id") > "d40"))
    size = fs.vocab.table.count()
    cfg = CFG.with_(svm_loss=SQUARED_HINGE, penalised_intercept=penalised, solver_tol=1e-7)
    x, y = _rows_of(training_vectors(fs, docs, ["id"], train, size), size)
    exact = _newton(x, y, 2.0, name, penalised)
    model = fit_linear(name, 2.0, fs, docs, ["id"], train, cfg)
    assert model.bias == pytest.approx(exact[-1], abs=1e-3)
    for row in model.table.collect():
        assert row["weight"] == pytest.approx(exact[row["idx"]], abs=1e-3)


def test_squared_hinge_gradient_is_the_same_for_any_partitions_and_blocks(spark, monkeypatch):
    """Made-up vectors, some of them empty, over more partitions than rows; blocks smaller than the vocabulary."""
    rows = [(Vectors.sparse(5, {0: 1.0, 4: -2.0}), 1.0), (Vectors.sparse(5, {}), 0.0), (Vectors.sparse(5, {2: 0.5}), 0.0)]
    weights = np.array([0.1, 0.0, 3.0, 0.0, 0.2, -0.3])
    x, y = np.array([r[0].toArray() for r in rows]), np.array([1, -1, -1])
    short = np.maximum(0, 1 - y * (x @ weights[:-1] + weights[-1]))
    expected = np.append(x.T @ (-2 * y * short), (-2 * y * short).sum())
    monkeypatch.setattr(solvers, "BLOCK", 4)
    for parts in (1, 7):
        loss, gradient = solvers.squared_hinge_sums(spark.createDataFrame(rows, ["features", "label"]).repartition(parts), 5)(weights)
        assert loss == pytest.approx((short ** 2).sum())
        assert gradient == pytest.approx(expected)
