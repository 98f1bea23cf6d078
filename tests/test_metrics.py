"""Metrics, ROC/AUC, exact positions and the paired bootstrap."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from polarity.operators import metrics as M
from polarity.operators.ordering import with_position, with_running_totals

PRED = "id string, model string, label int, prediction int, score double"


def _preds(spark, truth, pred, score, model="m"):
    return spark.createDataFrame([(f"r{i}", model, t, p, s) for i, (t, p, s) in enumerate(zip(truth, pred, score))],
                                 PRED)


def test_golden_metrics(spark):
    p = _preds(spark, [1, 0, 1, 0, 0], [1, 0, 0, 1, 0], [0.7, 0.2, 0.4, 0.55, 0.3])
    c = M.confusion_matrix(p).first()
    assert (c["tn"], c["fp"], c["fn"], c["tp"], c["n"]) == (2, 1, 1, 1, 5)
    m = M.classification_metrics(p).first()
    assert m["recall"] == 0.5 and m["precision"] == 0.5 and m["roc_auc"] == pytest.approx(5 / 6)
    assert m["accuracy"] == 0.6
    assert m["macro_f1"] == pytest.approx((0.5 + 2 / 3) / 2)


def test_auc_ties_and_single_class(spark):
    assert M.roc_auc(_preds(spark, [0, 1, 0, 1], [1] * 4, [0.5] * 4)).first()["roc_auc"] == 0.5
    assert M.roc_auc(_preds(spark, [1, 1], [1, 1], [0.2, 0.3])).first()["roc_auc"] is None


def test_auc_and_roc_match_brute_force(spark):
    import random
    rnd = random.Random(7)
    truth = [rnd.randint(0, 1) for _ in range(300)]
    score = [round(rnd.random(), 2) for _ in range(300)]  # many ties
    p = _preds(spark, truth, [int(s > 0.5) for s in score], score)
    pos = [s for s, t in zip(score, truth) if t == 1]
    neg = [s for s, t in zip(score, truth) if t == 0]
    pairs = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
    assert M.roc_auc(p).first()["roc_auc"] == pytest.approx(pairs / (len(pos) * len(neg)), abs=1e-12)
    curve = M.roc_curve(p).orderBy("point").collect()
    assert (curve[0]["threshold"], curve[0]["fpr"], curve[0]["tpr"]) == (None, 0.0, 0.0)
    thresholds = sorted(set(score), reverse=True)
    assert [r["threshold"] for r in curve[1:]] == thresholds
    for r in curve[1:]:
        assert r["tpr"] == pytest.approx(sum(s >= r["threshold"] for s in pos) / len(pos))
        assert r["fpr"] == pytest.approx(sum(s >= r["threshold"] for s in neg) / len(neg))
    assert (curve[-1]["fpr"], curve[-1]["tpr"]) == (1.0, 1.0)


# Confusion matrices [[tn, fp], [fn, tp]] of the published run and its reported metrics.
PUBLISHED = {
    "multinomial_nb": ([[10876, 1389], [1773, 10638]],
                       (0.871859296482412, 0.8845098528311299, 0.8571428571428571, 0.8706113429904248,
                        0.8718473749551144)),
    "logistic_regression": ([[11035, 1230], [1157, 11254]],
                            (0.9032663316582915, 0.9014738865748158, 0.9067762468777697, 0.904117292629042,
                             0.9032587117354638)),
    "linear_svm": ([[11048, 1217], [1224, 11187]],
                   (0.9010779704976495, 0.9018864882296034, 0.9013778100072516, 0.9016320773725569,
                    0.9010748315297393)),
    "majority_baseline": ([[0, 12265], [0, 12411]],
                          (0.5029583400875345, 0.5029583400875345, 1.0, 0.6692911262706609, 0.33464556313533045)),
}


def test_replay_of_published_matrices(spark):
    rows = [(m, tn, fp, fn, tp, tn + fp + fn + tp) for m, ([[tn, fp], [fn, tp]], _) in PUBLISHED.items()]
    counts = spark.createDataFrame(rows, "model string, tn bigint, fp bigint, fn bigint, tp bigint, n bigint")
    for r in M.metrics_from_counts(counts).collect():
        expected = PUBLISHED[r["model"]][1]
        got = (r["accuracy"], r["precision"], r["recall"], r["f1"], r["macro_f1"])
        assert got == pytest.approx(expected, abs=1e-12)


def test_classification_report_averages(spark):
    p = _preds(spark, [0, 0, 0, 1, 1], [0, 1, 0, 1, 0], [0.1] * 5)
    rep = {r["class"]: r for r in M.classification_report(p).collect()}
    assert rep["negative"]["precision"] == pytest.approx(2 / 3) and rep["negative"]["support"] == 3
    assert rep["positive"]["recall"] == pytest.approx(1 / 2) and rep["positive"]["support"] == 2
    w = (3 * rep["negative"]["f1"] + 2 * rep["positive"]["f1"]) / 5
    assert rep["weighted avg"]["f1"] == pytest.approx(w)
    assert rep["accuracy"]["precision"] == pytest.approx(3 / 5) and rep["accuracy"]["support"] == 5


def test_positions_are_exact_with_a_hot_group(spark):
    rows = [(i, "hot" if i % 10 else "cold", f"k{(i * 7919) % 1000:04d}") for i in range(1000)]
    df = spark.createDataFrame(rows, "i int, g string, k string")
    got = {r["i"]: r["position"] for r in with_position(df, ["k", "i"], ["g"], rows_per_bucket=60).collect()}
    for g in ("hot", "cold"):
        ordered = sorted((r for r in rows if r[1] == g), key=lambda r: (r[2], r[0]))
        assert [got[r[0]] for r in ordered] == list(range(len(ordered)))


@pytest.mark.parametrize("descending", [False, True])
def test_positions_equal_a_plain_sort_on_skewed_keys(spark, descending):
    """Shared prefixes, many equal values, null, numbers of very different size."""
    import random
    pick = random.Random(3)
    text = lambda: pick.choice([None, "", "a", "same", "same/long/prefix/" + str(pick.randrange(200)), "é😀" + chr(pick.randrange(200, 900))])
    number = lambda: pick.choice([None, 0.0, -1e300, float("inf"), 1e-9 * pick.random(), 5e-324, pick.gauss(0, 1), 1e300 * pick.random()])
    rows = [(i, text(), number()) for i in range(1500)]
    df = spark.createDataFrame(rows, "i int, t string, x double").repartition(5)
    low = lambda v: (v is not None, v.encode() if isinstance(v, str) else v or 0)
    for order, key in ((["t", "i"], lambda r: (low(r[1]), r[0])), (["x", "t", "i"], lambda r: (low(r[2]), low(r[1]), r[0]))):
        got = {r["i"]: r["position"] for r in with_position(df, order, descending=descending, rows_per_bucket=40).collect()}
        assert [got[r[0]] for r in sorted(rows, key=key, reverse=descending)] == list(range(1500))


def test_running_totals(spark):
    df = spark.createDataFrame([(i, float(i % 3)) for i in range(200)], "i int, v double")
    out = {r["i"]: r["v_cum"] for r in with_running_totals(df, ["i"], ["v"], descending=True, rows_per_bucket=30).collect()}
    for i in range(200):
        assert out[i] == sum(j % 3 for j in range(i, 200))


def _python_bootstrap(ids, correct, repeats, seed):
    order = sorted(range(len(ids)), key=lambda k: ids[k].encode())
    n = len(ids)
    out = []
    for r in range(repeats):
        hits = 0
        for i in range(n):
            pos = int(hashlib.md5(f"{seed}:{r}:{i}".encode()).hexdigest()[:8], 16) % n
            hits += correct[order[pos]]
        out.append(hits / n)
    return out


def test_bootstrap_matches_python_and_is_paired(spark):
    truth = [0, 1, 1, 0, 1, 1, 0, 1, 0, 1, 1]
    pred_a = [0, 1, 0, 0, 1, 1, 1, 1, 0, 0, 1]
    ids = [f"t{i}" for i in range(len(truth))]
    a = spark.createDataFrame([(i, "a", t, p, 0.0) for i, t, p in zip(ids, truth, pred_a)], PRED)
    b = spark.createDataFrame([(i, "b", t, p, 0.0) for i, t, p in zip(ids, truth, pred_a)], PRED)
    boot = M.paired_bootstrap(a.unionByName(b), ["a", "b"], repeats=25, seed=42)
    got = {(r["rep"], r["model"]): r["accuracy"] for r in boot.collect()}
    expected = _python_bootstrap(ids, [int(t == p) for t, p in zip(truth, pred_a)], 25, 42)
    assert [got[(r, "a")] for r in range(25)] == pytest.approx(expected)
    diff = M.difference_ci(boot, "a").first()
    assert (diff["lo"], diff["hi"], diff["verdict"]) == (0.0, 0.0, "cannot distinguish")
    again = M.paired_bootstrap(a.unionByName(b), ["a", "b"], repeats=25, seed=42)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, boot.collect()))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as for bitmaps that are too large to send to every task
    try:
        shuffled = M.paired_bootstrap(a.unionByName(b), ["a", "b"], repeats=25, seed=42)
        assert sorted(map(tuple, shuffled.collect())) == sorted(map(tuple, boot.collect()))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_bitmaps_hold_every_position(spark, monkeypatch):
    monkeypatch.setattr(M, "BLOCK_WORDS", 3)
    right = [n % 7 in (0, 3, 6) for n in range(1000)]
    rows = spark.createDataFrame([(n, r, not r) for n, r in enumerate(right)], "position long, a_correct boolean, b_correct boolean")
    blocks = sorted(M.correctness_bitmaps(rows, ["a", "b"]).collect())
    assert len(blocks) == 6 and max(len(b["c0"]) for b in blocks) == 3
    bits = lambda name: [word >> k & 1 for b in blocks for word in b[name] for k in range(64)][:1000]
    assert bits("c0") == right and bits("c1") == [not r for r in right]


def test_golden_bootstrap_of_identical_models(spark):
    truth, pred = [1, 0, 0, 1, 0, 1], [1, 1, 0, 0, 0, 1]
    a = _preds(spark, truth, pred, [0.5] * 6, "a")
    b = _preds(spark, truth, pred, [0.5] * 6, "b")
    boot = M.paired_bootstrap(a.unionByName(b), ["a", "b"], repeats=100, seed=42)
    d = M.difference_ci(boot, "a").first()
    assert (d["lo"], d["hi"]) == (0.0, 0.0)


def test_accuracy_by_length_shows_empty_groups(spark):
    preds = _preds(spark, [1, 0], [1, 1], [0.9, 0.8])
    clean = spark.createDataFrame([("r0", " ".join(["w"] * 99)), ("r1", " ".join(["w"] * 100))],
                                  "id string, text string")
    got = {r["length_group"]: (r["n"], r["accuracy"]) for r in M.accuracy_by_length(preds, clean).collect()}
    assert got == {"<100 words": (1, 1.0), "100–299 words": (1, 0.0), ">=300 words": (0, None)}


def test_error_examples_keep_smallest_ids_per_label(spark):
    ids = [f"id{i:03d}" for i in range(100)]
    preds = spark.createDataFrame([(i, "m", k % 2, 1 - k % 2, 0.5) for k, i in enumerate(ids)], PRED)
    clean = spark.createDataFrame([(i, "text " * 400) for i in ids], "id string, text string")
    ex = M.error_examples(preds, clean, 40).collect()
    assert len(ex) == 80
    for lab in (0, 1):
        mine = sorted((r for r in ex if r["label"] == lab), key=lambda r: r["rank"])
        assert [r["id"] for r in mine] == sorted(i for k, i in enumerate(ids) if k % 2 == lab)[:40]
        assert all(len(r["text"]) == 1500 for r in mine)
    shown = M.error_examples_display(M.error_examples(preds, clean, 40), "1").collect()
    assert len(shown) == 6 and {r["label"] for r in shown} == {1}
