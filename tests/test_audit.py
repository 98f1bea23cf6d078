"""Cleaning and audit: golden fixtures and a brute-force comparison on the tables."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from polarity.config import DEFAULT_CONFIG
from polarity.operators import audit as A
from polarity.plans.experiment import Experiment
from polarity.session import read_table
from polarity.sources.reviews import ingest_review_files

SCHEMA = "id string, split string, label int, rating int, text string"


def _raw(spark, rows):
    return spark.createDataFrame([(i, s, lab, 1, t) for (i, s, lab, t) in rows], SCHEMA)


def _audit(cleaning):
    return {(r["metric"], r["split"], r["label"]): r["value"] for r in cleaning.data_audit().collect()}


def test_every_kind_of_removal_is_counted(spark):
    # Made up for this test: three spellings of one train text, a test copy of it, a text under both labels, two empty ones.
    raw = _raw(spark, [
        ("t1", "train", 0, "The plot  limps along"), ("t2", "train", 0, "the plot<br/>limps along"),
        ("t3", "train", 0, "THE PLOT LIMPS ALONG "), ("t4", "train", 1, "Hard to say"), ("t5", "train", 0, "hard to say"),
        ("t6", "train", 1, "&nbsp;"), ("u1", "test", 0, "The <i>plot</i> limps along"), ("u2", "test", 1, "A quiet joy"),
        ("u3", "test", 1, "<p></p>"),
    ])
    c = A.Cleaning.of(raw)
    assert sorted(r["id"] for r in c.clean_reviews().collect()) == ["t1", "u2"]
    audit = _audit(c)
    assert audit[("empty_removed", None, None)] == 2
    assert audit[("cross_split_test_duplicates_removed", "test", None)] == 1
    assert audit[("conflicting_rows_removed", "train", None)] == 2
    assert audit[("duplicate_rows_removed", "train", None)] == 2
    assert audit[("total_removed", None, None)] == 7
    assert A.leakage_check(c.clean_reviews()).count() == 0


def test_train_conflict_does_not_evict_test_copy(spark):
    raw = _raw(spark, [("x1", "train", 0, "same text"), ("x2", "train", 1, "same text"),
                       ("x3", "test", 1, "same text")])
    c = A.Cleaning.of(raw)
    assert [r["id"] for r in c.clean_reviews().collect()] == ["x3"]
    assert c.cross_split_overlap().count() == 0
    assert {(r["split"], r["rows"], r["positives"]) for r in c.label_conflicts().collect()} == {("train", 2, 1)}


def test_duplicates_keep_smallest_id_and_rows_never_move(spark):
    raw = _raw(spark, [("t/2", "test", 1, "Same  TEXT"), ("t/10", "test", 1, "same text"),
                       ("t/1", "test", 1, "<i>same</i> text")])
    c = A.Cleaning.of(raw)
    assert [(r["id"], r["split"]) for r in c.clean_reviews().collect()] == [("t/1", "test")]
    dup = c.duplicate_groups().first()
    assert (dup["kept_id"], dup["removed"]) == ("t/1", 2)


def test_guards_report_duplicates_and_bad_labels(spark):
    raw = spark.createDataFrame([("a", "train", 1, 7, "x"), ("a", "train", 1, 8, "y"),
                                 ("b", "test", 2, 1, "z"), ("c", "test", None, 1, "w")], SCHEMA)
    got = sorted((r["id"], r["problem"], r["rows"]) for r in A.review_guards(raw).collect())
    assert got == [("a", "duplicate_id", 2), ("b", "bad_label", 1), ("c", "bad_label", 1)]
    with pytest.raises(ValueError):
        A.assert_no_guard_violation(raw)


def test_input_order_and_partitioning_do_not_change_the_result(spark, sf001):
    raw = ingest_review_files(read_table(spark, sf001, "review_files"))
    a = A.Cleaning.of(raw).clean_reviews()
    b = A.Cleaning.of(raw.repartition(7, "text").orderBy(F.rand(3))).clean_reviews()
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_histogram_edges_and_class_counts(spark):
    def text(n):
        return " ".join(["w"] * n) if n else ""
    clean = spark.createDataFrame([(str(i), "train", 1, text(n)) for i, n in enumerate((1, 49, 50, 1499, 1500, 1501))],
                                  "id string, split string, label int, text string")
    got = sorted((r["bin"], r["rows"]) for r in A.length_histogram(clean).collect())
    assert got == [(0, 2), (1, 1), (29, 2)]
    counts = {(r["split"], r["label"]): (r["rows"], r["share"]) for r in A.class_counts(clean).collect()}
    assert counts[("train", 1)] == (6, 1.0) and counts[("train", 0)] == (0, 0.0)
    assert counts[("test", 0)] == (0, None) and counts[("test", 1)] == (0, None)


def test_min_samples_guard(spark):
    clean = spark.createDataFrame([("a", "train"), ("b", "train")], "id string, split string")
    row = A.min_samples_guard(clean, 2).first()
    assert (row["clean_rows"], row["test_rows"], row["ok"]) == (2, 0, False)
    A.assert_min_samples(3, 2, 5)
    for counts in ((3, 2, 6), (5, 0, 1), (0, 5, 1)):
        with pytest.raises(ValueError):
            A.assert_min_samples(*counts)


def test_training_stops_on_small_corpora(spark, sf0001):
    e = Experiment(spark, sf0001, DEFAULT_CONFIG)
    with pytest.raises(ValueError, match="at least 10000 required"):
        e.naive_bayes(1.0)


def test_unsound_tables_are_refused(spark):
    good = [("a", "train", 1, 7, "x"), ("b", "test", 0, 1, "y")]
    clean = lambda *hashes: spark.createDataFrame([(h, s) for h, s in hashes], "text_hash string, split string")
    fine = clean(("1", "train"), ("2", "test"))
    A.assert_sound(_raw(spark, [r[:3] + r[4:] for r in good]), fine)
    for bad in (good + [good[0]], good + [("c", "test", None, 1, "z")], good + [(None, "test", 1, 1, "z")]):
        with pytest.raises(ValueError):
            A.assert_sound(spark.createDataFrame(bad, SCHEMA), fine)
    with pytest.raises(AssertionError):
        A.assert_sound(spark.createDataFrame(good, SCHEMA), clean(("1", "train"), ("1", "test")))


def test_audit_is_counted_while_the_clean_table_is_written(spark, sf0001):
    e = Experiment(spark, sf0001, DEFAULT_CONFIG.with_(min_samples=1))
    assert e.docs.count() == e.audit.first()["clean_rows"]
    assert sorted(map(repr, A.audit_table(e.audit).collect())) == sorted(map(repr, A.Cleaning.of(e.raw).data_audit().collect()))


def test_audit_reads_and_cleans_each_review_once(spark, sf0001):
    raw = ingest_review_files(read_table(spark, sf0001, "review_files"))
    plan = A.Cleaning.of(raw).data_audit()._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1 and plan.count("ArrowEvalPython") == 1
