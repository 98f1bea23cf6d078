"""Explained requests, doubtful labels and calibrated scores against plain-Python versions."""

from __future__ import annotations

import pytest
from polarity.plans import jobs


def _rising(points):
    """The non-decreasing step values nearest to the labels, by merging neighbours that fall."""
    groups = []
    for score in sorted({s for s, _ in points}):
        labels = [y for s, y in points if s == score]
        groups.append([sum(labels), len(labels), [score]])
        while len(groups) > 1 and groups[-2][0] * groups[-1][1] >= groups[-1][0] * groups[-2][1]:
            total, count, scores = groups.pop()
            groups[-1] = [groups[-1][0] + total, groups[-1][1] + count, groups[-1][2] + scores]
    return [(s, total / count) for total, count, scores in groups for s in scores]


def test_calibration_is_the_best_rising_function(spark, sf0001):
    import numpy as np
    e = jobs.experiment(spark, sf0001)
    held_out = {}
    for r in e.held_out_predictions.collect():
        held_out.setdefault(r["model"], []).append((r["score"], r["label"]))
    found = jobs.calibrated_scores(spark, sf0001).collect()
    assert {r["model"] for r in found} == set(held_out) and len(found) == 3 * e.docs.where("split = 'test'").count()
    for model, points in held_out.items():
        scores, values = zip(*_rising(points), strict=True)
        own = [r for r in found if r["model"] == model]
        assert [r["probability"] for r in own] == pytest.approx(np.interp([r["score"] for r in own], scores, values).tolist(), abs=1e-9)
