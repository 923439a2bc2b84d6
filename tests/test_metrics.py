"""Evaluation metrics on a six-row fixture and against brute-force definitions."""

from __future__ import annotations

import math
import random

import pytest

from panelspark.operators import metrics as m

SIX = [(0.9, 1), (0.8, 0), (0.7, 1), (0.7, 0), (0.4, 1), (0.1, 0)]


@pytest.fixture(scope="module")
def six(spark):
    return spark.createDataFrame(SIX, "prob_1 double, actual int")


def one(df, col):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0][col]


def test_neg_log_loss(six):
    assert one(m.neg_log_loss(six), "neg_log_loss") == pytest.approx(-0.716183, abs=1e-6)


def test_confusion_and_prf_at_half(six):
    pred = six.withColumn("prediction", (six.prob_1 > 0.5).cast("int"))
    cells = {(r.actual, r.prediction): r.n for r in m.confusion_matrix(pred).collect()}
    assert cells == {(1, 1): 2, (0, 1): 2, (1, 0): 1, (0, 0): 1}
    r = m.precision_recall_f1(pred).collect()[0]
    assert (r.precision, round(r.recall, 6), round(r.f1, 6)) == (0.5, 0.666667, 0.571429)


def test_confusion_matrix_keeps_empty_cells(spark):
    df = spark.createDataFrame([(1, 1), (1, 1)], "actual int, prediction int")
    cells = {(r.actual, r.prediction): r.n for r in m.confusion_matrix(df).collect()}
    assert cells == {(0, 0): 0, (0, 1): 0, (1, 0): 0, (1, 1): 2}


def test_curve_areas(six):
    assert one(m.roc_auc(six), "roc_auc") == pytest.approx(0.611111, abs=1e-6)
    assert one(m.average_precision(six), "average_precision") == pytest.approx(0.7, abs=1e-9)
    assert one(m.pr_auc_interpolated(six), "pr_auc") == pytest.approx(0.684571, abs=1e-6)


def test_best_f1_threshold(six):
    r = m.best_f1_threshold(six).collect()[0]
    assert r.threshold == 0.4 and r.f1 == pytest.approx(0.75, abs=1e-9)


def test_pr_curve_has_end_point(six):
    rows = m.pr_curve(six).collect()
    assert len(rows) == 6
    end = [r for r in rows if r.threshold is None]
    assert len(end) == 1 and end[0].recall == 0.0 and end[0].precision == 1.0


def _brute(scores):
    """Definitions by enumeration, used to check the distributed running sums."""
    pos = [s for s, y in scores if y == 1]
    neg = [s for s, y in scores if y == 0]
    auc = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg) / (len(pos) * len(neg))
    ap, prev_r = 0.0, 0.0
    for t in sorted({s for s, _ in scores}, reverse=True):
        tp = sum(1 for s, y in scores if s >= t and y == 1)
        fp = sum(1 for s, y in scores if s >= t and y == 0)
        r = tp / len(pos)
        ap += (r - prev_r) * tp / (tp + fp)
        prev_r = r
    return auc, ap


@pytest.mark.parametrize("buckets", [1, 3, 7])
def test_running_sums_match_brute_force_across_partitions(spark, buckets):
    rng = random.Random(7)
    rows = [(round(rng.random(), 2), rng.randint(0, 1), rng.choice([2022, 2023])) for _ in range(400)]
    df = spark.createDataFrame(rows, "prob_1 double, actual int, year int").repartition(5)
    got = {r.year: r.roc_auc for r in m.roc_auc(df, by=["year"]).collect()}
    ap = {r.year: r.average_precision for r in m.average_precision(df, by=["year"]).collect()}
    for year in (2022, 2023):
        auc, avg = _brute([(s, y) for s, y, g in rows if g == year])
        assert got[year] == pytest.approx(auc, abs=1e-12)
        assert ap[year] == pytest.approx(avg, abs=1e-12)
    cum = m.cumulative_counts(df, by=["year"], buckets=buckets).collect()
    for r in cum:
        sub = [(s, y) for s, y, g in rows if g == r.year and s >= r.score]
        assert r.tp == sum(y for _, y in sub) and r.fp == sum(1 - y for _, y in sub)


def test_roc_curve_drops_collinear_points(spark):
    # scores 0.9..0.6 all positive form a straight run; 0.8 and 0.7 are interior to it
    rows = [(0.9, 1), (0.8, 1), (0.7, 1), (0.6, 1), (0.5, 0), (0.4, 0)]
    df = spark.createDataFrame(rows, "prob_1 double, actual int")
    pts = sorted(m.roc_curve(df).collect(), key=lambda r: r.point)
    assert [r.threshold for r in pts] == [math.inf, 0.9, 0.6, 0.4]
    assert [(r.fpr, r.tpr) for r in pts] == [(0.0, 0.0), (0.0, 0.25), (0.0, 1.0), (1.0, 1.0)]
