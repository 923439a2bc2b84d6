"""Ridge logistic fits, expanding folds and the walk-forward backtest, checked by NumPy."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from panelspark.models import backtest as bt
from panelspark.models import forest as fr
from panelspark.models.splits import expanding_folds
from panelspark.plans.backtest import best_candidate, fit_logistic_l2, forest_tuning_summary, tuned_threshold_predictions
from panelspark.plans.comparison import compare_predictions
from panelspark.session import read_published

FEATURES = list(bt.BACKTEST_FEATURES)


def synthetic_panel(seed: int = 3, years=range(2010, 2025), firms: int = 24) -> pd.DataFrame:
    """A small invented panel with a planted signal in ebit_margin_w."""
    rng = np.random.default_rng(seed)
    rows = []
    for y in years:
        for f in range(firms):
            x = rng.normal(size=3)
            p = 1 / (1 + np.exp(-(-1.0 + 1.5 * x[1] - 0.5 * x[0])))
            rows.append((f"T{f:02d}", y, f"Firm {f}", *x, int(rng.random() < p)))
    return pd.DataFrame(rows, columns=["ticker", "year", "company_name", *FEATURES, "target_next_year"])


def numpy_fit(pdf: pd.DataFrame, c: float) -> np.ndarray:
    """Independent Newton solve of 0.5|b|^2 + C sum w_i loss_i on z-scored features."""
    x = pdf[FEATURES].to_numpy()
    sd = x.std(axis=0)
    sd[sd == 0] = 1
    z = (x - x.mean(axis=0)) / sd
    y = pdf["target_next_year"].to_numpy()
    n, n1 = len(y), y.sum()
    w = np.where(y == 1, n / (2 * n1), n / (2 * (n - n1)))
    a = np.column_stack([np.ones(n), z])
    b = np.zeros(4)
    pen = np.array([0, 1, 1, 1]) / c
    for _ in range(100):
        p = 1 / (1 + np.exp(-a @ b))
        g = a.T @ (w * (p - y)) + pen * b
        h = a.T @ (a * (w * p * (1 - p))[:, None]) + np.diag(pen)
        step = np.linalg.solve(h, -g)
        b += step
        if np.abs(step).max() < 1e-13:
            break
    return b


@pytest.mark.parametrize("c", [0.01, 1.0, 10.0])
def test_fit_matches_numpy(spark, c):
    pdf = synthetic_panel()
    train = pdf[pdf.year <= 2021]
    got = fit_logistic_l2(spark.createDataFrame(train), c=c)
    want = numpy_fit(train, c)
    assert got["intercept"].iloc[0] == pytest.approx(want[0], abs=1e-7)
    for j, f in enumerate(FEATURES):
        assert got[f].iloc[0] == pytest.approx(want[j + 1], abs=1e-7)


def test_expanding_folds_bounds():
    folds = expanding_folds(list(range(2015, 2022)))
    assert [f.valid_year for f in folds] == [2017, 2018, 2019, 2020, 2021]
    assert (folds[0].train_first, folds[0].train_last) == (2015, 2016)
    with pytest.raises(ValueError):
        expanding_folds([2019, 2020, 2021])


def test_grid_search_matches_numpy(spark):
    pdf = synthetic_panel()
    search = bt.grid_search(spark.createDataFrame(pdf), {2022: 2022})
    years = sorted(y for y in pdf.year.unique() if y < 2022)
    for cand, c in enumerate(bt.C_GRID):
        valid_scores = []
        for v in years[-5:]:
            tr, va = pdf[pdf.year < v], pdf[pdf.year == v]
            b = numpy_fit(tr, c)
            x = tr[FEATURES].to_numpy()
            sd = x.std(axis=0)
            sd[sd == 0] = 1
            z = (va[FEATURES].to_numpy() - x.mean(axis=0)) / sd
            p = 1 / (1 + np.exp(-(b[0] + z @ b[1:])))
            yv = va["target_next_year"].to_numpy()
            valid_scores.append(np.mean(yv * np.log(p) + (1 - yv) * np.log(1 - p)))
        row = search.cv[search.cv.candidate_id == cand].iloc[0]
        assert row.mean_valid_score == pytest.approx(np.mean(valid_scores), abs=1e-9)


def test_best_candidate_prefers_first_on_ties(spark):
    cv = spark.createDataFrame(
        [(0, 0.001, -0.7, -0.6), (1, 0.01, -0.6, -0.5), (2, 0.1, -0.5, -0.5), (3, 1.0, None, None)],
        "candidate_id int, c double, mean_train_score double, mean_valid_score double",
    )
    assert [r.candidate_id for r in best_candidate(cv).collect()] == [1]


def test_walk_forward_predicts_each_test_row_once(spark):
    pdf = synthetic_panel()
    result = bt.walk_forward_logistic(spark.createDataFrame(pdf))
    preds = result.predictions.toPandas()
    assert len(preds) == (pdf.year > 2021).sum()
    assert set(preds.best_c) <= set(bt.C_GRID)
    assert ((preds.prob_1 > 0.5).astype(int) == preds.prediction).all()
    oof = result.out_of_fold().toPandas()
    assert set(oof.test_year) == {2022, 2023, 2024}
    assert len(oof[oof.test_year == 2022]) == (pdf.year.between(2017, 2021)).sum()


def test_test_year_labels_do_not_change_its_predictions(spark):
    pdf = synthetic_panel()
    flipped = pdf.copy()
    last = flipped.year == 2024
    flipped.loc[last, "target_next_year"] = 1 - flipped.loc[last, "target_next_year"]
    a = bt.walk_forward_logistic(spark.createDataFrame(pdf)).predictions.toPandas()
    b = bt.walk_forward_logistic(spark.createDataFrame(flipped)).predictions.toPandas()
    a = a[a.year == 2024].sort_values("ticker").prob_1.to_numpy()
    b = b[b.year == 2024].sort_values("ticker").prob_1.to_numpy()
    np.testing.assert_allclose(a, b, atol=1e-12)


@pytest.fixture(scope="module")
def forest_result(spark):
    pdf = synthetic_panel(years=range(2014, 2024), firms=16)
    # a small grid keeps the test quick; the default one has 108 points
    grid = fr.ForestGrid(max_depth=(2, 4), min_leaf=(1, 5), min_split=(2, 12), n_trees=(10, 20))
    return pdf, fr.walk_forward_forest(spark.createDataFrame(pdf), cut=2021, grid=grid, parallelism=4)


def test_the_default_forest_grid_has_all_points_in_order():
    points = fr.ForestGrid().points()
    assert len(points) == 108
    assert points[list(fr.SETTINGS)].apply(tuple, axis=1).is_monotonic_increasing


def test_forest_backtest_scores_each_test_row_once(forest_result):
    pdf, result = forest_result
    preds = result.predictions.toPandas()
    test = pdf[pdf.year > 2021]
    assert sorted(zip(preds.ticker, preds.year)) == sorted(zip(test.ticker, test.year))
    assert preds.prob_1.between(0, 1).all()
    assert (preds.prediction == (preds.prob_1 > 0.5).astype(int)).all()
    assert len(result.cv) == 2 * 16
    assert set(result.best.key) == {2022, 2023}
    assert (result.cv[["mean_train_score", "mean_valid_score"]] <= 0).all(axis=None)
    oof = result.out_of_fold().toPandas()
    # each test year pools the five validation years of its chosen candidate
    for key, grp in oof.groupby("test_year"):
        assert sorted(grp.year.unique()) == list(range(key - 5, key))
        assert (grp.groupby("year").fold.nunique() == 1).all()
    tuned = tuned_threshold_predictions(result).toPandas()
    assert (tuned.prediction == (tuned.prob_1 >= tuned.best_threshold).astype(int)).all()


def test_forest_scores_are_those_of_its_validation_rows(forest_result):
    _, result = forest_result
    oof = result.out_of_fold().toPandas()
    p = oof.prob_1.clip(2.220446049250313e-16, 1 - 2.220446049250313e-16)
    oof["score"] = np.where(oof.actual == 1, np.log(p), np.log(1 - p))
    per_fold = oof.groupby(["test_year", "fold"]).score.mean().groupby("test_year").mean()
    np.testing.assert_allclose(per_fold, result.best.sort_values("key").mean_valid_score)


def test_trees_without_rows_have_no_vote(spark):
    # Of 200 draws of three rows, some are empty.
    rows = [(2019, 0.1, 0.2, 0.3, 0), (2020, 0.4, 0.1, 0.2, 1), (2021, 0.9, 0.8, 0.1, 1)]
    train = spark.createDataFrame(rows, ["year", *fr.BACKTEST_FEATURES, fr.LABEL])
    forest = fr.fit_forest(train, n_trees=200, max_depth=2, min_leaf=1)
    empty = np.isnan(forest.positive[forest.roots])
    assert empty.any() and not empty.all()
    grid = pd.DataFrame({"max_depth": [2], "min_split": [2], "n_trees": [200]})
    found = fr.forest_probabilities(forest, np.array([row[1:4] for row in rows]), grid)
    assert ((found >= 0) & (found <= 1)).all()


def test_forests_grow_from_a_bounded_number_of_cells(spark):
    pdf = synthetic_panel(firms=200)
    rows = fr.in_cells(fr.with_balanced_weights(spark.createDataFrame(pdf)), FEATURES[1:2])
    cells = fr.count_cells(rows, fr.LABEL).toPandas()
    assert len(cells) == fr.BINS
    assert cells[["n0", "n1"]].to_numpy().sum() == len(pdf)
    forest = fr.grow_forest(cells, n_trees=30, max_depth=4, min_leaf=5)
    shuffled = fr.grow_forest(cells.sample(frac=1, random_state=1), n_trees=30, max_depth=4, min_leaf=5)
    np.testing.assert_array_equal(forest.threshold, shuffled.threshold)
    grid = pd.DataFrame({"max_depth": [4], "min_split": [2], "n_trees": [30]})
    low, high = fr.forest_probabilities(forest, np.array([[-2.0], [2.0]]), grid)[:, 0]
    assert low < 0.3 and high > 0.7


def test_forest_tuning_summary_ends_with_the_means(forest_result):
    _, result = forest_result
    summary = forest_tuning_summary(result.best)
    assert summary.test_year.tolist()[:2] == [2022, 2023] and summary.test_year.isna().tolist() == [False, False, True]
    for name in fr.SETTINGS:
        assert summary[name].iloc[2] == result.best[name].mean()
    assert summary[["mean_train_score", "mean_valid_score"]].iloc[2].isna().all()


def test_pruned_trees_match_a_walk_node_by_node(spark):
    train = spark.createDataFrame(synthetic_panel())
    forest = fr.fit_forest(train, n_trees=12, max_depth=6, min_leaf=2)
    grid = fr.ForestGrid((1, 3, 6), (2,), (2, 15, 40), (5, 12)).points()
    points = np.random.default_rng(5).normal(size=(20, 3)) / 5
    found = fr.forest_probabilities(forest, points, grid)

    def leaf_value(node, point, depth, min_split):
        if forest.left[node] < 0 or depth == 0 or forest.rows[node] < min_split:
            return forest.positive[node]
        side = forest.left if point[forest.feature[node]] <= forest.threshold[node] else forest.right
        return leaf_value(side[node], point, depth - 1, min_split)

    for column, point in enumerate(grid.itertuples()):
        expected = [np.mean([leaf_value(root, x, point.max_depth, point.min_split) for root in forest.roots[: point.n_trees]]) for x in points]
        np.testing.assert_allclose(found[:, column], expected)
    children = np.concatenate([forest.left, forest.right])
    assert forest.rows[children[children >= 0]].min() >= 2
    assert fr.forest_importances(forest, 3, 6, 2).sum() == pytest.approx(1)
    assert fr.forest_importances(forest, 3, 6, 10**6).sum() == 0


def test_comparison_agrees_with_its_predictions(spark, forest_result):
    pdf, forest = forest_result
    ridge = bt.walk_forward_logistic(spark.createDataFrame(pdf))
    both = {"ridge": ridge, "forest": forest}
    predictions = {(name, "default"): found.predictions for name, found in both.items()}
    predictions |= {(name, "tuned"): tuned_threshold_predictions(found) for name, found in both.items()}
    rows = compare_predictions(predictions).toPandas()
    assert len(rows) == 2 * 3
    for (model, cut), frame in predictions.items():
        frame = frame.toPandas()
        for row in rows[rows.cut == cut].itertuples():
            own = frame if np.isnan(row.year) else frame[frame.year == row.year]
            assert (row.n, row.n_positive) == (len(own), own.actual.sum())
            hits = own[own.prediction == 1].actual
            assert (getattr(row, f"{model}_tp"), getattr(row, f"{model}_fp")) == (hits.sum(), (1 - hits).sum())
            above = own[own.actual == 1].prob_1.to_numpy()[:, None] - own[own.actual == 0].prob_1.to_numpy()
            assert getattr(row, f"{model}_roc_auc") == pytest.approx(np.mean((above > 0) + (above == 0) / 2))
    matrices = read_published(spark, "backtest_comparison_confusion_matrices")
    assert matrices.count() == 4 * 4
    assert matrices.agg({"n": "sum"}).first()[0] == 4 * (pdf.year > 2021).sum()
    for curves in ("backtest_comparison_roc_curves", "backtest_comparison_pr_curves"):
        assert {row.model for row in read_published(spark, curves).select("model").distinct().collect()} == {"ridge", "forest"}


def test_balanced_weights_sum_to_row_count(spark):
    pdf = synthetic_panel()
    w = fr.with_balanced_weights(spark.createDataFrame(pdf)).toPandas()
    assert w.weight.sum() == pytest.approx(len(pdf))
    assert w.groupby("target_next_year").weight.sum().tolist() == pytest.approx([len(pdf) / 2] * 2)
