"""Walk-forward backtests of a class-balanced random forest over a full grid of its settings.

Trees split each feature at one of a few thresholds, even quantiles of its training
rows. Rows between the same thresholds take the same way through every tree, so Spark
counts them per such cell and class, and the trees are grown and scored on the counts.
There are at most ``BINS ** n_features`` cells, however many rows there are.

A forest grown to the largest depth holds the forests of all smaller settings: a
smaller depth or a larger smallest node only stops each tree earlier, and fewer
trees are the first ones of many. So one forest is grown per training period and
leaf size, each in a task of its own, and one walk of each cell through its trees
gives the probabilities of every other setting. Training periods end with a year
and are shared by the folds and refits of all test years.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.models.backtest import BACKTEST_FEATURES, DEFAULT_CUT, LABEL, best_candidates
from panelspark.models.splits import distinct_periods, expanding_folds
from panelspark.operators.metrics import neg_log_loss
from panelspark.operators.ranks import exact_quantiles
from panelspark.session import materialize

SEED = 1
BINS = 32
SCORED_CELLS = 256
SETTINGS = ("max_depth", "min_leaf", "min_split", "n_trees")


class ForestGrid(NamedTuple):
    """Values of each setting; the points are their combinations, the last setting changing fastest.

    ``min_leaf`` is the fewest rows in a leaf, ``min_split`` the fewest in a node that is split.
    """

    max_depth: tuple[int, ...] = (4, 6, 10)
    min_leaf: tuple[int, ...] = (1, 5, 10, 20)
    min_split: tuple[int, ...] = (2, 10, 30)
    n_trees: tuple[int, ...] = (300, 400, 800)

    def points(self) -> pd.DataFrame:
        """All grid points in order, as ``candidate_id`` and one column per setting."""
        points = pd.DataFrame(list(product(*self)), columns=list(SETTINGS))
        return points.rename_axis("candidate_id").reset_index()


class Forest(NamedTuple):
    """All trees of a forest as flat arrays over their nodes; ``left`` and ``right`` are -1 at leaves."""

    roots: np.ndarray
    left: np.ndarray
    right: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    rows: np.ndarray
    positive: np.ndarray
    gain: np.ndarray


def with_balanced_weights(rows: DataFrame, label: str = LABEL, weight: str = "weight") -> DataFrame:
    """Add the weight ``n / (2 n_class)`` of each row's class, counted over ``rows``."""
    counts = rows.agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(label) == 1).alias("n1")
    ).first()
    n, n1 = int(counts["n"]), int(counts["n1"])
    if n1 == 0 or n1 == n:
        raise ValueError("a training set with a single class cannot be balanced")
    w1, w0 = n / (2.0 * n1), n / (2.0 * (n - n1))
    return rows.withColumn(weight, F.when(F.col(label) == 1, w1).otherwise(w0))


def in_cells(rows: DataFrame, features: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Add ``cell``: per feature, the first threshold at or above the row's value, infinite beyond the last.

    Thresholds are taken per group ``by`` from its training rows, those with a ``weight``.
    """
    values = F.posexplode(F.array(*[F.col(name).cast("double") for name in features])).alias("feature", "value")
    found = exact_quantiles(rows.where("weight is not null").select(*by, values), "value", [i / BINS for i in range(1, BINS)], [*by, "feature"])
    cuts = found.groupBy(*by).agg(F.map_from_entries(F.collect_list(F.struct("feature", "quantiles"))).alias("_cuts"))
    joined = rows.join(F.broadcast(cuts), list(by)) if by else rows.crossJoin(F.broadcast(cuts))
    above = [F.array_min(F.filter(F.col("_cuts")[i], lambda cut: cut >= F.col(name))) for i, name in enumerate(features)]
    return joined.withColumn("cell", F.array(*[F.coalesce(edge, F.lit(float("inf"))) for edge in above])).drop("_cuts")


def count_cells(rows: DataFrame, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Per cell, the training rows ``n0`` and ``n1`` of each class and the weight ``w0`` and ``w1`` of one of them."""
    own = [(F.col(label) == value) & F.col("weight").isNotNull() for value in (0, 1)]
    return rows.groupBy(*by, "cell").agg(
        *[F.count_if(rule).alias(f"n{value}") for value, rule in enumerate(own)],
        *[F.max(F.when(rule, F.col("weight"))).alias(f"w{value}") for value, rule in enumerate(own)],
    )


def _impurity(weights: np.ndarray) -> np.ndarray:
    """Gini impurity times total weight, for the class weights in the last axis."""
    total = weights.sum(-1)
    return np.divide(2 * weights[..., 0] * weights[..., 1], total, out=np.zeros_like(total), where=total > 0)


def _grow_tree(draw: np.random.Generator, cuts: list[np.ndarray], bins: np.ndarray, counts: np.ndarray, weights: np.ndarray,
               max_depth: int, min_leaf: int) -> list[np.ndarray]:
    """One tree, level by level: left, right, feature, threshold, rows, positive and gain of each node.

    Every row is drawn a Poisson(1) number of times, so a cell is drawn Poisson(its rows) times. A node
    looks at one feature, drawn at random, and splits where that removes most impurity.
    """
    drawn = draw.poisson(counts)
    held = drawn.any(axis=1)
    drawn, bins, node = drawn[held], bins[:, held], np.zeros(held.sum(), int)
    width, levels, n_nodes, following = max(map(len, cuts)), [], 1, 1
    for depth in range(max_depth + 1):
        feature = draw.integers(len(cuts), size=n_nodes)
        own = bins[feature[node], np.arange(len(node))]
        table = np.stack([np.bincount(node * width + own, part, n_nodes * width) for part in drawn.T], axis=-1)
        left = table.reshape(n_nodes, width, 2).cumsum(axis=1)
        total = left[:, -1]
        right = total[:, None] - left
        allowed = np.minimum(left.sum(-1), right.sum(-1)) >= min_leaf
        before = _impurity(total * weights)
        gains = np.where(allowed, before[:, None] - _impurity(left * weights) - _impurity(right * weights), 0)
        at = gains.argmax(axis=1)
        gain = gains[np.arange(n_nodes), at]
        split = (gain > 1e-12 * before) & (depth < max_depth)
        child = np.where(split, 2 * (split.cumsum() - 1), -1)
        threshold = np.array([cuts[j][min(i, len(cuts[j]) - 1)] for j, i in zip(feature, at)])
        weight = (total * weights).sum(-1)
        positive = np.divide(total[:, 1] * weights[1], weight, out=np.full(n_nodes, np.nan), where=weight > 0)
        links = [np.where(split, following + child + side, -1) for side in (0, 1)]
        levels.append([*links, feature, threshold, total.sum(-1), positive, gain])
        kept = split[node]
        node = (child[node] + (own > at[node]))[kept]
        drawn, bins, n_nodes = drawn[kept], bins[:, kept], 2 * split.sum()
        following += n_nodes
        if not n_nodes:
            break
    return [np.concatenate(parts) for parts in zip(*levels)]


def grow_forest(cells: pd.DataFrame, n_trees: int, max_depth: int, min_leaf: int, seed: int = SEED) -> Forest:
    """A forest on counted cells; their order does not matter."""
    points = np.stack(cells["cell"])
    order = np.lexsort(points.T)
    counts, weights = cells[["n0", "n1"]].to_numpy()[order], cells[["w0", "w1"]].max().to_numpy(float)
    cuts, bins = zip(*(np.unique(column, return_inverse=True) for column in points[order].T))
    trees = [_grow_tree(np.random.default_rng([seed, tree]), cuts, np.stack(bins), counts, weights, max_depth, min_leaf) for tree in range(n_trees)]
    sizes = [len(tree[0]) for tree in trees]
    roots = np.cumsum([0, *sizes[:-1]])
    left, right, *others = (np.concatenate(parts) for parts in zip(*trees))
    first = np.repeat(roots, sizes)
    return Forest(roots, *(np.where(side < 0, -1, first + side) for side in (left, right)), *others)


def fit_forest(train: DataFrame, n_trees: int, max_depth: int, min_leaf: int, features=BACKTEST_FEATURES,
               label: str = LABEL, seed: int = SEED) -> Forest:
    """Grow a class-balanced forest on ``train`` (weights computed on it).

    Its nodes come to the driver: at most ``n_trees * 2 ** (max_depth + 1)``, however many rows there are.
    A tree that drew no rows is a single leaf without a probability (NaN) and has no vote.
    """
    def grow(cells: pd.DataFrame) -> pd.DataFrame:
        forest = grow_forest(cells, n_trees, max_depth, min_leaf, seed)
        nodes = pd.DataFrame(forest._asdict() | {"roots": np.isin(np.arange(len(forest.left)), forest.roots)})
        return nodes.rename_axis("place").reset_index()

    cells = count_cells(in_cells(with_balanced_weights(train, label), features), label)
    types = "place long, roots boolean, left long, right long, feature long, threshold double, rows double, positive double, gain double"
    nodes = cells.groupBy().applyInPandas(grow, types).toPandas().sort_values("place")
    return Forest(np.flatnonzero(nodes["roots"]), *(nodes[name].to_numpy() for name in Forest._fields[1:]))


def forest_probabilities(forest: Forest, points: np.ndarray, grid: pd.DataFrame) -> np.ndarray:
    """Positive probability of each row of ``points`` at each row of ``grid`` (max_depth, min_split, n_trees).

    A tree stops at its leaves, at the largest depth and at nodes with fewer rows than a split needs.
    """
    stops = {key: np.full((len(points), len(forest.roots)), np.nan) for key in set(zip(grid["max_depth"], grid["min_split"]))}
    every = np.arange(len(points))[:, None]
    at = np.broadcast_to(forest.roots, (len(points), len(forest.roots)))
    for level in range(grid["max_depth"].max() + 1):
        leaf, rows, positive = forest.left[at] < 0, forest.rows[at], forest.positive[at]
        for (max_depth, min_split), found in stops.items():
            stop = np.isnan(found) & (leaf | (rows < min_split) | (level == max_depth))
            found[stop] = positive[stop]
        goes_left = points[every, np.maximum(forest.feature[at], 0)] <= forest.threshold[at]
        at = np.where(leaf, at, np.where(goes_left, forest.left[at], forest.right[at]))
    columns = [np.nanmean(stops[depth, split][:, :trees], axis=1) for depth, split, trees in zip(grid["max_depth"], grid["min_split"], grid["n_trees"])]
    return np.stack(columns, axis=1)


def forest_importances(forest: Forest, n_features: int, max_depth: int, min_split: int) -> np.ndarray:
    """Each feature's share of the impurity that the splits remove, averaged over the trees."""
    gains = np.zeros((len(forest.roots), n_features))
    tree, nodes = np.arange(len(forest.roots)), forest.roots
    for _ in range(max_depth):
        split = (forest.left[nodes] >= 0) & (forest.rows[nodes] >= min_split)
        tree, nodes = tree[split], nodes[split]
        np.add.at(gains, (tree, forest.feature[nodes]), forest.gain[nodes])
        tree, nodes = np.tile(tree, 2), np.concatenate([forest.left[nodes], forest.right[nodes]])
    totals = gains.sum(1, keepdims=True)
    shares = np.divide(gains, totals, out=np.zeros_like(gains), where=totals > 0).sum(0)
    return shares / shares.sum() if shares.any() else shares


def score_cells(cells: DataFrame, grid: ForestGrid, n_tasks: int | None = None) -> DataFrame:
    """Grow the forests of every ``valid_year`` and leaf size, and score the period's cells with them.

    ``probs`` holds a cell's positive probability at each grid point of that ``min_leaf``, in grid order.
    """
    points = grid.points()

    def score(key: tuple, own: pd.DataFrame) -> pd.DataFrame:
        forest = grow_forest(own, max(grid.n_trees), max(grid.max_depth), int(key[1]))
        rows, settings = np.stack(own["cell"]), points[points["min_leaf"] == key[1]]
        parts = [forest_probabilities(forest, rows[i : i + SCORED_CELLS], settings) for i in range(0, len(rows), SCORED_CELLS)]
        return own[["valid_year", "min_leaf", "cell"]].assign(probs=list(np.concatenate(parts)))

    keys = ["valid_year", "min_leaf"]
    every = cells.withColumn("min_leaf", F.explode(F.array(*map(F.lit, grid.min_leaf))))
    dealt = every.repartition(n_tasks or 4 * every.select(*keys).distinct().count(), *keys)
    return dealt.groupBy(*keys).applyInPandas(score, "valid_year int, min_leaf int, cell array<double>, probs array<double>")


@dataclass
class ForestBacktest:
    predictions: DataFrame
    """ticker, year, company_name, prob_1, prediction, actual and the chosen settings."""
    cv: pd.DataFrame
    """Per test year (key) and candidate: settings, mean_train_score, mean_valid_score."""
    best: pd.DataFrame
    """Per test year (key): the chosen candidate, its settings and scores."""
    validated: DataFrame
    """Validation rows of the chosen candidates: test_year, fold, ticker, year, prob_1, actual."""

    def out_of_fold(self) -> DataFrame:
        return self.validated


def _period(panel: DataFrame, year: int, label: str) -> DataFrame:
    """The rows up to ``year``: those before it train and have a ``weight``, its own are validated."""
    train = with_balanced_weights(panel.where(F.col("year") < year), label)
    return train.unionByName(panel.where(F.col("year") == year), allowMissingColumns=True).withColumn("valid_year", F.lit(year))


def walk_forward_forest(panel: DataFrame, cut: int = DEFAULT_CUT, grid: ForestGrid = ForestGrid(),
                        features=BACKTEST_FEATURES, label: str = LABEL, n_splits: int = 5,
                        parallelism: int | None = None) -> ForestBacktest:
    """Tune on earlier years, then score each test year after ``cut`` with a forest of all earlier years.

    A candidate's score is the mean log-likelihood over the folds' validation years; the
    first in grid order wins ties. Training sets with a single class raise an error.
    ``parallelism`` is the number of tasks over which the forests are dealt out.
    """
    spark = panel.sparkSession
    panel = materialize(panel)
    years = distinct_periods(panel)
    test_years = [y for y in years if y > cut]
    if not test_years:
        raise ValueError(f"no test year after {cut}")
    folds = pd.DataFrame(
        [(key, f.fold, f.valid_year) for key in test_years for f in expanding_folds([y for y in years if y < key], n_splits)],
        columns=["key", "fold", "valid_year"],
    )
    periods = sorted({*folds["valid_year"].tolist(), *test_years})
    rows = materialize(in_cells(reduce(DataFrame.unionByName, [_period(panel, year, label) for year in periods]), features, ["valid_year"]))
    probs = materialize(score_cells(count_cells(rows, label, ["valid_year"]), grid, parallelism))
    role = F.when(F.col("weight").isNull(), "valid").otherwise("train").alias("role")
    scored = rows.join(probs, ["valid_year", "cell"]).withColumn("actual", F.col(label).cast("int"))
    each = scored.select("valid_year", "min_leaf", role, "actual", F.posexplode("probs").alias("place", "prob_1"))
    losses = neg_log_loss(each, by=["valid_year", "min_leaf", "place", "role"]).toPandas()
    places = grid.points()[["candidate_id", "min_leaf"]].assign(place=lambda points: points.groupby("min_leaf").cumcount())
    losses = losses.pivot(index=["valid_year", "min_leaf", "place"], columns="role", values="neg_log_loss").reset_index().merge(places)
    scores = folds.merge(losses, on="valid_year").groupby(["key", "candidate_id"], as_index=False)
    cv = scores.agg(mean_train_score=("train", "mean"), mean_valid_score=("valid", "mean")).merge(grid.points(), on="candidate_id")
    best = best_candidates(cv)

    used = pd.concat([folds, pd.DataFrame({"key": test_years, "fold": 0, "valid_year": test_years})])
    used = used.merge(best, on="key").merge(places, on=["candidate_id", "min_leaf"])[["key", "fold", "valid_year", "place", *SETTINGS]]
    chosen = F.broadcast(spark.createDataFrame(used.astype("int32")))
    scored = scored.where("weight is null").join(chosen, ["valid_year", "min_leaf"]).withColumn("prob_1", F.get("probs", "place"))
    predictions = scored.where("fold = 0").select(
        "ticker", "year", "company_name", "prob_1", (F.col("prob_1") > 0.5).cast("int").alias("prediction"), "actual", *SETTINGS
    )
    validated = scored.where("fold > 0").select(F.col("key").alias("test_year"), "ticker", "year", "fold", "prob_1", "actual")
    return ForestBacktest(predictions, cv, best, validated)
