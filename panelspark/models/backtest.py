"""Walk-forward backtests of the ridge logistic model, with one grid search per test year.

For every test year, the penalty is tuned on expanding year folds of the
earlier years, refitted on all of them and used to score the test year. All
(test year, fold, penalty) fits of all test years run together in one batch,
and the validation probabilities of the search are kept, so the out-of-fold
scores and the tuned F1 threshold come from the same search without fitting
again.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.models.logistic import fit_ridge_batch, model_stats, score_rows
from panelspark.models.splits import Fold, distinct_periods, expanding_folds
from panelspark.operators.metrics import neg_log_loss
from panelspark.session import materialize

BACKTEST_FEATURES = ("capex_margin_w", "ebit_margin_w", "revenue_growth_w")
LABEL = "target_next_year"
C_GRID = (0.001, 0.01, 0.1, 1.0, 10.0)
DEFAULT_CUT = 2021


@dataclass(frozen=True)
class ModelPlan:
    """One fit: rows with ``train_first <= year <= train_last``; scored on ``valid_year``."""

    model_id: int
    key: int
    fold: int
    candidate_id: int
    c: float
    train_first: int
    train_last: int
    valid_year: int | None


def assign_rows(panel: DataFrame, plans: list[ModelPlan], period: str = "year") -> DataFrame:
    """Rows tagged with every model they train (role 'train') or are scored by (role 'valid').

    The model bounds travel as a literal array, so the assignment is a narrow
    ``explode`` with no join; each row is copied once per model that uses it.
    """
    bounds = F.array(
        *[
            F.struct(
                F.lit(p.model_id).cast("bigint").alias("model_id"),
                F.lit(p.train_first).alias("lo"),
                F.lit(p.train_last).alias("hi"),
                F.lit(p.valid_year).cast("int").alias("valid"),
            )
            for p in plans
        ]
    )
    y = F.col(period)
    tagged = panel.withColumn(
        "_m",
        F.filter(bounds, lambda b: ((y >= b["lo"]) & (y <= b["hi"])) | (y == b["valid"])),
    )
    exploded = tagged.select("*", F.explode("_m").alias("_a")).drop("_m")
    role = F.when(y <= F.col("_a.hi"), F.lit("train")).otherwise(F.lit("valid"))
    return exploded.withColumn("model_id", F.col("_a.model_id")).withColumn("role", role).drop("_a")


def spread_rows(assigned: DataFrame) -> DataFrame:
    """Deal the rows of every model out over all partitions.

    Fits only need sums per model, which combine from any number of partitions.
    """
    return assigned.repartition("model_id", F.pmod(F.xxhash64(*assigned.columns), F.lit(1024)))


def fit_plans(rows: DataFrame, plans: list[ModelPlan], features=BACKTEST_FEATURES,
              label: str = LABEL) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Balanced, standardized ridge fits of every plan on its 'train' rows.

    Returns the raw-scale coefficients and the per-model training statistics.
    """
    features = list(features)
    train = rows.where(F.col("role") == "train")
    stats = model_stats(train, features, label)
    if ((stats["n0"] == 0) | (stats["n1"] == 0)).any():
        bad = stats.loc[(stats["n0"] == 0) | (stats["n1"] == 0), "model_id"].tolist()
        raise ValueError(f"training sets with a single class cannot be balanced: models {bad}")
    c_of = {p.model_id: p.c for p in plans}
    params = pd.DataFrame({"model_id": stats["model_id"]})
    params["lam"] = [1.0 / c_of[int(m)] for m in stats["model_id"]]
    params["w0"] = stats["n"] / (2.0 * stats["n0"])
    params["w1"] = stats["n"] / (2.0 * stats["n1"])
    for j in range(len(features)):
        sd = stats[f"sd_{j}"].fillna(0.0)
        params[f"scale_{j}"] = np.where(sd > 0, sd, 1.0)
    coefs = fit_ridge_batch(train, features, label, params)
    if not coefs["converged"].all():
        raise RuntimeError(f"ridge fits did not converge: models {coefs.loc[~coefs['converged'], 'model_id'].tolist()}")
    return coefs, stats


@dataclass
class SearchResult:
    cv: pd.DataFrame
    """Per (key, candidate): c, mean_train_score, mean_valid_score."""
    valid_scores: DataFrame
    """Validation rows of every fit: key, fold, candidate_id, ticker, year, prob_1, actual."""


def grid_search(panel: DataFrame, training_sets: dict[int, int], grid=C_GRID,
                features=BACKTEST_FEATURES, label: str = LABEL, n_splits: int = 5) -> SearchResult:
    """Score every penalty on expanding year folds of each training set.

    ``training_sets`` maps a key (the test year) to the first year excluded
    from that training set. Scores are unweighted mean log-likelihoods.
    """
    plans: list[ModelPlan] = []
    years = distinct_periods(panel)
    for key, stop in sorted(training_sets.items()):
        folds: list[Fold] = expanding_folds([y for y in years if y < stop], n_splits)
        for f in folds:
            for cand, c in enumerate(grid):
                plans.append(
                    ModelPlan(len(plans), key, f.fold, cand, c, f.train_first, f.train_last, f.valid_year)
                )
    rows = materialize(spread_rows(assign_rows(panel, plans)))
    coefs, _ = fit_plans(rows, plans, features, label)
    scored = score_rows(rows, list(features), coefs)
    losses = neg_log_loss(scored, label=label, score="prob_1", by=["model_id", "role"]).toPandas()
    meta = pd.DataFrame([p.__dict__ for p in plans])
    wide = losses.pivot(index="model_id", columns="role", values="neg_log_loss").reset_index()
    merged = meta.merge(wide, on="model_id", how="left")
    cv = (
        merged.groupby(["key", "candidate_id", "c"], as_index=False)
        .agg(mean_train_score=("train", "mean"), mean_valid_score=("valid", "mean"))
        .sort_values(["key", "candidate_id"])
        .reset_index(drop=True)
    )
    spark = panel.sparkSession
    plan_df = spark.createDataFrame(meta[["model_id", "key", "fold", "candidate_id"]])
    valid = scored.where(F.col("role") == "valid").join(F.broadcast(plan_df), "model_id")
    valid_scores = valid.select(
        F.col("key").cast("int").alias("key"),
        F.col("fold").cast("int").alias("fold"),
        F.col("candidate_id").cast("int").alias("candidate_id"),
        "ticker",
        "year",
        "prob_1",
        F.col(label).cast("int").alias("actual"),
    )
    return SearchResult(cv, valid_scores)


def best_candidates(cv: pd.DataFrame) -> pd.DataFrame:
    """Per key, the candidate with the highest mean validation score; the first on ties."""
    usable = cv.dropna(subset=["mean_valid_score"])
    ordered = usable.sort_values(["key", "mean_valid_score", "candidate_id"], ascending=[True, False, True])
    return ordered.groupby("key", as_index=False).head(1).reset_index(drop=True)


@dataclass
class Backtest:
    predictions: DataFrame
    """ticker, year, company_name, prob_1, prediction, actual, best_c."""
    search: SearchResult
    best: pd.DataFrame
    """Per test year: candidate_id, c, mean_train_score, mean_valid_score."""

    def out_of_fold(self) -> DataFrame:
        spark = self.predictions.sparkSession
        chosen = spark.createDataFrame(self.best[["key", "candidate_id"]].astype("int32"))
        oof = self.search.valid_scores.join(F.broadcast(chosen), ["key", "candidate_id"])
        return oof.select(
            F.col("key").alias("test_year"), "ticker", "year", "fold", "prob_1", "actual"
        )


def walk_forward_logistic(panel: DataFrame, cut: int = DEFAULT_CUT, grid=C_GRID,
                          features=BACKTEST_FEATURES, label: str = LABEL) -> Backtest:
    """Tune on earlier years, refit and score each test year after ``cut``."""
    panel = materialize(panel)
    years = distinct_periods(panel)
    test_years = [y for y in years if y > cut]
    search = grid_search(panel, {y: y for y in test_years}, grid, features, label)
    best = best_candidates(search.cv)
    plans = [
        ModelPlan(i, int(r.key), 0, int(r.candidate_id), float(r.c), years[0], int(r.key) - 1, int(r.key))
        for i, r in enumerate(best.itertuples())
    ]
    rows = materialize(spread_rows(assign_rows(panel, plans)))
    coefs, _ = fit_plans(rows, plans, features, label)
    scored = score_rows(rows.where(F.col("role") == "valid"), list(features), coefs)
    spark = panel.sparkSession
    chosen = spark.createDataFrame(
        pd.DataFrame({"model_id": [p.model_id for p in plans], "best_c": [p.c for p in plans]})
    )
    predictions = scored.join(F.broadcast(chosen), "model_id").select(
        "ticker",
        "year",
        "company_name",
        "prob_1",
        (F.col("prob_1") > 0.5).cast("int").alias("prediction"),
        F.col(label).cast("int").alias("actual"),
        F.col("best_c").cast("double").alias("best_c"),
    )
    return Backtest(predictions, search, best)
