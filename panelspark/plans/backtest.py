"""Backtest jobs over the labelled panel: splits, ridge logistic fits, walk-forward
predictions, tuned thresholds and their evaluation.

The backtests read the labelled panel rows without a null in any column.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.models import backtest as bt
from panelspark.models import forest as fr
from panelspark.models.logistic import standardized_coefficients
from panelspark.models.splits import backtest_schedule, expanding_year_folds
from panelspark.operators import metrics as mt
from panelspark.plans.panel import complete_panel

CUT = bt.DEFAULT_CUT


def training_rows(spark: SparkSession, root: str, cut: int = CUT) -> DataFrame:
    return complete_panel(spark, root).where(F.col("year") <= cut)


def standardize(df: DataFrame, features, fit: DataFrame, suffix_from: str = "_w",
                suffix_to: str = "_z") -> DataFrame:
    """Z-scores with the mean and population deviation of ``fit``; a zero deviation counts as 1."""
    stats = fit.agg(
        *[F.avg(c).alias(f"_m_{c}") for c in features],
        *[F.stddev_pop(c).alias(f"_s_{c}") for c in features],
    ).withColumn("_one", F.lit(1))
    joined = df.withColumn("_one", F.lit(1)).join(F.broadcast(stats), "_one")
    out = joined
    for c in features:
        sd = F.when(F.col(f"_s_{c}") > 0, F.col(f"_s_{c}")).otherwise(F.lit(1.0))
        out = out.withColumn(c.replace(suffix_from, suffix_to), (F.col(c) - F.col(f"_m_{c}")) / sd)
    return out.drop("_one", *[f"_m_{c}" for c in features], *[f"_s_{c}" for c in features])


def run_standardize_features(spark: SparkSession, root: str) -> DataFrame:
    panel = complete_panel(spark, root)
    z = standardize(panel, bt.BACKTEST_FEATURES, panel.where(F.col("year") <= CUT))
    return z.select("ticker", "year", "capex_margin_z", "ebit_margin_z", "revenue_growth_z")


def balanced_class_weights(df: DataFrame, label: str = bt.LABEL) -> DataFrame:
    """Per label value: its count and the weight ``n / (2 n_class)``."""
    counts = df.groupBy(F.col(label).cast("int").alias("label")).agg(F.count(F.lit(1)).alias("n_class"))
    total = df.agg(F.count(F.lit(1)).alias("_n")).withColumn("_one", F.lit(1))
    joined = counts.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one")
    return joined.select("label", "n_class", (F.col("_n") / (2.0 * F.col("n_class"))).alias("weight"))


def run_balanced_class_weights(spark: SparkSession, root: str) -> DataFrame:
    return balanced_class_weights(training_rows(spark, root))


def fit_logistic_l2(train: DataFrame, c: float = 1.0, features=bt.BACKTEST_FEATURES,
                    label: str = bt.LABEL) -> pd.DataFrame:
    """Balanced ridge logistic fit on z-scored features; coefficients on the z scale."""
    lo, hi = train.agg(F.min("year"), F.max("year")).first()
    plan = bt.ModelPlan(0, 0, 0, 0, c, int(lo), int(hi), None)
    rows = bt.assign_rows(train, [plan])
    coefs, stats = bt.fit_plans(rows, [plan], features, label)
    return standardized_coefficients(coefs, stats, list(features))


def run_fit_logistic_l2(spark: SparkSession, root: str) -> DataFrame:
    coefs = fit_logistic_l2(training_rows(spark, root))
    terms = list(bt.BACKTEST_FEATURES) + ["intercept"]
    pdf = pd.DataFrame({"term": terms, "coef": [float(coefs[t].iloc[0]) for t in terms]})
    return spark.createDataFrame(pdf, "term string, coef double")


def run_expanding_year_folds(spark: SparkSession, root: str) -> DataFrame:
    folds = expanding_year_folds(training_rows(spark, root))
    return folds.select(
        F.col("fold").cast("int"),
        F.col("train_first").cast("int"),
        F.col("train_last").cast("int"),
        F.col("valid_year").cast("int"),
        F.col("n_train").cast("bigint"),
        F.col("n_valid").cast("bigint"),
    )


def run_backtest_schedule(spark: SparkSession, root: str) -> DataFrame:
    return backtest_schedule(complete_panel(spark, root), after=CUT)


def _cv_frame(spark, cv: pd.DataFrame) -> DataFrame:
    pdf = cv[["candidate_id", "c", "mean_train_score", "mean_valid_score"]].copy()
    pdf["candidate_id"] = pdf["candidate_id"].astype("int32")
    return spark.createDataFrame(
        pdf, "candidate_id int, c double, mean_train_score double, mean_valid_score double"
    )


def run_grid_search_logistic(spark: SparkSession, root: str) -> DataFrame:
    panel = complete_panel(spark, root)
    search = bt.grid_search(panel, {CUT + 1: CUT + 1})
    return _cv_frame(spark, search.cv)


def best_candidate(cv: DataFrame) -> DataFrame:
    """The row with the largest mean validation score; the smallest candidate id on ties."""
    order = F.struct(F.col("mean_valid_score"), (-F.col("candidate_id")).alias("_first"))
    best = cv.where(F.col("mean_valid_score").isNotNull()).agg(
        F.max_by(F.struct(*cv.columns), order).alias("_b")
    )
    return best.where(F.col("_b").isNotNull()).select("_b.*")


def run_best_candidate(spark: SparkSession, root: str) -> DataFrame:
    return best_candidate(run_grid_search_logistic(spark, root))


def logistic_backtest(spark: SparkSession, root: str) -> bt.Backtest:
    return bt.walk_forward_logistic(complete_panel(spark, root), cut=CUT)


def run_walk_forward_logistic_backtest(spark: SparkSession, root: str) -> DataFrame:
    return logistic_backtest(spark, root).predictions


def tuning_summary(best: pd.DataFrame) -> pd.DataFrame:
    per_year = pd.DataFrame(
        {
            "test_year": best["key"].astype("Int32"),
            "best_c": best["c"].astype(float),
            "mean_train_score": best["mean_train_score"].astype(float),
            "mean_valid_score": best["mean_valid_score"].astype(float),
        }
    )
    overall = pd.DataFrame(
        {"test_year": [pd.NA], "best_c": [per_year["best_c"].mean()],
         "mean_train_score": [None], "mean_valid_score": [None]}
    ).astype({"test_year": "Int32", "mean_train_score": float, "mean_valid_score": float})
    return pd.concat([per_year, overall], ignore_index=True)


def run_tuning_summary(spark: SparkSession, root: str) -> DataFrame:
    summary = tuning_summary(logistic_backtest(spark, root).best)
    rows = [
        (None if pd.isna(r.test_year) else int(r.test_year), float(r.best_c),
         None if pd.isna(r.mean_train_score) else float(r.mean_train_score),
         None if pd.isna(r.mean_valid_score) else float(r.mean_valid_score))
        for r in summary.itertuples()
    ]
    return spark.createDataFrame(
        rows, "test_year int, best_c double, mean_train_score double, mean_valid_score double"
    )


def run_out_of_fold_scores(spark: SparkSession, root: str) -> DataFrame:
    return logistic_backtest(spark, root).out_of_fold()


def tuned_thresholds(backtest: bt.Backtest | fr.ForestBacktest) -> DataFrame:
    best = mt.best_f1_threshold(backtest.out_of_fold(), by=["test_year"])
    return best.select(F.col("test_year").alias("group"), "threshold", "f1")


def run_best_f1_threshold(spark: SparkSession, root: str) -> DataFrame:
    return tuned_thresholds(logistic_backtest(spark, root))


def tuned_threshold_predictions(backtest: bt.Backtest | fr.ForestBacktest) -> DataFrame:
    """Backtest rows thresholded per test year at the out-of-fold F1-optimal cut."""
    cuts = tuned_thresholds(backtest).select(
        F.col("group").alias("year"),
        F.col("threshold").alias("best_threshold"),
        F.col("f1").alias("best_cv_f1"),
    )
    joined = backtest.predictions.join(F.broadcast(cuts), "year", "left")
    tuned = mt.apply_threshold(joined, "prob_1", "best_threshold")
    return tuned.select(*backtest.predictions.columns, "best_threshold", "best_cv_f1")


def run_tuned_threshold_backtest(spark: SparkSession, root: str) -> DataFrame:
    return tuned_threshold_predictions(logistic_backtest(spark, root))


def fit_random_forest(train: DataFrame, n_trees: int = 300, max_depth: int = 4, min_leaf: int = 1, min_split: int = 2,
                      features=bt.BACKTEST_FEATURES, label: str = bt.LABEL) -> pd.DataFrame:
    """A balanced forest at one grid point (the first by default): its feature importances."""
    forest = fr.fit_forest(train, n_trees, max_depth, min_leaf, features, label)
    importances = fr.forest_importances(forest, len(features), max_depth, min_split)
    settings = {"n_trees": n_trees, "max_depth": max_depth, "min_leaf": min_leaf, "min_split": min_split}
    return pd.DataFrame({"term": list(features), "importance": importances, **settings})


def run_fit_random_forest(spark: SparkSession, root: str) -> DataFrame:
    pdf = fit_random_forest(training_rows(spark, root))
    return spark.createDataFrame(pdf, "term string, importance double, n_trees int, max_depth int, min_leaf int, min_split int")


def forest_backtest(spark: SparkSession, root: str) -> fr.ForestBacktest:
    return fr.walk_forward_forest(complete_panel(spark, root), cut=CUT)


def run_walk_forward_forest_backtest(spark: SparkSession, root: str) -> DataFrame:
    return forest_backtest(spark, root).predictions


def run_tuned_threshold_forest_backtest(spark: SparkSession, root: str) -> DataFrame:
    return tuned_threshold_predictions(forest_backtest(spark, root))


def forest_tuning_summary(best: pd.DataFrame) -> pd.DataFrame:
    """Per test year the chosen settings with their scores, then each setting's mean over the years (test_year null)."""
    per_year = best.rename(columns={"key": "test_year"})[["test_year", *fr.SETTINGS, "mean_train_score", "mean_valid_score"]]
    overall = per_year[list(fr.SETTINGS)].mean().to_frame().T
    return pd.concat([per_year, overall], ignore_index=True)


def run_forest_tuning_summary(spark: SparkSession, root: str) -> DataFrame:
    summary = forest_tuning_summary(forest_backtest(spark, root).best)
    rows = [[None if pd.isna(v) else float(v) for v in row] for row in summary.itertuples(index=False)]
    frame = spark.createDataFrame(rows, ", ".join(f"{name} double" for name in summary.columns))
    return frame.withColumn("test_year", F.col("test_year").cast("int"))


def run_forest_out_of_fold_scores(spark: SparkSession, root: str) -> DataFrame:
    return forest_backtest(spark, root).out_of_fold()


def pooled_and_by_year(metric, df: DataFrame, **kw) -> DataFrame:
    """A metric per year plus pooled over all years (year null)."""
    by_year = metric(df, by=["year"], **kw)
    pooled = metric(df, **kw).withColumn("year", F.lit(None).cast("int"))
    return by_year.unionByName(pooled)


def run_confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    return mt.confusion_matrix(run_tuned_threshold_backtest(spark, root))


def run_precision_recall_f1(spark: SparkSession, root: str) -> DataFrame:
    df = run_tuned_threshold_backtest(spark, root)
    out = mt.precision_recall_f1(df, pooled="year")
    return out.select("year", "tp", "fp", "fn", "precision", "recall", "f1")


def run_neg_log_loss(spark: SparkSession, root: str) -> DataFrame:
    out = mt.neg_log_loss(run_walk_forward_logistic_backtest(spark, root), pooled="year")
    return out.select("year", "n", "neg_log_loss")


def run_apply_threshold(spark: SparkSession, root: str) -> DataFrame:
    preds = run_walk_forward_logistic_backtest(spark, root).drop("prediction")
    return mt.apply_threshold(preds, "prob_1", 0.5).select("ticker", "year", "prediction")


def run_roc_curve(spark: SparkSession, root: str) -> DataFrame:
    return mt.roc_curve(run_walk_forward_logistic_backtest(spark, root))


def run_roc_auc(spark: SparkSession, root: str) -> DataFrame:
    out = pooled_and_by_year(mt.roc_auc, run_walk_forward_logistic_backtest(spark, root))
    return out.select("year", "roc_auc")


def run_pr_curve(spark: SparkSession, root: str) -> DataFrame:
    return mt.pr_curve(run_walk_forward_logistic_backtest(spark, root))


def run_average_precision(spark: SparkSession, root: str) -> DataFrame:
    out = pooled_and_by_year(mt.average_precision, run_walk_forward_logistic_backtest(spark, root))
    return out.select("year", "average_precision")
