"""The ridge and the forest backtest side by side on the same test rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.models.backtest import DEFAULT_CUT, walk_forward_logistic
from panelspark.models.forest import walk_forward_forest
from panelspark.operators import metrics as mt
from panelspark.plans.backtest import tuned_threshold_predictions
from panelspark.plans.panel import complete_panel
from panelspark.session import materialize, publish

MEASURES = ("tp", "fp", "precision", "recall", "f1", "roc_auc", "average_precision")


def compare_predictions(predictions: dict[tuple[str, str], DataFrame]) -> DataFrame:
    """Judge the predictions (year, prob_1, prediction, actual) of each (model, cut) per year and over all years.

    All must cover the same rows. Returns one row per cut and year, and one with a null
    year for all years together; the columns of each model start with its name. Also
    publishes the pooled ROC and precision-recall curves and confusion matrices.
    """
    parts = [
        rows.select(F.lit(model).alias("model"), F.lit(cut).alias("cut"), "year", "prob_1", "prediction", "actual")
        for (model, cut), rows in predictions.items()
    ]
    rows = materialize(reduce(DataFrame.unionByName, parts))
    models = list(dict.fromkeys(model for model, _ in predictions))
    once = rows.where(F.col("cut") == next(iter(predictions))[1])
    publish(mt.roc_curve(once, by=["model"]), "backtest_comparison_roc_curves")
    publish(mt.pr_curve(once, by=["model"]), "backtest_comparison_pr_curves")
    publish(mt.confusion_matrix(rows, by=["model", "cut"]), "backtest_comparison_confusion_matrices")

    def over_years(metric) -> DataFrame:
        return metric(once, by=["model", "year"]).unionByName(metric(once, by=["model"]), allowMissingColumns=True)

    areas = over_years(mt.roc_auc).alias("r").join(
        over_years(mt.average_precision).alias("p"),
        F.col("r.model").eqNullSafe(F.col("p.model")) & F.col("r.year").eqNullSafe(F.col("p.year")),
    ).select("r.model", "r.year", "roc_auc", "average_precision")
    counts = mt.precision_recall_f1(rows, by=["cut", "model"], pooled="year")
    sizes = once.where(F.col("model") == models[0]).groupingSets([["year"], []], "year").agg(
        F.count("*").alias("n"), F.count_if(F.col("actual") == 1).alias("n_positive")
    )
    judged = counts.alias("c").join(
        areas.alias("a"), (F.col("c.model") == F.col("a.model")) & F.col("c.year").eqNullSafe(F.col("a.year"))
    ).join(sizes.alias("s"), F.col("c.year").eqNullSafe(F.col("s.year")))
    own = [F.max(F.when(F.col("c.model") == model, F.col(name))).alias(f"{model}_{name}") for model in models for name in MEASURES]
    return judged.groupBy("c.cut", "c.year", "n", "n_positive").agg(*own)


def run_backtest_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Both models at the default threshold and at the one tuned on earlier years."""
    panel = materialize(complete_panel(spark, root))
    found = {"ridge": walk_forward_logistic(panel, cut=DEFAULT_CUT), "forest": walk_forward_forest(panel, cut=DEFAULT_CUT)}
    default = {(model, "default"): backtest.predictions for model, backtest in found.items()}
    return compare_predictions(default | {(model, "tuned"): tuned_threshold_predictions(backtest) for model, backtest in found.items()})
