"""Forecast of next year's margin leaders from each company's latest annual row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.models import backtest as bt
from panelspark.models.logistic import score_rows
from panelspark.models.splits import distinct_periods
from panelspark.operators.features import LABELLED_PANEL_COLUMNS, next_period_targets
from panelspark.operators.metrics import apply_threshold, best_f1_threshold
from panelspark.plans.panel import labelled_rows
from panelspark.session import materialize


def latest_rows(labelled: DataFrame) -> DataFrame:
    """Each ticker's last row by year and period end; the smallest company identifier on ties."""
    order = Window.partitionBy("ticker").orderBy(F.desc("year"), F.desc("end"), "cik")
    return labelled.withColumn("_place", F.row_number().over(order)).where("_place = 1").drop("_place")


def score_with_tuned_ridge(known: DataFrame, year: int, rows: DataFrame) -> DataFrame:
    """Score ``rows`` with a ridge model tuned and fitted on the years of ``known`` before ``year``.

    The penalty and the threshold come from expanding year folds, as in a backtest of
    ``year``; fewer than six years, or a fold with a single label, raise ``ValueError``.
    Adds prob_1, prediction, best_c and best_threshold to ``rows``.
    """
    search = bt.grid_search(known, {year: year})
    best = bt.best_candidates(search.cv).iloc[0]
    chosen = search.valid_scores.where(F.col("candidate_id") == int(best.candidate_id))
    threshold = best_f1_threshold(chosen).first()["threshold"]

    years = [own for own in distinct_periods(known) if own < year]
    plan = bt.ModelPlan(0, year, 0, int(best.candidate_id), float(best.c), years[0], years[-1], None)
    coefs, _ = bt.fit_plans(materialize(bt.spread_rows(bt.assign_rows(known, [plan]))), [plan])
    scored = score_rows(rows.withColumn("model_id", F.lit(0).cast("long")), list(bt.BACKTEST_FEATURES), coefs)
    scored = scored.withColumns({"best_c": F.lit(float(best.c)), "best_threshold": F.lit(float(threshold))})
    return apply_threshold(scored, "prob_1", "best_threshold")


def known_outcomes(labelled: DataFrame) -> DataFrame:
    """The complete rows among ``labelled`` whose next label is known."""
    return materialize(next_period_targets(labelled).select(*LABELLED_PANEL_COLUMNS).dropna())


def forecast_leaders(labelled: DataFrame) -> DataFrame:
    """Score each ticker's latest row with a ridge model tuned on all rows whose next label is known.

    ``labelled`` holds the yearly rows with their labels. A row that lacks a predictor
    has a null probability and prediction.
    """
    known = known_outcomes(labelled)
    following = max(distinct_periods(known), default=0) + 1
    return score_with_tuned_ridge(known, following, latest_rows(labelled)).select(
        "ticker", "year", "company_name", "is_overperformer", "prob_1", "prediction", "best_c", "best_threshold"
    )


def run_forecast_next_leaders(spark: SparkSession, root: str) -> DataFrame:
    return forecast_leaders(materialize(labelled_rows(spark, root)))
