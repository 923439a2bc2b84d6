"""The tuned ridge backtest as it would have run in real time, on nothing but the filings of its day."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.models.backtest import BACKTEST_FEATURES, DEFAULT_CUT
from panelspark.models.splits import distinct_periods
from panelspark.operators.features import next_period_targets
from panelspark.plans.filings import annual_panel_frame, roster_frame
from panelspark.plans.forecast import known_outcomes, score_with_tuned_ridge
from panelspark.plans.panel import labelled_from_annual
from panelspark.session import materialize
from panelspark.sources.facts import known_by
from panelspark.sources.tables import Tables


def labelled_on(t: Tables, roster: DataFrame, day: date | None = None) -> DataFrame:
    """The labelled yearly rows from all filings, or from those made on or before ``day``."""
    own = Tables(t.spark, t.root)
    if day:
        own.fact_series = known_by(t.fact_series, day)
    return materialize(labelled_from_annual(materialize(annual_panel_frame(own, roster))))


def forecast_on(labelled: DataFrame, year: int) -> DataFrame:
    """Forecasts for the rows of ``year`` that have all predictors, learned from the years before it."""
    rows = labelled.where(F.col("year") == year).dropna(subset=list(BACKTEST_FEATURES))
    return score_with_tuned_ridge(known_outcomes(labelled), year, rows).select(
        "ticker", "year", "company_name", "prob_1", "prediction", "best_c", "best_threshold"
    )


def run_real_time_backtest(spark: SparkSession, root: str, cut: int = DEFAULT_CUT) -> DataFrame:
    """Forecast each year after ``cut`` on 30 June of the next year, and compare with what later filings showed.

    Ratios, clipping bounds and labels are computed anew for each of these days, so that
    nothing filed later can reach a forecast.
    """
    t = Tables(spark, root)
    roster = materialize(roster_frame(t))
    final = labelled_on(t, roster)
    test_years = [year for year in distinct_periods(known_outcomes(final)) if year > cut]
    if not test_years:
        raise ValueError(f"no test year after {cut}")
    forecasts = [forecast_on(labelled_on(t, roster, date(year + 1, 6, 30)), year) for year in test_years]
    actual = next_period_targets(final).select("ticker", "year", F.col("target_next_year").alias("actual"))
    return reduce(DataFrame.unionByName, forecasts).join(actual, ["ticker", "year"], "left").select(
        "ticker", "year", "company_name", "prob_1", "prediction", "actual", "best_c", "best_threshold"
    )
