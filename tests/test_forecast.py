"""The forecast of next year's leaders, checked by an independent fit on an invented panel."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from panelspark.operators.features import LABELLED_PANEL_COLUMNS
from panelspark.plans.forecast import forecast_leaders
from tests.test_backtest import FEATURES, numpy_fit, synthetic_panel


def labelled_rows(years=range(2012, 2022)) -> pd.DataFrame:
    """Invented yearly rows with labels; one ticker stopped early, one lacks a predictor at its end."""
    rows = synthetic_panel(years=years).rename(columns={"target_next_year": "is_overperformer"})
    rows = rows[(rows.ticker != "T03") | (rows.year < 2018)].copy()
    rows.loc[(rows.ticker == "T05") & (rows.year == max(years)), "capex_margin_w"] = None
    rows["cik"], rows["end"] = rows.ticker, pd.to_datetime(rows.year.astype(str) + "-12-31").dt.date
    for name in LABELLED_PANEL_COLUMNS:
        if name not in rows and name not in ("target_next_year", "ebit_margin_pred"):
            rows[name] = 1.0
    return rows.sort_values(["ticker", "year"])


def test_forecast_matches_an_independent_fit(spark):
    rows = labelled_rows()
    found = forecast_leaders(spark.createDataFrame(rows)).toPandas().set_index("ticker")
    assert sorted(found.index) == sorted(rows.ticker.unique())
    assert found.year["T03"] == 2017 and found.year["T04"] == 2021
    assert np.isnan(found.prob_1["T05"]) and np.isnan(found.prediction["T05"])

    rows["target_next_year"] = rows.groupby("ticker").is_overperformer.shift(-1)
    known = rows.dropna()
    beta = numpy_fit(known, found.best_c.iloc[0])
    last = rows.groupby("ticker").tail(1).set_index("ticker").drop("T05")
    z = (last[FEATURES] - known[FEATURES].mean()) / known[FEATURES].std(ddof=0)
    expected = 1 / (1 + np.exp(-(beta[0] + z.to_numpy() @ beta[1:])))
    assert found.prob_1[last.index].to_numpy() == pytest.approx(expected, abs=1e-7)
    scored = found.drop("T05")
    assert (scored.prediction == (scored.prob_1 >= scored.best_threshold)).all()


def test_forecast_needs_six_years(spark):
    with pytest.raises(ValueError, match="6 distinct years"):
        forecast_leaders(spark.createDataFrame(labelled_rows(range(2017, 2022))))
