"""Peer-benchmarking analytics for company financial panels, built on Spark.

The package turns nested filing facts into a firm-year panel, derives and
winsorizes financial ratios, labels each year's top performers and predicts
who leads next year, with walk-forward backtests, threshold tuning, LASSO
stability selection, odds ratios and exact evaluation curves. Every step is a
``DataFrame -> DataFrame`` function that composes with ``DataFrame.transform``.
"""

__version__ = "0.1.0"
