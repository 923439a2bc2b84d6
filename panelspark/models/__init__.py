"""Model fitting, walk-forward backtests and stability selection."""
