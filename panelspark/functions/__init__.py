"""Scalar column functions."""

from panelspark.functions.columns import (
    duration_days,
    fiscal_year,
    log_size,
    pad_identifier,
    parse_date,
    report_round,
    safe_ratio,
)

__all__ = [
    "duration_days",
    "fiscal_year",
    "log_size",
    "pad_identifier",
    "parse_date",
    "report_round",
    "safe_ratio",
]
