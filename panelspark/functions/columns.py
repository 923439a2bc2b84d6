"""Scalar column functions shared by the panel operators.

Each returns a ``Column`` built from Spark's own expressions, so every one of
them stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pad_identifier(c: ColumnOrName, width: int = 10) -> Column:
    """Decimal text of an identifier left-padded with zeros to ``width``.

    ``lpad`` alone would cut longer values, so those are kept whole.
    """
    text = _col(c).cast("string")
    return F.when(F.length(text) >= width, text).otherwise(F.lpad(text, width, "0"))


def parse_date(c: ColumnOrName) -> Column:
    """Text in exactly the form yyyy-MM-dd as a date; anything else is null."""
    text = _col(c)
    return F.when(
        text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(text, "yyyy-MM-dd")
    )


def duration_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Whole days from ``start`` to ``end`` (a calendar year gives 364 or 365)."""
    return F.datediff(_col(end), _col(start))


def fiscal_year(end: ColumnOrName) -> Column:
    """Calendar year of the period end; the filing's own fiscal year is ignored."""
    return F.year(_col(end))


def log_size(c: ColumnOrName) -> Column:
    """Natural logarithm, null at or below zero."""
    x = _col(c)
    return F.when(x > 0, F.log(x))


def safe_ratio(num: ColumnOrName, den: ColumnOrName) -> Column:
    """``num / den``, null when either side is null or the denominator is zero."""
    return F.try_divide(_col(num), _col(den))


def report_round(c: ColumnOrName, digits: int = 3, significant: bool = False) -> Column:
    """Round for reporting: half-to-even decimals, or significant digits."""
    x = _col(c)
    if not significant:
        return F.bround(x, digits)
    pattern = f"%.{max(digits - 1, 0)}e"
    return F.when(x.isNull(), None).otherwise(F.format_string(pattern, x).cast("double"))
