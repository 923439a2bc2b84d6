"""Choosing the companies to study: watchlist, industry code, roster checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_INDUSTRY = "3674"


def filter_watchlist(directory: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Directory rows whose ticker appears on any watchlist, each at most once.

    Tickers match exactly, so case and white space matter; null or unknown
    watchlist tickers match nothing. A semi join never multiplies rows.
    """
    watched = watchlist.select("ticker").where(F.col("ticker").isNotNull())
    return directory.join(watched, "ticker", "left_semi").select(
        "ordinal", "cik_str", "ticker", "title"
    )


def attach_industry(watched: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add each entry's industry code and description from its company profile.

    ``profiles`` is the output of ``read_company_profiles`` (one row per CIK);
    entries without a profile get nulls.
    """
    p = profiles.select(F.col("cik").alias("cik_str"), "sic", "sic_description")
    return watched.join(p, "cik_str", "left").select(
        "ordinal", "cik_str", "ticker", "title", "sic", "sic_description"
    )


def filter_industry(df: DataFrame, code: str = DEFAULT_INDUSTRY, col: str = "sic") -> DataFrame:
    """Rows whose industry code equals ``code`` as text, exactly."""
    return df.where(F.col(col) == F.lit(code))


def industry_codes_present(with_industry: DataFrame) -> DataFrame:
    """Distinct industry codes (null included) with the number of entries carrying each."""
    return with_industry.groupBy("sic").agg(F.count(F.lit(1)).alias("n_entries"))


def roster_key_counts(roster: DataFrame) -> DataFrame:
    """Rows, distinct tickers and distinct CIKs of a roster, in one row.

    More tickers than CIKs exposes companies listed under several tickers.
    """
    return roster.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("ticker").alias("n_distinct_tickers"),
        F.count_distinct("cik_str").alias("n_distinct_ciks"),
    )
