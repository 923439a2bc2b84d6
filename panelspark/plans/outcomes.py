"""What became of each watchlist entry on its way into the annual panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions import pad_identifier
from panelspark.operators import facts as fx
from panelspark.operators.universe import DEFAULT_INDUSTRY
from panelspark.plans.filings import fallback_facts, roster_frame, roster_series
from panelspark.session import materialize
from panelspark.sources.profiles import read_company_profiles
from panelspark.sources.tables import Tables


def watchlist_outcomes(watchlist: DataFrame, directory: DataFrame, profiles: DataFrame, without_revenue: DataFrame,
                       annual: DataFrame, industry: str = DEFAULT_INDUSTRY) -> DataFrame:
    """One row per watchlist entry with the first reason that keeps its company out of the panel, or 'in_panel'.

    ``annual`` holds the companies' annual-length rows with intangibles imputed. For an
    unknown ticker the directory's spelling is suggested, if only case or spaces differ;
    for missing metrics, those that the company never reports are named.
    """
    listed = directory.groupBy("ticker").agg(pad_identifier(F.min_by("cik_str", "ordinal")).alias("cik"))
    spelling = F.lower(F.trim("ticker"))
    similar = directory.groupBy(spelling.alias("_spelling")).agg(F.min_by("ticker", "ordinal").alias("_similar"))
    codes = profiles.select(pad_identifier("cik").alias("cik"), "sic")
    no_revenue = without_revenue.select("cik", F.lit(True).alias("_no_revenue"))
    complete = F.concat(*[F.col(metric).cast("string") for metric in fx.REQUIRED_METRICS]).isNotNull()
    never = F.array_compact(F.array(*[F.when(F.count(metric) == 0, F.lit(metric)) for metric in sorted(fx.REQUIRED_METRICS)]))
    reported = annual.groupBy("cik").agg(
        F.count_distinct(F.when(complete, F.col("end"))).alias("_periods"), F.array_join(never, ",").alias("_never")
    )
    entries = (
        watchlist.select("entry_id", "list_name", "ticker", spelling.alias("_spelling"))
        .join(listed, "ticker", "left").join(similar, "_spelling", "left")
        .join(codes, "cik", "left").join(no_revenue, "cik", "left").join(reported, "cik", "left")
    )
    has_code = F.coalesce(F.col("sic").rlike(r"\S"), F.lit(False))
    outcome = (
        F.when(F.col("cik").isNull(), "unknown_ticker").when(~has_code, "no_industry").when(F.col("sic") != industry, "other_industry")
        .when(F.col("_no_revenue"), "no_revenue").when(F.col("_periods").isNull(), "no_annual_period")
        .when(F.col("_periods") == 0, "missing_metrics").otherwise("in_panel")
    )
    return entries.withColumn("outcome", outcome).select(
        "entry_id", "list_name", "ticker", "cik", "outcome",
        F.when(F.col("outcome") == "in_panel", F.col("_periods")).otherwise(F.lit(0)).cast("long").alias("n_periods"),
        F.when(F.col("outcome") == "missing_metrics", F.col("_never")).alias("missing"),
        F.when(F.col("outcome") == "unknown_ticker", F.col("_similar")).alias("suggested_ticker"),
    )


def run_watchlist_outcomes(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    roster = materialize(roster_frame(t))
    fallback = materialize(fallback_facts(t, roster_series(t, roster)))
    annual = fx.impute_intangibles(fx.annual_duration_filter(fx.attach_company(fx.widen_on_revenue(fallback), roster)))
    return watchlist_outcomes(
        t.watchlist, t.ticker_directory, read_company_profiles(t.company_profiles), fx.companies_without_revenue(roster, fallback), annual
    )
