"""Each company among others of the same year: its place in the industry, its spells at the top, its closest peers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.functions import pad_identifier
from panelspark.operators.features import RATIOS, financial_ratios, latest_per_period, period_growth, winsorize
from panelspark.operators.neighbours import closest_rows
from panelspark.operators.ranks import add_global_rank, exact_quantiles
from panelspark.operators.universe import attach_industry
from panelspark.plans.backtest import standardize
from panelspark.plans.filings import annual_panel_frame
from panelspark.plans.panel import SELECTION_FEATURES
from panelspark.session import materialize
from panelspark.sources.profiles import read_company_profiles
from panelspark.sources.tables import Tables

_GROUP = ["sic", "year", "ratio"]


def coded_companies(t: Tables) -> DataFrame:
    """Directory entries of all companies that have an industry code, as a roster."""
    directory = t.ticker_directory.select("ordinal", "cik_str", "ticker", "title")
    coded = attach_industry(directory, read_company_profiles(t.company_profiles)).withColumn("sic", F.trim("sic"))
    return coded.where("sic <> ''").withColumn("cik_str", pad_identifier("cik_str"))


def peer_positions(yearly: DataFrame, names: Sequence[str] = RATIOS) -> DataFrame:
    """Per company, year and ratio: the value, the industry's quantiles, and the share of peers below.

    ``yearly`` has one row per ``cik`` and ``year`` with ``sic`` and the ratios ``names``. A
    company without peers has a null share; null ratios have no row.
    """
    ratios = F.array(*[F.struct(F.lit(name).alias("ratio"), F.col(name).alias("value")) for name in names])
    rows = yearly.select("cik", "year", "company_name", "sic", F.explode(ratios).alias("_r"))
    rows = rows.select("cik", "year", "company_name", "sic", "_r.*").where("value is not null")
    ranked = materialize(add_global_rank(rows, *_GROUP, "value", "cik"))
    industries = ranked.groupBy(*_GROUP).agg(F.count("*").alias("n_companies"), F.min("rank").alias("_first"))
    ties = ranked.groupBy(*_GROUP, "value").agg(F.min("rank").alias("_least"))
    marks = exact_quantiles(ranked, "value", [0.5, 0.8], _GROUP)
    placed = ranked.join(industries, _GROUP).join(ties, [*_GROUP, "value"]).join(marks, _GROUP)
    return placed.select(
        "cik", "year", "ratio", "company_name", "sic", "value", "n_companies",
        F.col("quantiles")[0].alias("median"), F.col("quantiles")[1].alias("threshold_80th"),
        F.try_divide(F.col("_least") - F.col("_first"), F.col("n_companies") - 1).alias("share_below"),
    )


def _yearly_with_industry(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    roster = materialize(coded_companies(t))
    yearly = latest_per_period(financial_ratios(annual_panel_frame(t, roster)), keys=("cik", "year"))
    codes = roster.select(F.col("cik_str").alias("cik"), "sic").distinct()
    return yearly.join(codes, "cik")


def run_industry_peer_positions(spark: SparkSession, root: str) -> DataFrame:
    return peer_positions(_yearly_with_industry(spark, root))


def leadership_spells(positions: DataFrame) -> DataFrame:
    """Unbroken runs of years in which a company is in its industry's top quintile, and what ended them.

    ``positions`` has one row per company and year with ``value`` and ``threshold_80th``. A
    company's next row counts as its next year. The exit columns describe the row after
    the spell, and are null if there is none.
    """
    years = Window.partitionBy("cik").orderBy("year")
    leads = F.col("value") >= F.col("threshold_80th")
    rows = positions.withColumns({
        "_leads": leads,
        "_misses": F.sum(F.when(leads, 0).otherwise(1)).over(years),
        "_next": F.lead(F.struct("year", "value", "threshold_80th")).over(years),
    })
    last = F.max_by(F.struct("company_name", "sic", "value", "threshold_80th", "_next"), "year")
    spells = rows.where("_leads").groupBy("cik", "_misses").agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year"), F.count("*").alias("n_years"), last.alias("_last")
    )
    return spells.select(
        "cik", "first_year", "last_year", "n_years", "_last.company_name", "_last.sic",
        F.col("_last.value").alias("last_margin"), F.col("_last.threshold_80th").alias("last_threshold"),
        F.col("_last._next.year").alias("exit_year"), F.col("_last._next.value").alias("exit_margin"),
        F.col("_last._next.threshold_80th").alias("exit_threshold"),
    )


def run_leadership_spells(spark: SparkSession, root: str) -> DataFrame:
    return leadership_spells(peer_positions(_yearly_with_industry(spark, root), ["ebit_margin"]))


def closest_peers(yearly: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` companies most like each company in size and financial structure, with both margins.

    ``yearly`` has one row per ``cik`` and ``year`` with the predictors of the selection
    models. They are standardized over all rows; rows that lack one take no part.
    """
    complete = materialize(yearly.dropna(subset=list(SELECTION_FEATURES)))
    scaled = standardize(complete, SELECTION_FEATURES, complete)
    # Size comes first: it is the coordinate along which companies spread most evenly.
    point = F.array(*[F.col(name.replace("_w", "_z")) for name in reversed(SELECTION_FEATURES)])
    found = closest_rows(scaled.select(F.col("year").alias("group"), F.col("cik").alias("key"), point.alias("point")), k)
    own = complete.select(F.col("year").alias("group"), F.col("cik").alias("key"), "company_name", "ebit_margin")
    peer = own.select("group", F.col("key").alias("peer"), F.col("company_name").alias("peer_name"), F.col("ebit_margin").alias("peer_ebit_margin"))
    return found.join(own, ["group", "key"]).join(peer, ["group", "peer"]).select(
        F.col("key").alias("cik"), F.col("group").alias("year"), "rank", "company_name", "ebit_margin",
        F.col("peer").alias("peer_cik"), "peer_name", "peer_ebit_margin", "distance",
    )


def run_closest_peers(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    roster = t.ticker_directory.select("ordinal", pad_identifier("cik_str").alias("cik_str"), "ticker", "title")
    panel = materialize(annual_panel_frame(t, roster))
    yearly = latest_per_period(period_growth(financial_ratios(panel), entity="cik"), keys=("cik", "year"))
    return closest_peers(winsorize(yearly))
