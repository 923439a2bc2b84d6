"""Jobs from the filing tables to the roster and the annual firm panel.

Each ``run_*`` function takes a session and the folder holding the filing
tables (``ticker_directory``, ``company_profiles``, ``watchlist``,
``tag_dictionary``, ``fact_series``) and returns a DataFrame. The two whole
jobs, ``build_company_roster`` and ``build_annual_panel``, also write their
result and their audit reports as tables below the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions import fiscal_year, pad_identifier
from panelspark.operators import facts as fx
from panelspark.operators import universe as uv
from panelspark.operators.profile import null_profile
from panelspark.session import materialize, publish
from panelspark.sources.directory import pad_cik, read_ticker_directory
from panelspark.sources.facts import LONG_FACT_COLUMNS, flatten_fact_series
from panelspark.sources.profiles import read_company_profiles
from panelspark.sources.tables import Tables

ROSTER_COLUMNS = ("cik_str", "ticker", "title", "sic", "sic_description", "ordinal")

# Columns reported by the step jobs on company rows (keys first).
ATTACHED_COLUMNS = ("cik", "end", "accn", "ticker", "ordinal", "company_name", "revenue", "start")
ANNUAL_LENGTH_COLUMNS = ("cik", "end", "accn", "ordinal", "start", "days")
IMPUTED_COLUMNS = ("cik", "end", "accn", "ordinal", "intangibleassetsnetexcludinggoodwill")
COMPLETE_COLUMNS = ("cik", "end", "accn", "ordinal")
FIRM_PERIOD_COLUMNS = ("cik", "end", "accn", "ticker", "company_name", "revenue", "days")


# ---------------------------------------------------------------- roster


def watched_directory(t: Tables) -> DataFrame:
    directory = t.ticker_directory.select("ordinal", "cik_str", "ticker", "title")
    return uv.filter_watchlist(directory, t.watchlist)


def watched_with_industry(t: Tables) -> DataFrame:
    return uv.attach_industry(watched_directory(t), read_company_profiles(t.company_profiles))


def roster_frame(t: Tables, code: str = uv.DEFAULT_INDUSTRY) -> DataFrame:
    """Watched directory entries in the industry, CIK as ten-digit text."""
    in_industry = uv.filter_industry(watched_with_industry(t), code)
    return in_industry.select(
        pad_identifier("cik_str").alias("cik_str"),
        "ticker",
        "title",
        "sic",
        "sic_description",
        "ordinal",
    )


def run_read_ticker_directory(spark: SparkSession, root: str) -> DataFrame:
    return read_ticker_directory(Tables(spark, root).ticker_directory)


def run_pad_cik(spark: SparkSession, root: str) -> DataFrame:
    return pad_cik(Tables(spark, root).ticker_directory)


def run_read_company_profiles(spark: SparkSession, root: str) -> DataFrame:
    return read_company_profiles(Tables(spark, root).company_profiles)


def run_filter_watchlist(spark: SparkSession, root: str) -> DataFrame:
    return watched_directory(Tables(spark, root))


def run_attach_industry(spark: SparkSession, root: str) -> DataFrame:
    return watched_with_industry(Tables(spark, root))


def run_filter_industry(spark: SparkSession, root: str) -> DataFrame:
    return uv.filter_industry(watched_with_industry(Tables(spark, root)))


def run_industry_codes_present(spark: SparkSession, root: str) -> DataFrame:
    return uv.industry_codes_present(watched_with_industry(Tables(spark, root)))


def build_company_roster(spark: SparkSession, root: str) -> DataFrame:
    """Write the roster of watched companies in industry 3674, replacing any earlier one."""
    return publish(roster_frame(Tables(spark, root)), "company_roster").select(*ROSTER_COLUMNS)


def run_roster_key_counts(spark: SparkSession, root: str) -> DataFrame:
    return uv.roster_key_counts(roster_frame(Tables(spark, root)))


# ---------------------------------------------------------------- facts


def resolved_facts(t: Tables, series: DataFrame | None = None) -> DataFrame:
    """Observations of the chosen taxonomy and unit per company and dictionary tag."""
    series = t.fact_series if series is None else series
    return fx.resolved_observations(series, t.tag_dictionary)


def fallback_facts(t: Tables, series: DataFrame | None = None) -> DataFrame:
    """Annual, de-duplicated facts with synonym tags merged into metrics."""
    annual = fx.annual_form_facts(resolved_facts(t, series))
    return fx.resolve_tag_fallback(fx.dedup_latest_filed(annual), t.tag_dictionary)


def roster_series(t: Tables, roster: DataFrame) -> DataFrame:
    """Fact series of roster companies only, chosen before any observation is exploded."""
    ciks = roster.select(F.col("cik_str").cast("bigint").alias("cik")).distinct()
    return t.fact_series.join(ciks, "cik", "left_semi")


def company_rows(t: Tables, roster: DataFrame) -> DataFrame:
    """Widened revenue rows of roster companies with company name, ticker and ordinal."""
    widened = fx.widen_on_revenue(fallback_facts(t, roster_series(t, roster)))
    return fx.attach_company(widened, roster)


def imputed_annual_rows(t: Tables, roster: DataFrame) -> DataFrame:
    """Annual-length rows with intangibles imputed, before completeness checks."""
    return fx.impute_intangibles(fx.annual_duration_filter(company_rows(t, roster)))


def annual_panel_frame(t: Tables, roster: DataFrame) -> DataFrame:
    """One row per company and fiscal period end: the annual panel."""
    complete = fx.complete_metric_rows(imputed_annual_rows(t, roster))
    return fx.dedup_firm_period(complete)


def run_flatten_fact_series(spark: SparkSession, root: str) -> DataFrame:
    return flatten_fact_series(Tables(spark, root).fact_series)


def run_resolve_taxonomy_unit(spark: SparkSession, root: str) -> DataFrame:
    return resolved_facts(Tables(spark, root)).select(*LONG_FACT_COLUMNS)


def run_annual_form_facts(spark: SparkSession, root: str) -> DataFrame:
    return fx.annual_form_facts(resolved_facts(Tables(spark, root))).select(*LONG_FACT_COLUMNS)


def run_dedup_latest_filed(spark: SparkSession, root: str) -> DataFrame:
    annual = fx.annual_form_facts(resolved_facts(Tables(spark, root)))
    return fx.dedup_latest_filed(annual)


def run_resolve_tag_fallback(spark: SparkSession, root: str) -> DataFrame:
    return fallback_facts(Tables(spark, root))


def run_widen_on_revenue(spark: SparkSession, root: str) -> DataFrame:
    return fx.widen_on_revenue(fallback_facts(Tables(spark, root)))


def run_attach_company(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return company_rows(t, roster_frame(t)).select(*ATTACHED_COLUMNS)


def run_annual_duration_filter(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    rows = fx.annual_duration_filter(company_rows(t, roster_frame(t)))
    return rows.select(*ANNUAL_LENGTH_COLUMNS)


def run_impute_intangibles(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return imputed_annual_rows(t, roster_frame(t)).select(*IMPUTED_COLUMNS)


def run_complete_metric_rows(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    rows = fx.complete_metric_rows(imputed_annual_rows(t, roster_frame(t)))
    return rows.select(*COMPLETE_COLUMNS)


def run_dedup_firm_period(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return annual_panel_frame(t, roster_frame(t)).select(*FIRM_PERIOD_COLUMNS)


def run_companies_without_revenue(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    roster = roster_frame(t)
    return fx.companies_without_revenue(roster, fallback_facts(t, roster_series(t, roster)))


def run_panel_null_profile(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return null_profile(fx.annual_duration_filter(company_rows(t, roster_frame(t))).select(*fx.ANNUAL_PANEL_COLUMNS))


def zero_revenue_count(panel: DataFrame, col: str = "revenue") -> DataFrame:
    """Rows whose ``col`` is exactly zero (negative zero included), beside all rows."""
    return panel.agg(
        F.count_if(F.col(col) == 0).alias("n_zero_revenue"), F.count(F.lit(1)).alias("n_rows")
    )


def duplicate_firm_years(panel: DataFrame) -> DataFrame:
    """(ticker, calendar year) groups holding more than one row."""
    return (
        panel.groupBy("ticker", fiscal_year("end").alias("year"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
    )


def run_zero_revenue_count(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return zero_revenue_count(annual_panel_frame(t, roster_frame(t)))


def run_duplicate_firm_years(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return duplicate_firm_years(annual_panel_frame(t, roster_frame(t)))


def build_annual_panel(spark: SparkSession, root: str) -> DataFrame:
    """Write the annual panel and its audit reports; return the written panel.

    The roster is written first and read back, so the panel's plan starts from
    a small stored table. Reports written beside the panel: companies skipped
    for having no revenue, null counts per column and the zero-revenue count.
    """
    t = Tables(spark, root)
    roster = build_company_roster(spark, root)
    series = roster_series(t, roster)
    fallback = fallback_facts(t, series)
    yearly = materialize(fx.annual_duration_filter(fx.attach_company(fx.widen_on_revenue(fallback), roster)))
    imputed = fx.impute_intangibles(yearly)
    panel = fx.dedup_firm_period(fx.complete_metric_rows(imputed))

    written = publish(panel, "annual_panel").select(*fx.ANNUAL_PANEL_COLUMNS)

    reports = {
        "annual_panel_companies_without_revenue": fx.companies_without_revenue(roster, fallback),
        "annual_panel_null_profile": null_profile(yearly.select(*fx.ANNUAL_PANEL_COLUMNS)),
        "annual_panel_zero_revenue": zero_revenue_count(written),
    }
    for name, report in reports.items():
        publish(report, name)
    return written
