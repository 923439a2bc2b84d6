"""Jobs from the annual panel to the labelled firm-year panel and its reports.

``build_labelled_panel`` is the whole job: it writes the annual panel, derives
ratios, growth, one row per ticker and year, winsorized ratios, yearly
top-quintile labels and next-year targets, and writes the result plus its
audit reports. The other ``run_*`` functions expose each step and report.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.operators import features as ft
from panelspark.operators import profile as pr
from panelspark.plans.filings import annual_panel_frame, build_annual_panel, roster_frame
from panelspark.session import materialize, publish, table_path
from panelspark.sources.csv import read_csv_table, write_csv_table
from panelspark.sources.tables import Tables

DEFAULT_CUT = 2021

# Predictors of the stability selection: seven winsorized ratios and size.
SELECTION_FEATURES = (
    "asset_turnover_w",
    "rnd_per_revenue_w",
    "capex_margin_w",
    "capex_per_assets_w",
    "intangible_intensity_w",
    "revenue_growth_w",
    "current_asset_ratio_w",
    "size_log",
)

# Ratios reported before and after clipping.
SUMMARY_COLUMNS = tuple(ft.WINSORIZED) + tuple(f"{c}_w" for c in ft.WINSORIZED) + ("size_log",)


# Columns reported by the step jobs (keys first).
RATIO_COLUMNS = (
    "cik", "end", "ticker", "year", "date", "intangibleassetsnetincludinggoodwill",
    "ebit_margin", "rnd_per_revenue", "capex_margin", "capex_per_assets", "asset_turnover",
    "intangible_intensity", "current_asset_ratio", "size_log",
)
GROWTH_COLUMNS = ("ticker", "end", "revenue_growth")
YEARLY_COLUMNS = ("ticker", "year", "end")
WINSORIZED_COLUMNS = ("ticker", "year", "end") + tuple(f"{c}_w" for c in ft.WINSORIZED)
LABEL_COLUMNS = ("ticker", "year", "end", "threshold_80th", "is_overperformer")
TARGET_COLUMNS = ("ticker", "year", "end", "target_next_year", "ebit_margin_pred")


def _annual(spark: SparkSession, root: str) -> DataFrame:
    """The annual panel, stored once so that later self-joins read the stored copy."""
    t = Tables(spark, root)
    return materialize(annual_panel_frame(t, roster_frame(t)))


def ratio_rows(spark: SparkSession, root: str) -> DataFrame:
    return ft.financial_ratios(_annual(spark, root))


def growth_rows(spark: SparkSession, root: str) -> DataFrame:
    return ft.revenue_growth(ratio_rows(spark, root))


def yearly_rows(spark: SparkSession, root: str) -> DataFrame:
    return ft.latest_per_period(growth_rows(spark, root))


def winsorized_rows(spark: SparkSession, root: str) -> DataFrame:
    return ft.winsorize(yearly_rows(spark, root))


def labelled_rows(spark: SparkSession, root: str) -> DataFrame:
    return ft.label_top_quantile(winsorized_rows(spark, root))


def labelled_panel_frame(spark: SparkSession, root: str) -> DataFrame:
    """The labelled panel computed from the filing tables and stored for reuse."""
    panel = ft.next_period_targets(labelled_rows(spark, root)).select(*ft.LABELLED_PANEL_COLUMNS)
    return materialize(panel)


def complete_panel(spark: SparkSession, root: str) -> DataFrame:
    """Labelled panel rows without a null in any column (the backtests' input)."""
    return labelled_panel_frame(spark, root).dropna()


def labelled_from_annual(annual: DataFrame) -> DataFrame:
    """Yearly rows with clipped ratios and labels, from the rows of an annual panel."""
    yearly = ft.latest_per_period(ft.revenue_growth(ft.financial_ratios(annual)))
    return ft.label_top_quantile(ft.winsorize(yearly))


def run_financial_ratios(spark: SparkSession, root: str) -> DataFrame:
    return ratio_rows(spark, root).select(*RATIO_COLUMNS)


def run_revenue_growth(spark: SparkSession, root: str) -> DataFrame:
    return growth_rows(spark, root).select(*GROWTH_COLUMNS)


def run_latest_per_year(spark: SparkSession, root: str) -> DataFrame:
    return yearly_rows(spark, root).select(*YEARLY_COLUMNS)


def run_winsorize_ratios(spark: SparkSession, root: str) -> DataFrame:
    return winsorized_rows(spark, root).select(*WINSORIZED_COLUMNS)


def run_label_top_quintile(spark: SparkSession, root: str) -> DataFrame:
    return labelled_rows(spark, root).select(*LABEL_COLUMNS)


def run_approx_top_quintile_label(spark: SparkSession, root: str) -> DataFrame:
    """Top-quintile labels from approximate quantiles, for panels too large for exact ones."""
    rows = ft.winsorize(yearly_rows(spark, root), approximate=True)
    labelled = ft.label_top_quantile(rows, approximate=True)
    return labelled.select(*LABEL_COLUMNS)


def run_next_year_targets(spark: SparkSession, root: str) -> DataFrame:
    return ft.next_period_targets(labelled_rows(spark, root)).select(*TARGET_COLUMNS)


def run_ratio_summary_stats(spark: SparkSession, root: str) -> DataFrame:
    return pr.summary_stats(winsorized_rows(spark, root), list(SUMMARY_COLUMNS))


def run_ebit_margin_outliers(spark: SparkSession, root: str) -> DataFrame:
    out = pr.iqr_outliers(yearly_rows(spark, root), "ebit_margin")
    return out.select("company_name", "ticker", "end", "ebit_margin")


def run_attrition_audit(spark: SparkSession, root: str) -> DataFrame:
    labelled = labelled_rows(spark, root)
    return pr.attrition_audit(labelled, ft.next_period_targets(labelled))


def run_class_balance(spark: SparkSession, root: str) -> DataFrame:
    return pr.class_balance(labelled_panel_frame(spark, root))


def time_split(panel: DataFrame, cut: int = DEFAULT_CUT, period: str = "year") -> DataFrame:
    """Mark rows 'train' when the period is at most ``cut``, else 'test'."""
    return panel.withColumn("split", F.when(F.col(period) <= cut, "train").otherwise("test"))


def run_time_split(spark: SparkSession, root: str) -> DataFrame:
    return time_split(labelled_panel_frame(spark, root)).select("ticker", "year", "split")


def latest_cross_section(panel: DataFrame, cut: int = DEFAULT_CUT) -> DataFrame:
    """Rows of the last training year; execution fails if they carry two thresholds."""
    train = panel.where(F.col("year") <= cut)
    last = train.agg(F.max("year").alias("_last"))
    rows = train.join(F.broadcast(last), F.col("year") == F.col("_last")).drop("_last")
    check = rows.agg(F.count_distinct("threshold_80th").alias("_n_thresholds")).withColumn(
        "_one", F.lit(1)
    )
    guarded = rows.withColumn("_one", F.lit(1)).join(F.broadcast(check), "_one")
    ok = F.assert_true(
        F.col("_n_thresholds") <= 1, "the last training year carries more than one threshold"
    )
    return guarded.where(ok.isNull()).drop("_one", "_n_thresholds")


def run_latest_cross_section(spark: SparkSession, root: str) -> DataFrame:
    rows = latest_cross_section(labelled_panel_frame(spark, root))
    return rows.select("ticker", "year", "ebit_margin_w", "threshold_80th", "is_overperformer")


def run_threshold_histogram(spark: SparkSession, root: str) -> DataFrame:
    return pr.threshold_histogram(latest_cross_section(labelled_panel_frame(spark, root)))


def correlation_input(panel: DataFrame, cut: int = DEFAULT_CUT) -> DataFrame:
    cols = ["target_next_year", *SELECTION_FEATURES]
    return panel.where(F.col("year") <= cut).dropna(subset=cols)


def run_correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    rows = correlation_input(labelled_panel_frame(spark, root))
    return pr.correlation_matrix(rows, ["target_next_year", *SELECTION_FEATURES])


def preview(panel: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` rows by year, company name (nulls last) and ticker, ranked from 1."""
    order = [F.col("year").asc(), F.col("company_name").asc_nulls_last(), F.col("ticker").asc()]
    top = panel.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def run_panel_preview(spark: SparkSession, root: str) -> DataFrame:
    return preview(labelled_panel_frame(spark, root)).select(
        "rank", "year", "company_name", "ticker", "ebit_margin_w", "target_next_year"
    )


def build_labelled_panel(spark: SparkSession, root: str) -> DataFrame:
    """Write the labelled firm-year panel and its reports; return the written panel.

    Reports written beside it: duplicate (ticker, year) groups after keeping
    one row per year (expected empty), EBIT-margin outliers, summary
    statistics before and after clipping, and rows lost to the target step
    beside the ticker count.
    """
    annual = build_annual_panel(spark, root)
    yearly = ft.latest_per_period(ft.revenue_growth(ft.financial_ratios(annual)))
    winsorized = ft.winsorize(yearly)
    labelled = ft.label_top_quantile(winsorized)
    panel = ft.next_period_targets(labelled).select(*ft.LABELLED_PANEL_COLUMNS)

    written = publish(panel, "labelled_panel")

    reports = {
        "labelled_panel_duplicate_firm_years": yearly.groupBy("ticker", "year")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1),
        "labelled_panel_ebit_margin_outliers": pr.iqr_outliers(yearly, "ebit_margin").select(
            "company_name", "ticker", "end", "ebit_margin"
        ),
        "labelled_panel_summary_stats": pr.summary_stats(winsorized, list(SUMMARY_COLUMNS)),
        "labelled_panel_attrition": pr.attrition_audit(labelled, written),
    }
    for name, report in reports.items():
        publish(report, name)
    return written


def export_panel_csv(spark: SparkSession, panel: DataFrame, path: str) -> DataFrame:
    """Write ``panel`` as headered CSV at ``path`` and read it back with its own schema."""
    write_csv_table(panel, path)
    return read_csv_table(spark, path, panel.schema)


def run_export_panel_csv(spark: SparkSession, root: str) -> DataFrame:
    panel = labelled_panel_frame(spark, root)
    back = export_panel_csv(spark, panel, table_path(spark, f"labelled_panel_csv/{uuid.uuid4().hex}"))
    return back.select(
        "ticker", "year", "cik", "company_name", "ebit_margin_w", "is_overperformer", "target_next_year"
    )
