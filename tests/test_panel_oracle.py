"""Each labelled-panel step and report agrees with its reference SQL on the test tables."""

from __future__ import annotations

import pytest

from panelspark.plans import panel as pn
from panelspark.plans import panel_sql as sql
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck

CASES = [
    (pn.run_financial_ratios, sql.FINANCIAL_RATIOS_SQL),
    (pn.run_revenue_growth, sql.REVENUE_GROWTH_SQL),
    (pn.run_latest_per_year, sql.LATEST_PER_YEAR_SQL),
    (pn.run_winsorize_ratios, sql.WINSORIZED_RATIOS_SQL),
    (pn.run_label_top_quintile, sql.TOP_QUINTILE_LABELS_SQL),
    (pn.run_next_year_targets, sql.NEXT_YEAR_TARGETS_SQL),
    (pn.build_labelled_panel, sql.LABELLED_PANEL_SQL),
    (pn.run_ratio_summary_stats, sql.RATIO_SUMMARY_STATS_SQL),
    (pn.run_ebit_margin_outliers, sql.EBIT_MARGIN_OUTLIERS_SQL),
    (pn.run_attrition_audit, sql.ATTRITION_AUDIT_SQL),
    (pn.run_class_balance, sql.CLASS_BALANCE_SQL),
    (pn.run_time_split, sql.TIME_SPLIT_SQL),
    (pn.run_latest_cross_section, sql.LATEST_CROSS_SECTION_SQL),
    (pn.run_threshold_histogram, sql.THRESHOLD_HISTOGRAM_SQL),
    (pn.run_correlation_matrix, sql.CORRELATION_MATRIX_SQL),
    (pn.run_panel_preview, sql.PANEL_PREVIEW_SQL),
    (pn.run_export_panel_csv, sql.EXPORTED_PANEL_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, folder, job, reference):
    root = data_dir(folder)
    expected = duck(root).sql(reference).df()
    assert_same_rows(job(spark, root), expected, rel=1e-7)
