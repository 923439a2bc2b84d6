"""Each roster and annual-panel job agrees with its reference SQL on the test tables."""

from __future__ import annotations

import pytest

from panelspark.plans import filings as fl
from panelspark.plans import filings_sql as sql
from tests.compare import assert_same_rows
from tests.conftest import duck

CASES = [
    (fl.run_read_ticker_directory, sql.READ_TICKER_DIRECTORY_SQL),
    (fl.run_pad_cik, sql.PAD_CIK_SQL),
    (fl.run_read_company_profiles, sql.READ_COMPANY_PROFILES_SQL),
    (fl.run_filter_watchlist, sql.WATCHED_DIRECTORY_SQL),
    (fl.run_attach_industry, sql.DIRECTORY_WITH_INDUSTRY_SQL),
    (fl.run_filter_industry, sql.INDUSTRY_ROWS_SQL),
    (fl.run_industry_codes_present, sql.INDUSTRY_CODES_SQL),
    (fl.build_company_roster, sql.ROSTER_SQL),
    (fl.run_roster_key_counts, sql.ROSTER_KEY_COUNTS_SQL),
    (fl.run_flatten_fact_series, sql.FLAT_FACTS_SQL),
    (fl.run_resolve_taxonomy_unit, sql.RESOLVED_FACTS_SQL),
    (fl.run_annual_form_facts, sql.ANNUAL_FORM_FACTS_SQL),
    (fl.run_dedup_latest_filed, sql.LATEST_FILED_SQL),
    (fl.run_resolve_tag_fallback, sql.TAG_FALLBACK_SQL),
    (fl.run_widen_on_revenue, sql.WIDENED_SQL),
    (fl.run_attach_company, sql.ATTACHED_SQL),
    (fl.run_annual_duration_filter, sql.ANNUAL_LENGTH_SQL),
    (fl.run_impute_intangibles, sql.IMPUTED_SQL),
    (fl.run_complete_metric_rows, sql.COMPLETE_SQL),
    (fl.run_dedup_firm_period, sql.FIRM_PERIOD_SQL),
    (fl.run_companies_without_revenue, sql.COMPANIES_WITHOUT_REVENUE_SQL),
    (fl.run_panel_null_profile, sql.NULL_PROFILE_SQL),
    (fl.run_zero_revenue_count, sql.ZERO_REVENUE_SQL),
    (fl.run_duplicate_firm_years, sql.DUPLICATE_FIRM_YEARS_SQL),
    (fl.build_annual_panel, sql.ANNUAL_PANEL_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, folder, job, reference):
    from tests.conftest import data_dir

    root = data_dir(folder)
    expected = duck(root).sql(reference).df()
    assert_same_rows(job(spark, root), expected)
