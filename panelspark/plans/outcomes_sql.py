"""Reference SQL (DuckDB dialect) for the job of ``panelspark.plans.outcomes``."""

from panelspark.plans.filings_sql import ALL_CTES, PAD_CIK

WATCHLIST_OUTCOMES_SQL = ALL_CTES + f""",
listed AS (SELECT ticker, arg_min(cik_str, ordinal) AS cik FROM ticker_directory GROUP BY ticker),
similar_tickers AS (SELECT lower(trim(ticker)) AS spelling, arg_min(ticker, ordinal) AS ticker FROM ticker_directory GROUP BY 1),
never AS (
  SELECT cik, concat_ws(',', CASE WHEN count(assets) = 0 THEN 'assets' END,
    CASE WHEN count(capitalexpenditures) = 0 THEN 'capitalexpenditures' END, CASE WHEN count(goodwill) = 0 THEN 'goodwill' END,
    CASE WHEN count(intangibleassetsnetexcludinggoodwill) = 0 THEN 'intangibleassetsnetexcludinggoodwill' END,
    CASE WHEN count(operatingincomeloss) = 0 THEN 'operatingincomeloss' END) AS missing
  FROM imputed GROUP BY cik
),
entries AS (
  SELECT w.entry_id, w.list_name, w.ticker, {PAD_CIK.format(c='l.cik')} AS cik, p.sic, l.cik AS cik_number, s.ticker AS similar_ticker
  FROM watchlist w LEFT JOIN listed l ON w.ticker = l.ticker LEFT JOIN profiles p ON p.cik = l.cik
  LEFT JOIN similar_tickers s ON s.spelling = lower(trim(w.ticker))
),
judged AS (
  SELECT *, CASE
    WHEN cik_number IS NULL THEN 'unknown_ticker' WHEN coalesce(trim(sic), '') = '' THEN 'no_industry'
    WHEN sic <> '3674' THEN 'other_industry'
    WHEN cik_number NOT IN (SELECT cik FROM fallback WHERE metric = 'revenue') THEN 'no_revenue'
    WHEN cik NOT IN (SELECT cik FROM annual_length) THEN 'no_annual_period'
    WHEN cik NOT IN (SELECT cik FROM annual_panel) THEN 'missing_metrics' ELSE 'in_panel' END AS outcome
  FROM entries
)
SELECT entry_id, list_name, ticker, CASE WHEN cik_number IS NOT NULL THEN j.cik END AS cik, outcome,
       CASE WHEN outcome = 'in_panel' THEN (SELECT count(*) FROM annual_panel a WHERE a.cik = j.cik) ELSE 0 END AS n_periods,
       CASE WHEN outcome = 'missing_metrics' THEN n.missing END AS missing,
       CASE WHEN outcome = 'unknown_ticker' THEN similar_ticker END AS suggested_ticker
FROM judged j LEFT JOIN never n ON n.cik = j.cik"""
