"""Reference SQL (DuckDB dialect) for the labelled panel steps and reports.

Builds on the annual panel expressions of ``filings_sql``; each constant
states what the matching ``run_*`` job in ``panelspark.plans.panel`` returns.
"""

from panelspark.plans.filings_sql import ALL_CTES

PANEL_CTES = ALL_CTES + """,
ratios AS (
  SELECT * REPLACE (goodwill + intangibleassetsnetexcludinggoodwill
                    AS intangibleassetsnetincludinggoodwill),
         CAST(year("end") AS INTEGER) AS year, "end" AS date,
         operatingincomeloss / nullif(revenue, 0) AS ebit_margin,
         researchanddevelopmentexpense / nullif(revenue, 0) AS rnd_per_revenue,
         capitalexpenditures / nullif(revenue, 0) AS capex_margin,
         capitalexpenditures / nullif(assets, 0) AS capex_per_assets,
         revenue / nullif(assets, 0) AS asset_turnover,
         (goodwill + intangibleassetsnetexcludinggoodwill) / nullif(assets, 0)
           AS intangible_intensity,
         assetscurrent / nullif(assets, 0) AS current_asset_ratio,
         CASE WHEN assets > 0 THEN ln(assets) END AS size_log
  FROM annual_panel
),
growth AS (
  SELECT *, (revenue - lag(revenue) OVER w) / nullif(lag(revenue) OVER w, 0) AS revenue_growth
  FROM ratios WINDOW w AS (PARTITION BY ticker ORDER BY "end")
),
yearly AS (
  SELECT * EXCLUDE (latest) FROM (
    SELECT *, max("end") OVER (PARTITION BY ticker, year) AS latest FROM growth)
  WHERE "end" = latest
),
bounds AS (
  SELECT quantile_cont(ebit_margin, 0.01) AS lo1, quantile_cont(ebit_margin, 0.99) AS hi1,
         quantile_cont(asset_turnover, 0.01) AS lo2, quantile_cont(asset_turnover, 0.99) AS hi2,
         quantile_cont(rnd_per_revenue, 0.01) AS lo3, quantile_cont(rnd_per_revenue, 0.99) AS hi3,
         quantile_cont(capex_margin, 0.01) AS lo4, quantile_cont(capex_margin, 0.99) AS hi4,
         quantile_cont(capex_per_assets, 0.01) AS lo5, quantile_cont(capex_per_assets, 0.99) AS hi5,
         quantile_cont(intangible_intensity, 0.01) AS lo6,
         quantile_cont(intangible_intensity, 0.99) AS hi6,
         quantile_cont(revenue_growth, 0.01) AS lo7, quantile_cont(revenue_growth, 0.99) AS hi7,
         quantile_cont(current_asset_ratio, 0.01) AS lo8,
         quantile_cont(current_asset_ratio, 0.99) AS hi8
  FROM yearly
),
winsorized AS (
  SELECT y.*,
    CASE WHEN ebit_margin < lo1 THEN lo1 WHEN ebit_margin > hi1 THEN hi1 ELSE ebit_margin END
      AS ebit_margin_w,
    CASE WHEN asset_turnover < lo2 THEN lo2 WHEN asset_turnover > hi2 THEN hi2
      ELSE asset_turnover END AS asset_turnover_w,
    CASE WHEN rnd_per_revenue < lo3 THEN lo3 WHEN rnd_per_revenue > hi3 THEN hi3
      ELSE rnd_per_revenue END AS rnd_per_revenue_w,
    CASE WHEN capex_margin < lo4 THEN lo4 WHEN capex_margin > hi4 THEN hi4
      ELSE capex_margin END AS capex_margin_w,
    CASE WHEN capex_per_assets < lo5 THEN lo5 WHEN capex_per_assets > hi5 THEN hi5
      ELSE capex_per_assets END AS capex_per_assets_w,
    CASE WHEN intangible_intensity < lo6 THEN lo6 WHEN intangible_intensity > hi6 THEN hi6
      ELSE intangible_intensity END AS intangible_intensity_w,
    CASE WHEN revenue_growth < lo7 THEN lo7 WHEN revenue_growth > hi7 THEN hi7
      ELSE revenue_growth END AS revenue_growth_w,
    CASE WHEN current_asset_ratio < lo8 THEN lo8 WHEN current_asset_ratio > hi8 THEN hi8
      ELSE current_asset_ratio END AS current_asset_ratio_w
  FROM yearly y CROSS JOIN bounds
),
thresholds AS (
  SELECT year, quantile_cont(ebit_margin_w, 0.8) AS threshold_80th FROM winsorized GROUP BY year
),
labelled AS (
  SELECT w.*, t.threshold_80th,
    CAST(CASE WHEN w.ebit_margin_w IS NULL THEN NULL
              WHEN w.ebit_margin_w >= t.threshold_80th THEN 1 ELSE 0 END AS INTEGER)
      AS is_overperformer
  FROM winsorized w LEFT JOIN thresholds t ON w.year = t.year
),
targets AS (
  SELECT * FROM (
    SELECT *, CAST(lead(is_overperformer) OVER w AS INTEGER) AS target_next_year,
           lead(ebit_margin_w) OVER w AS ebit_margin_pred
    FROM labelled WINDOW w AS (PARTITION BY ticker ORDER BY year, "end"))
  WHERE target_next_year IS NOT NULL
),
panel AS (
  SELECT ticker, year, date, cik, company_name, start, "end", filed, days, revenue,
         researchanddevelopmentexpense, assets, assetscurrent, goodwill,
         intangibleassetsnetexcludinggoodwill, intangibleassetsnetincludinggoodwill,
         operatingincomeloss, capitalexpenditures, size_log, ebit_margin_w, asset_turnover_w,
         rnd_per_revenue_w, capex_margin_w, capex_per_assets_w, intangible_intensity_w,
         revenue_growth_w, current_asset_ratio_w, threshold_80th, is_overperformer,
         target_next_year, ebit_margin_pred
  FROM targets
)"""

FINANCIAL_RATIOS_SQL = PANEL_CTES + """
SELECT cik, "end", ticker, year, date, intangibleassetsnetincludinggoodwill, ebit_margin,
       rnd_per_revenue, capex_margin, capex_per_assets, asset_turnover, intangible_intensity,
       current_asset_ratio, size_log
FROM ratios"""
REVENUE_GROWTH_SQL = PANEL_CTES + '\nSELECT ticker, "end", revenue_growth FROM growth'
LATEST_PER_YEAR_SQL = PANEL_CTES + '\nSELECT ticker, year, "end" FROM yearly'
WINSORIZED_RATIOS_SQL = PANEL_CTES + """
SELECT ticker, year, "end", ebit_margin_w, asset_turnover_w, rnd_per_revenue_w, capex_margin_w,
       capex_per_assets_w, intangible_intensity_w, revenue_growth_w, current_asset_ratio_w
FROM winsorized"""
TOP_QUINTILE_LABELS_SQL = (
    PANEL_CTES + '\nSELECT ticker, year, "end", threshold_80th, is_overperformer FROM labelled'
)
NEXT_YEAR_TARGETS_SQL = (
    PANEL_CTES + '\nSELECT ticker, year, "end", target_next_year, ebit_margin_pred FROM targets'
)
EXPORTED_PANEL_SQL = PANEL_CTES + """
SELECT ticker, year, cik, company_name, ebit_margin_w, is_overperformer, target_next_year
FROM panel"""
LABELLED_PANEL_SQL = PANEL_CTES + "\nSELECT * FROM panel"

RATIO_SUMMARY_STATS_SQL = PANEL_CTES + """,
long_values AS (
  UNPIVOT (SELECT ebit_margin, asset_turnover, rnd_per_revenue, capex_margin, capex_per_assets,
                  intangible_intensity, revenue_growth, current_asset_ratio, ebit_margin_w,
                  asset_turnover_w, rnd_per_revenue_w, capex_margin_w, capex_per_assets_w,
                  intangible_intensity_w, revenue_growth_w, current_asset_ratio_w, size_log,
                  row_number() OVER () AS rid
           FROM winsorized)
  ON COLUMNS(* EXCLUDE (rid)) INTO NAME column_name VALUE x
),
total AS (SELECT count(*) AS n_all FROM winsorized)
SELECT column_name, count(x) AS n, max(n_all) - count(x) AS n_null, min(x) AS min,
       quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
       quantile_cont(x, 0.75) AS q3, avg(x) AS mean,
       CASE WHEN count(x) >= 2 THEN stddev_samp(x) END AS sd, max(x) AS max
FROM long_values CROSS JOIN total GROUP BY column_name"""

EBIT_MARGIN_OUTLIERS_SQL = PANEL_CTES + """,
q AS (SELECT quantile_cont(ebit_margin, 0.25) AS q1, quantile_cont(ebit_margin, 0.75) AS q3
      FROM yearly)
SELECT company_name, ticker, "end", ebit_margin FROM yearly CROSS JOIN q
WHERE ebit_margin < q1 - 1.5 * (q3 - q1) OR ebit_margin > q3 + 1.5 * (q3 - q1)"""

ATTRITION_AUDIT_SQL = PANEL_CTES + """
SELECT (SELECT count(*) FROM labelled) AS rows_before,
       (SELECT count(*) FROM targets) AS rows_after,
       (SELECT count(*) FROM labelled) - (SELECT count(*) FROM targets) AS rows_lost,
       (SELECT count(DISTINCT ticker) FROM labelled) AS n_tickers"""

CLASS_BALANCE_SQL = PANEL_CTES + """,
counts AS (
  SELECT CASE WHEN year <= 2021 THEN 'train' ELSE 'test' END AS split,
         target_next_year AS label, count(*) AS n FROM panel GROUP BY ALL
  UNION ALL
  SELECT 'all' AS split, target_next_year AS label, count(*) AS n FROM panel GROUP BY ALL
)
SELECT split, label, n, n / sum(n) OVER (PARTITION BY split) AS rate FROM counts"""

TIME_SPLIT_SQL = PANEL_CTES + """
SELECT ticker, year, CASE WHEN year <= 2021 THEN 'train' ELSE 'test' END AS split FROM panel"""

LATEST_CROSS_SECTION_SQL = PANEL_CTES + """
SELECT ticker, year, ebit_margin_w, threshold_80th, is_overperformer FROM panel
WHERE year = (SELECT max(year) FROM panel WHERE year <= 2021)"""

THRESHOLD_HISTOGRAM_SQL = PANEL_CTES + """,
xs AS (
  SELECT ebit_margin_w AS x, threshold_80th FROM panel
  WHERE year = (SELECT max(year) FROM panel WHERE year <= 2021) AND ebit_margin_w IS NOT NULL
),
rng AS (SELECT min(x) AS lo, max(x) AS hi FROM xs),
binned AS (
  SELECT CASE WHEN hi = lo THEN 1
              ELSE least(CAST(floor(30 * (x - lo) / (hi - lo)) AS INTEGER) + 1, 30) END AS bin,
         x >= threshold_80th AS above, lo, (hi - lo) / 30 AS width
  FROM xs CROSS JOIN rng
)
SELECT bin, above, lo + (bin - 1) * width AS bin_lo, lo + bin * width AS bin_hi, count(*) AS n
FROM binned GROUP BY bin, above, lo, width"""

CORRELATION_MATRIX_SQL = PANEL_CTES + """,
rows_ AS (
  SELECT target_next_year, asset_turnover_w, rnd_per_revenue_w, capex_margin_w,
         capex_per_assets_w, intangible_intensity_w, revenue_growth_w, current_asset_ratio_w,
         size_log, row_number() OVER () AS rid
  FROM panel WHERE year <= 2021 AND target_next_year IS NOT NULL AND size_log IS NOT NULL
    AND asset_turnover_w IS NOT NULL AND rnd_per_revenue_w IS NOT NULL
    AND capex_margin_w IS NOT NULL AND capex_per_assets_w IS NOT NULL
    AND intangible_intensity_w IS NOT NULL AND revenue_growth_w IS NOT NULL
    AND current_asset_ratio_w IS NOT NULL
),
long_values AS (
  UNPIVOT rows_ ON COLUMNS(* EXCLUDE (rid)) INTO NAME var VALUE x
)
SELECT a.var AS var_a, b.var AS var_b,
       CASE WHEN stddev_samp(a.x) > 0 AND stddev_samp(b.x) > 0 THEN
            CASE WHEN a.var = b.var THEN 1.0 ELSE corr(a.x, b.x) END END AS corr
FROM long_values a JOIN long_values b ON a.rid = b.rid
GROUP BY a.var, b.var"""

PANEL_PREVIEW_SQL = PANEL_CTES + """
SELECT CAST(row_number() OVER (ORDER BY year, company_name COLLATE "binary" NULLS LAST, ticker)
            AS INTEGER) AS rank,
       year, company_name, ticker, ebit_margin_w, target_next_year
FROM panel ORDER BY rank LIMIT 100"""
