"""Reference SQL for the selection steps that have an exact answer (DuckDB dialect).

The tables are views named after themselves; the labelled panel comes from
the shared chain in ``panel_sql``.
"""

from __future__ import annotations

from panelspark.plans.panel_sql import PANEL_CTES

ROLLING_ORIGIN_FOLDS_SQL = PANEL_CTES + """,
sel AS (
  SELECT year, ticker FROM panel
  WHERE year <= 2021 AND target_next_year IS NOT NULL AND size_log IS NOT NULL
    AND asset_turnover_w IS NOT NULL AND rnd_per_revenue_w IS NOT NULL AND capex_margin_w IS NOT NULL
    AND capex_per_assets_w IS NOT NULL AND intangible_intensity_w IS NOT NULL
    AND revenue_growth_w IS NOT NULL AND current_asset_ratio_w IS NOT NULL
),
ordered AS (SELECT year, ticker, row_number() OVER (ORDER BY year, ticker) AS pos FROM sel),
sizes AS (SELECT count(*) AS n, (count(*) * 6) // 10 AS first_n, count(*) // 10 AS assess_n FROM sel),
folds AS (
  SELECT f.range AS fold, first_n, assess_n
  FROM sizes, range(1, n - first_n - assess_n + 2) AS f
)
SELECT CAST(fold AS INT) AS fold, CAST(first_n + fold - 1 AS BIGINT) AS n_train,
       CAST(o.year AS INT) AS last_train_year, o.ticker AS last_train_ticker,
       CAST(assess_n AS BIGINT) AS n_assess
FROM folds JOIN ordered o ON o.pos = first_n + fold - 1"""
