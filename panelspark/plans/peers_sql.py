"""Reference SQL (DuckDB dialect) for the jobs of ``panelspark.plans.peers``."""

from panelspark.plans.filings_sql import PAD_CIK, ROSTER_CTES
from panelspark.plans.panel_sql import PANEL_CTES

_CODED_CTE = f""",
coded AS (
  SELECT {PAD_CIK.format(c='d.cik_str')} AS cik_str, d.ticker, d.title, trim(p.sic) AS sic, d.ordinal
  FROM ticker_directory d JOIN profiles p ON p.cik = d.cik_str WHERE trim(p.sic) <> ''
)"""

# The panel's own steps, with all coded companies in the place of the roster.
_PEER_CTES = PANEL_CTES.replace(ROSTER_CTES, ROSTER_CTES + _CODED_CTE).replace("JOIN roster r", "JOIN coded r")

_POSITION_CTES = _PEER_CTES + """,
last_rows AS (
  SELECT * FROM ratios QUALIFY row_number() OVER (PARTITION BY cik, year ORDER BY "end" DESC) = 1
),
ratio_values AS (
  UNPIVOT (SELECT cik, year, company_name, ebit_margin, rnd_per_revenue, capex_margin, capex_per_assets, asset_turnover,
                  intangible_intensity, current_asset_ratio FROM last_rows)
  ON COLUMNS(* EXCLUDE (cik, year, company_name)) INTO NAME ratio VALUE value
),
positions AS (
SELECT v.cik, v.year, v.ratio, v.company_name, c.sic, v.value, count(*) OVER w AS n_companies,
       quantile_cont(v.value, 0.5) OVER w AS median, quantile_cont(v.value, 0.8) OVER w AS threshold_80th,
       (rank() OVER (PARTITION BY c.sic, v.year, v.ratio ORDER BY v.value) - 1) / nullif(count(*) OVER w - 1, 0)
         AS share_below
FROM ratio_values v JOIN (SELECT DISTINCT cik_str, sic FROM coded) c ON v.cik = c.cik_str
WINDOW w AS (PARTITION BY c.sic, v.year, v.ratio)
)"""

INDUSTRY_PEER_POSITIONS_SQL = _POSITION_CTES + "\nSELECT * FROM positions"

LEADERSHIP_SPELLS_SQL = _POSITION_CTES + """,
margins AS (
  SELECT *, value >= threshold_80th AS leads, row_number() OVER w AS place, lead(year) OVER w AS next_year,
         lead(value) OVER w AS next_value, lead(threshold_80th) OVER w AS next_threshold
  FROM positions WHERE ratio = 'ebit_margin' WINDOW w AS (PARTITION BY cik ORDER BY year)
),
leaders AS (
  SELECT *, place - row_number() OVER (PARTITION BY cik ORDER BY year) AS spell FROM margins WHERE leads
)
SELECT cik, min(year) AS first_year, max(year) AS last_year, count(*) AS n_years,
       any_value(company_name) AS company_name, any_value(sic) AS sic,
       last(value ORDER BY year) AS last_margin, last(threshold_80th ORDER BY year) AS last_threshold,
       last(next_year ORDER BY year) AS exit_year, last(next_value ORDER BY year) AS exit_margin,
       last(next_threshold ORDER BY year) AS exit_threshold
FROM leaders GROUP BY cik, spell"""

_LISTED_CTE = f""",
listed AS (SELECT {PAD_CIK.format(c='cik_str')} AS cik_str, ticker, title, ordinal FROM ticker_directory)"""

# The panel's own steps for all listed companies, with growth and last rows per company instead of ticker.
_LISTED_CTES = (
    PANEL_CTES.replace(ROSTER_CTES, ROSTER_CTES + _LISTED_CTE).replace("JOIN roster r", "JOIN listed r")
    .replace("PARTITION BY ticker", "PARTITION BY cik")
)

_FEATURES = (
    "size_log", "asset_turnover_w", "rnd_per_revenue_w", "capex_margin_w", "capex_per_assets_w", "intangible_intensity_w",
    "revenue_growth_w", "current_asset_ratio_w",
)

CLOSEST_PEERS_SQL = _LISTED_CTES + f""",
complete_rows AS (SELECT * FROM winsorized WHERE {" AND ".join(f"{name} IS NOT NULL" for name in _FEATURES)}),
scaled AS (
  SELECT cik, year, company_name, ebit_margin,
         {", ".join(f"({name} - avg({name}) OVER ()) / coalesce(nullif(stddev_pop({name}) OVER (), 0), 1) AS {name}" for name in _FEATURES)}
  FROM complete_rows
),
pairs AS (
  SELECT a.cik, a.year, a.company_name, a.ebit_margin, b.cik AS peer_cik, b.company_name AS peer_name,
         b.ebit_margin AS peer_ebit_margin, sqrt({" + ".join(f"(a.{name} - b.{name}) ** 2" for name in _FEATURES)}) AS distance
  FROM scaled a JOIN scaled b ON a.year = b.year AND a.cik <> b.cik
)
SELECT *, row_number() OVER (PARTITION BY cik, year ORDER BY distance, peer_cik) AS rank FROM pairs QUALIFY rank <= 10"""
