"""Reference SQL (DuckDB dialect) for the jobs of ``panelspark.plans.provenance``."""

from panelspark.plans.filings_sql import ALL_CTES, FACT_CTES, PAD_CIK

RESTATED_FACTS_SQL = "WITH " + FACT_CTES + """,
placed AS (
  SELECT *, row_number() OVER (w ORDER BY filed, accn NULLS FIRST, pos) AS up,
         row_number() OVER (w ORDER BY filed DESC, accn DESC NULLS LAST, pos DESC) AS down
  FROM annual WHERE val IS NOT NULL AND "end" IS NOT NULL AND filed IS NOT NULL
  WINDOW w AS (PARTITION BY cik, tag, start, "end")
)
SELECT f.cik, f.tag, f.start, f."end", f.taxonomy, f.unit,
       f.val AS first_val, f.filed AS first_filed, f.accn AS first_accn,
       l.val AS last_val, l.filed AS last_filed, l.accn AS last_accn,
       (l.val - f.val) / nullif(abs(f.val), 0) AS change
FROM placed f JOIN placed l
  ON f.cik = l.cik AND f.tag = l.tag AND f."end" = l."end" AND f.start IS NOT DISTINCT FROM l.start
WHERE f.up = 1 AND l.down = 1 AND f.val <> l.val"""

PANEL_VALUE_LINEAGE_SQL = ALL_CTES + f""",
metric_values AS (
  UNPIVOT (SELECT cik, "end", accn AS own, revenue, researchanddevelopmentexpense, assets, assetscurrent, goodwill,
                  intangibleassetsnetexcludinggoodwill, intangibleassetsnetincludinggoodwill,
                  amortizationofintangibleassets, operatingincomeloss, capitalexpenditures FROM annual_panel)
  ON COLUMNS(* EXCLUDE (cik, "end", own)) INTO NAME metric VALUE val
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY cik, "end", metric ORDER BY accn) AS place FROM fallback
),
sources AS (
  SELECT {PAD_CIK.format(c='n.cik')} AS cik, n."end", n.metric, n.place, n.tag, n.accn, n.form, n.filed, r.taxonomy, r.unit
  FROM numbered n JOIN (SELECT DISTINCT cik, tag, taxonomy, unit FROM resolved) r ON n.cik = r.cik AND n.tag = r.tag
  WHERE n.val IS NOT NULL
)
SELECT v.cik, v."end", v.metric, v.val, s.tag IS NULL AS computed, s.tag, s.taxonomy, s.unit, s.accn, s.form, s.filed
FROM metric_values v LEFT JOIN sources s ON v.cik = s.cik AND v."end" = s."end" AND v.metric = s.metric
  AND CASE WHEN v.metric = 'revenue' THEN s.accn IS NOT DISTINCT FROM v.own ELSE s.place = 1 END"""
