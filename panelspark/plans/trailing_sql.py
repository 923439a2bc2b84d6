"""Reference SQL (DuckDB dialect) for the job of ``panelspark.plans.trailing``."""

from panelspark.plans.filings_sql import FACT_CTES

TRAILING_YEAR_PANEL_SQL = "WITH " + FACT_CTES + """,
periods AS (
  SELECT cik, tag, start, "end", val, date_diff('day', start, "end") AS days FROM resolved
  WHERE form IN ('10-K', '10-K/A', '20-F', '20-F/A', '10-Q', '10-Q/A')
    AND start IS NOT NULL AND "end" IS NOT NULL AND filed IS NOT NULL AND val IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY cik, tag, start, "end" ORDER BY filed DESC, accn DESC NULLS LAST, pos DESC) = 1
),
whole AS (
  SELECT cik, tag, "end", val FROM periods WHERE days BETWEEN 330 AND 400
  QUALIFY row_number() OVER (PARTITION BY cik, tag, "end" ORDER BY days DESC) = 1
),
built AS (
  SELECT c.cik, c.tag, c."end", c.val + a.val - p.val AS val
  FROM periods c
  JOIN periods a ON a.cik = c.cik AND a.tag = c.tag AND a."end" = c.start - 1 AND a.days BETWEEN 330 AND 400
  JOIN periods p ON p.cik = c.cik AND p.tag = c.tag AND p.start = a.start AND p.days NOT BETWEEN 330 AND 400
    AND abs(p.days - c.days) <= 10
  WHERE c.days < 330
  QUALIFY row_number() OVER (
    PARTITION BY c.cik, c.tag, c."end" ORDER BY c.days DESC, a.days DESC, abs(p.days - c.days), p.days) = 1
),
yearly_values AS (
  SELECT * FROM whole UNION ALL SELECT * FROM built b ANTI JOIN whole w ON b.cik = w.cik AND b.tag = w.tag AND b."end" = w."end"
),
merged AS (
  SELECT v.cik, v."end", d.metric, v.val FROM yearly_values v JOIN (SELECT DISTINCT metric, tag, tag_rank FROM tag_dictionary) d ON v.tag = d.tag
  QUALIFY row_number() OVER (PARTITION BY v.cik, v."end", d.metric ORDER BY d.tag_rank DESC) = 1
)
SELECT cik, "end", max(val) FILTER (metric = 'revenue') AS revenue,
       max(val) FILTER (metric = 'operatingincomeloss') AS operatingincomeloss,
       max(val) FILTER (metric = 'researchanddevelopmentexpense') AS researchanddevelopmentexpense,
       max(val) FILTER (metric = 'capitalexpenditures') AS capitalexpenditures,
       max(val) FILTER (metric = 'operatingincomeloss') / nullif(max(val) FILTER (metric = 'revenue'), 0) AS ebit_margin
FROM merged GROUP BY cik, "end" HAVING revenue IS NOT NULL"""
