"""Reference SQL (DuckDB dialect) for the roster and annual panel steps.

Each constant states, as plain SQL over the five filing tables registered as
views under their own names, what the matching ``run_*`` job in
``panelspark.plans.filings`` returns. The tests run both and compare them.
The steps are written as common table expressions that build on each other.
"""

PAD_CIK = (
    "CASE WHEN length(CAST({c} AS VARCHAR)) >= 10 THEN CAST({c} AS VARCHAR) "
    "ELSE lpad(CAST({c} AS VARCHAR), 10, '0') END"
)


def _date(expr: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({expr}, '%Y-%m-%d') AS DATE) END"
    )


ROSTER_CTES = f"""
watched AS (
  SELECT ordinal, cik_str, ticker, title FROM ticker_directory
  WHERE ticker IN (SELECT ticker FROM watchlist WHERE ticker IS NOT NULL)
),
profiles AS (
  SELECT cik,
         CASE WHEN json_valid(doc) THEN json_extract_string(doc, '$.sic') END AS sic,
         CASE WHEN json_valid(doc) THEN json_extract_string(doc, '$.sicDescription') END
           AS sic_description
  FROM company_profiles
),
with_industry AS (
  SELECT w.ordinal, w.cik_str, w.ticker, w.title, p.sic, p.sic_description
  FROM watched w LEFT JOIN profiles p ON p.cik = w.cik_str
),
in_industry AS (SELECT * FROM with_industry WHERE sic = '3674'),
roster AS (
  SELECT {PAD_CIK.format(c='cik_str')} AS cik_str, ticker, title, sic, sic_description, ordinal
  FROM in_industry
)"""

FACT_CTES = f"""
indexed AS (
  SELECT cik, taxonomy, tag, unit, observations,
         unnest(generate_series(1, len(observations))) AS i
  FROM fact_series
),
flat AS (
  SELECT cik, taxonomy, tag, unit, CAST(i - 1 AS INTEGER) AS pos,
         {_date('observations[i].start')} AS start,
         {_date('observations[i]."end"')} AS "end",
         CAST(observations[i].val AS DOUBLE) AS val,
         CAST(observations[i].accn AS VARCHAR) AS accn,
         observations[i].fy AS fy,
         CAST(observations[i].fp AS VARCHAR) AS fp,
         CAST(observations[i].form AS VARCHAR) AS form,
         {_date('observations[i].filed')} AS filed,
         CAST(observations[i].frame AS VARCHAR) AS frame
  FROM indexed
),
candidates AS (
  SELECT *,
         CASE WHEN taxonomy = 'us-gaap' AND unit = 'USD' THEN 0
              WHEN taxonomy = 'us-gaap' AND unit = 'EUR' THEN 1
              WHEN taxonomy = 'ifrs-full' AND unit = 'USD' THEN 2
              WHEN taxonomy = 'ifrs-full' AND unit = 'EUR' THEN 3 END AS priority
  FROM flat WHERE tag IN (SELECT tag FROM tag_dictionary)
),
chosen AS (
  SELECT cik, tag, min(priority) AS priority FROM candidates
  WHERE priority IS NOT NULL GROUP BY cik, tag
),
resolved AS (
  SELECT c.cik, c.taxonomy, c.tag, c.unit, c.pos, c.start, c."end", c.val, c.accn, c.fy,
         c.fp, c.form, c.filed, c.frame
  FROM candidates c JOIN chosen h ON c.cik = h.cik AND c.tag = h.tag AND c.priority = h.priority
),
annual AS (SELECT * FROM resolved WHERE form IN ('10-K', '10-K/A', '20-F', '20-F/A')),
latest_filed AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY cik, tag, "end", accn
      ORDER BY (filed IS NULL) DESC, filed DESC, pos DESC) AS rn
    FROM annual) WHERE rn = 1
),
fallback AS (
  SELECT cik, metric, accn, "end", tag, start, val, fy, fp, form, filed, frame FROM (
    SELECT l.*, d.metric, row_number() OVER (
      PARTITION BY l.cik, d.metric, l.accn, l."end" ORDER BY d.tag_rank DESC) AS rn
    FROM latest_filed l JOIN (SELECT DISTINCT metric, tag, tag_rank FROM tag_dictionary) d
      ON l.tag = d.tag) WHERE rn = 1
),
first_filing AS (
  SELECT * FROM (
    SELECT cik, "end", metric, val,
           row_number() OVER (PARTITION BY cik, "end", metric ORDER BY accn) AS rn
    FROM fallback WHERE metric <> 'revenue') WHERE rn = 1
),
others AS (
  SELECT cik, "end",
    max(CASE WHEN metric = 'researchanddevelopmentexpense' THEN val END) AS researchanddevelopmentexpense,
    max(CASE WHEN metric = 'assets' THEN val END) AS assets,
    max(CASE WHEN metric = 'assetscurrent' THEN val END) AS assetscurrent,
    max(CASE WHEN metric = 'goodwill' THEN val END) AS goodwill,
    max(CASE WHEN metric = 'intangibleassetsnetexcludinggoodwill' THEN val END)
      AS intangibleassetsnetexcludinggoodwill,
    max(CASE WHEN metric = 'intangibleassetsnetincludinggoodwill' THEN val END)
      AS intangibleassetsnetincludinggoodwill,
    max(CASE WHEN metric = 'amortizationofintangibleassets' THEN val END)
      AS amortizationofintangibleassets,
    max(CASE WHEN metric = 'operatingincomeloss' THEN val END) AS operatingincomeloss,
    max(CASE WHEN metric = 'capitalexpenditures' THEN val END) AS capitalexpenditures
  FROM first_filing GROUP BY cik, "end"
),
widened AS (
  SELECT r.cik, r."end", r.accn, r.start, r.val AS revenue, r.fy, r.fp, r.form, r.filed,
         r.frame, o.researchanddevelopmentexpense, o.assets, o.assetscurrent, o.goodwill,
         o.intangibleassetsnetexcludinggoodwill, o.intangibleassetsnetincludinggoodwill,
         o.amortizationofintangibleassets, o.operatingincomeloss, o.capitalexpenditures
  FROM fallback r LEFT JOIN others o ON r.cik = o.cik AND r."end" = o."end"
  WHERE r.metric = 'revenue'
)"""

ANNUAL_CTES = f"""
attached AS (
  SELECT w.* EXCLUDE (cik), {PAD_CIK.format(c='w.cik')} AS cik, r.ticker, r.ordinal,
         r.title AS company_name
  FROM widened w JOIN roster r ON {PAD_CIK.format(c='w.cik')} = r.cik_str
),
annual_length AS (
  SELECT *, CAST(date_diff('day', start, "end") AS INTEGER) AS days FROM attached
  WHERE date_diff('day', start, "end") BETWEEN 330 AND 400
),
imputed AS (
  SELECT * REPLACE (coalesce(intangibleassetsnetexcludinggoodwill,
    intangibleassetsnetincludinggoodwill - goodwill) AS intangibleassetsnetexcludinggoodwill)
  FROM annual_length
),
complete AS (
  SELECT * FROM imputed
  WHERE goodwill IS NOT NULL AND operatingincomeloss IS NOT NULL AND assets IS NOT NULL
    AND intangibleassetsnetexcludinggoodwill IS NOT NULL AND capitalexpenditures IS NOT NULL
),
annual_panel AS (
  SELECT start, "end", revenue, accn, fy, fp, form, filed, frame,
         researchanddevelopmentexpense, assets, assetscurrent, goodwill,
         intangibleassetsnetexcludinggoodwill, intangibleassetsnetincludinggoodwill,
         amortizationofintangibleassets, operatingincomeloss, capitalexpenditures,
         company_name, ticker, cik, days
  FROM (SELECT *, row_number() OVER (PARTITION BY cik, "end" ORDER BY ordinal, accn) AS rn
        FROM complete) WHERE rn = 1
)"""

ALL_CTES = "WITH " + ROSTER_CTES + "," + FACT_CTES + "," + ANNUAL_CTES

READ_TICKER_DIRECTORY_SQL = f"""
SELECT ordinal, cik_str AS cik, {PAD_CIK.format(c='cik_str')} AS cik_padded, ticker, title
FROM ticker_directory"""

PAD_CIK_SQL = f"""
SELECT ordinal, cik_str, {PAD_CIK.format(c='cik_str')} AS cik_padded FROM ticker_directory"""

READ_COMPANY_PROFILES_SQL = "WITH " + ROSTER_CTES + "\nSELECT * FROM profiles"
WATCHED_DIRECTORY_SQL = "WITH " + ROSTER_CTES + "\nSELECT * FROM watched"
DIRECTORY_WITH_INDUSTRY_SQL = "WITH " + ROSTER_CTES + "\nSELECT * FROM with_industry"
INDUSTRY_ROWS_SQL = "WITH " + ROSTER_CTES + "\nSELECT * FROM in_industry"
INDUSTRY_CODES_SQL = (
    "WITH " + ROSTER_CTES + "\nSELECT sic, count(*) AS n_entries FROM with_industry GROUP BY sic"
)
ROSTER_SQL = "WITH " + ROSTER_CTES + "\nSELECT * FROM roster"
ROSTER_KEY_COUNTS_SQL = (
    "WITH " + ROSTER_CTES + "\nSELECT count(*) AS n_rows, count(DISTINCT ticker) AS "
    "n_distinct_tickers, count(DISTINCT cik_str) AS n_distinct_ciks FROM roster"
)

FLAT_FACTS_SQL = "WITH " + FACT_CTES + "\nSELECT * FROM flat"
RESOLVED_FACTS_SQL = "WITH " + FACT_CTES + "\nSELECT * FROM resolved"
ANNUAL_FORM_FACTS_SQL = "WITH " + FACT_CTES + "\nSELECT * FROM annual"
LATEST_FILED_SQL = "WITH " + FACT_CTES + "\nSELECT * FROM latest_filed"
TAG_FALLBACK_SQL = "WITH " + FACT_CTES + "\nSELECT * FROM fallback"
WIDENED_SQL = "WITH " + FACT_CTES + "\nSELECT * FROM widened"

ATTACHED_SQL = (
    ALL_CTES + '\nSELECT cik, "end", accn, ticker, ordinal, company_name, revenue, start FROM attached'
)
ANNUAL_LENGTH_SQL = ALL_CTES + '\nSELECT cik, "end", accn, ordinal, start, days FROM annual_length'
IMPUTED_SQL = (
    ALL_CTES
    + '\nSELECT cik, "end", accn, ordinal, intangibleassetsnetexcludinggoodwill FROM imputed'
)
COMPLETE_SQL = ALL_CTES + '\nSELECT cik, "end", accn, ordinal FROM complete'
FIRM_PERIOD_SQL = (
    ALL_CTES
    + '\nSELECT cik, "end", accn, ticker, company_name, revenue, days FROM annual_panel'
)
ANNUAL_PANEL_SQL = ALL_CTES + "\nSELECT * FROM annual_panel"
COMPANIES_WITHOUT_REVENUE_SQL = ALL_CTES + """
SELECT r.cik_str AS cik, arg_min(r.title, r.ordinal) AS company_name
FROM roster r
WHERE r.cik_str NOT IN (
  SELECT DISTINCT """ + PAD_CIK.format(c="cik") + """ FROM fallback WHERE metric = 'revenue')
GROUP BY r.cik_str"""
ZERO_REVENUE_SQL = ALL_CTES + """
SELECT count(*) FILTER (WHERE revenue = 0) AS n_zero_revenue, count(*) AS n_rows
FROM annual_panel"""
DUPLICATE_FIRM_YEARS_SQL = ALL_CTES + """
SELECT ticker, CAST(year("end") AS INTEGER) AS year, count(*) AS n_rows FROM annual_panel
GROUP BY ALL HAVING count(*) > 1"""
NULL_PROFILE_SQL = ALL_CTES + """
SELECT u.column_name, u.n_null, t.n_rows FROM (
  UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM (SELECT * EXCLUDE (ordinal) FROM annual_length))
  ON COLUMNS(*) INTO NAME column_name VALUE n_null) u
CROSS JOIN (SELECT count(*) AS n_rows FROM annual_length) t"""
