"""Reference SQL for the ingested fact store (DuckDB dialect): what the stream must end up holding."""

from __future__ import annotations

from panelspark.plans.filings_sql import FACT_CTES

FACT_STORE_SQL = "WITH " + FACT_CTES + """
SELECT cik, taxonomy, tag, unit, "end", accn, start, val, fy, fp, form, filed, frame
FROM flat
WHERE "end" IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY cik, taxonomy, tag, unit, "end", accn
  ORDER BY filed IS NULL DESC, filed DESC, pos DESC
) = 1"""
