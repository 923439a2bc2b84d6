"""From nested fact series to the annual firm panel.

The steps run in a fixed order because each one decides which duplicate
survives the next: taxonomy and unit are chosen before the form filter,
filings are de-duplicated per tag before synonym tags are merged, and metrics
are widened onto revenue rows before the duration check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.functions import duration_days, pad_identifier
from panelspark.sources.facts import LONG_FACT_COLUMNS, flatten_fact_series

# Taxonomy and unit pairs in the order they are tried for each company and tag.
PRIORITY_PAIRS = (
    ("us-gaap", "USD"),
    ("us-gaap", "EUR"),
    ("ifrs-full", "USD"),
    ("ifrs-full", "EUR"),
)

# Forms of annual reports and their amendments.
ANNUAL_FORMS = ("10-K", "10-K/A", "20-F", "20-F/A")

ANCHOR_METRIC = "revenue"

# The ten metrics, in the order their columns appear in the panel.
METRICS = (
    "revenue",
    "researchanddevelopmentexpense",
    "assets",
    "assetscurrent",
    "goodwill",
    "intangibleassetsnetexcludinggoodwill",
    "intangibleassetsnetincludinggoodwill",
    "amortizationofintangibleassets",
    "operatingincomeloss",
    "capitalexpenditures",
)
OTHER_METRICS = tuple(m for m in METRICS if m != ANCHOR_METRIC)

# Metrics an annual row must carry to be kept.
REQUIRED_METRICS = (
    "goodwill",
    "operatingincomeloss",
    "assets",
    "intangibleassetsnetexcludinggoodwill",
    "capitalexpenditures",
)

# Columns of the annual panel, in order.
ANNUAL_PANEL_COLUMNS = (
    "start",
    "end",
    "revenue",
    "accn",
    "fy",
    "fp",
    "form",
    "filed",
    "frame",
    "researchanddevelopmentexpense",
    "assets",
    "assetscurrent",
    "goodwill",
    "intangibleassetsnetexcludinggoodwill",
    "intangibleassetsnetincludinggoodwill",
    "amortizationofintangibleassets",
    "operatingincomeloss",
    "capitalexpenditures",
    "company_name",
    "ticker",
    "cik",
    "days",
)

_FILING_FIELDS = ("start", "val", "fy", "fp", "form", "filed", "frame")


def pair_priority(taxonomy: Column | str = "taxonomy", unit: Column | str = "unit") -> Column:
    """Position of a (taxonomy, unit) pair in ``PRIORITY_PAIRS``; null for other pairs."""
    t = F.col(taxonomy) if isinstance(taxonomy, str) else taxonomy
    u = F.col(unit) if isinstance(unit, str) else unit
    expr = None
    for rank, (tax, un) in enumerate(PRIORITY_PAIRS):
        cond = (t == tax) & (u == un)
        expr = F.when(cond, F.lit(rank)) if expr is None else expr.when(cond, F.lit(rank))
    return expr


def dictionary_tags(tag_dictionary: DataFrame) -> DataFrame:
    """Distinct dictionary tags."""
    return tag_dictionary.select("tag").distinct()


def choose_series(series: DataFrame, tag_dictionary: DataFrame) -> DataFrame:
    """Keep, per company and dictionary tag, the series of the first priority pair present.

    Works on whole series rows, before their observations are exploded: a
    pair counts as present when its observation array is non-empty, whatever
    the forms inside, so a pair with only quarterly rows still hides later
    pairs. Repeated series rows are kept. The series are read once and dealt
    out by company and tag, which also serves ``dedup_latest_filed``.
    """
    candidates = (
        series.where(F.size("observations") > 0)
        .join(dictionary_tags(tag_dictionary), "tag", "left_semi")
        .withColumn("_priority", pair_priority())
        .where(F.col("_priority").isNotNull())
    )
    first = F.min("_priority").over(Window.partitionBy("cik", "tag"))
    return candidates.withColumn("_first", first).where("_priority = _first").drop("_priority", "_first")


def resolved_observations(series: DataFrame, tag_dictionary: DataFrame) -> DataFrame:
    """Flattened observations of the chosen series only."""
    return flatten_fact_series(choose_series(series, tag_dictionary))


def annual_form_facts(facts: DataFrame, forms: tuple[str, ...] = ANNUAL_FORMS) -> DataFrame:
    """Observations filed on annual report forms (exact, case-sensitive match)."""
    return facts.where(F.col("form").isin(list(forms)))


def dedup_latest_filed(facts: DataFrame) -> DataFrame:
    """Per company, tag, period end and filing, the last-filed observation.

    A null (unparseable) filing date counts as later than every date; further
    ties go to the larger array position. The key leaves out ``start``, so a
    fourth-quarter value can displace the annual value of the same filing.
    Written as one aggregation, so partial aggregation absorbs hot keys.
    """
    payload = F.struct(*[F.col(c) for c in LONG_FACT_COLUMNS])
    order = F.struct(F.col("filed").isNull(), F.col("filed"), F.col("pos"))
    return (
        facts.groupBy("cik", "tag", "end", "accn")
        .agg(F.max_by(payload, order).alias("_row"))
        .select("_row.*")
    )


def resolve_tag_fallback(
    facts: DataFrame, tag_dictionary: DataFrame, prefer: str = "last"
) -> DataFrame:
    """Merge synonym tags into one value per company, metric, filing and period end.

    By default the tag ranked last in the dictionary wins; ``prefer="first"``
    lets the first-ranked tag win instead.
    """
    dictionary = tag_dictionary.select("metric", "tag", "tag_rank").distinct()
    joined = facts.join(dictionary, "tag")
    payload = F.struct("tag", *_FILING_FIELDS)
    pick = F.max_by if prefer == "last" else F.min_by
    return (
        joined.groupBy("cik", "metric", "accn", "end")
        .agg(pick(payload, F.col("tag_rank")).alias("_row"))
        .select(
            "cik",
            "metric",
            "accn",
            "end",
            "_row.tag",
            "_row.start",
            "_row.val",
            "_row.fy",
            "_row.fp",
            "_row.form",
            "_row.filed",
            "_row.frame",
        )
    )


def widen_on_revenue(
    fallback: DataFrame, other_metrics: tuple[str, ...] = OTHER_METRICS
) -> DataFrame:
    """Attach the other metrics to each revenue row by company and period end.

    Each metric takes the value of its smallest filing number (text order) for
    that period end, whatever the revenue row's own filing. The other metrics
    are reduced to one row per (company, end) before the join, so the join
    never multiplies rows; several revenue filings per period end remain.
    """
    is_anchor = F.col("metric") == ANCHOR_METRIC
    revenue = fallback.where(is_anchor).select(
        "cik",
        "end",
        "accn",
        "start",
        F.col("val").alias("revenue"),
        "fy",
        "fp",
        "form",
        "filed",
        "frame",
    )
    others = (
        fallback.where(~is_anchor)
        .groupBy("cik", "end")
        .agg(
            *[
                F.min_by(
                    F.when(F.col("metric") == m, F.col("val")),
                    F.when(F.col("metric") == m, F.col("accn")),
                ).alias(m)
                for m in other_metrics
            ]
        )
    )
    return revenue.join(others, ["cik", "end"], "left").select(
        "cik",
        "end",
        "accn",
        "start",
        "revenue",
        "fy",
        "fp",
        "form",
        "filed",
        "frame",
        *other_metrics,
    )


def attach_company(widened: DataFrame, roster: DataFrame) -> DataFrame:
    """Restrict to roster companies and add company name, ticker, ordinal and text CIK.

    A company listed under two roster tickers yields two rows per widened row.
    """
    r = roster.select(
        F.col("cik_str").alias("_cik_text"),
        "ticker",
        F.col("title").alias("company_name"),
        "ordinal",
    )
    joined = widened.withColumn("_cik_text", pad_identifier("cik")).join(r, "_cik_text")
    rest = [c for c in widened.columns if c != "cik"]
    return joined.select(
        F.col("_cik_text").alias("cik"), "ticker", "ordinal", "company_name", *rest
    )


def annual_duration_filter(df: DataFrame, lo: int = 330, hi: int = 400) -> DataFrame:
    """Rows whose period lasts ``lo`` to ``hi`` days inclusive, with ``days`` added."""
    return df.withColumn("days", duration_days("start", "end")).where(
        F.col("days").between(lo, hi)
    )


def impute_intangibles(df: DataFrame) -> DataFrame:
    """Fill missing intangibles excluding goodwill as including-goodwill minus goodwill."""
    return df.withColumn(
        "intangibleassetsnetexcludinggoodwill",
        F.coalesce(
            F.col("intangibleassetsnetexcludinggoodwill"),
            F.col("intangibleassetsnetincludinggoodwill") - F.col("goodwill"),
        ),
    )


def complete_metric_rows(df: DataFrame, required: tuple[str, ...] = REQUIRED_METRICS) -> DataFrame:
    """Rows carrying every required metric; zero values are kept."""
    return df.dropna(subset=list(required))


def dedup_firm_period(df: DataFrame) -> DataFrame:
    """One row per company and period end: first roster entry, then smallest filing number."""
    payload = F.struct(*[F.col(c) for c in ANNUAL_PANEL_COLUMNS if c not in ("cik", "end")])
    order = F.struct(F.col("ordinal"), F.col("accn"))
    return (
        df.groupBy("cik", "end")
        .agg(F.min_by(payload, order).alias("_row"))
        .select(*[F.col(f"_row.{c}") if c not in ("cik", "end") else F.col(c) for c in ANNUAL_PANEL_COLUMNS])
    )


def companies_without_revenue(roster: DataFrame, fallback: DataFrame) -> DataFrame:
    """Roster companies with no revenue row after tag and form resolution.

    Includes companies with no fact series at all; the name is the title of the
    company's first roster entry.
    """
    companies = roster.groupBy(F.col("cik_str").alias("cik")).agg(
        F.min_by("title", "ordinal").alias("company_name")
    )
    with_revenue = (
        fallback.where(F.col("metric") == ANCHOR_METRIC)
        .select(pad_identifier("cik").alias("cik"))
        .distinct()
    )
    return companies.join(with_revenue, "cik", "left_anti")
