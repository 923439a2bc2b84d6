"""Figures of the last twelve months at each quarter end."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions import duration_days, safe_ratio
from panelspark.operators.facts import ANNUAL_FORMS
from panelspark.plans.filings import resolved_facts
from panelspark.session import materialize
from panelspark.sources.tables import Tables

PERIODIC_FORMS = (*ANNUAL_FORMS, "10-Q", "10-Q/A")
FLOW_METRICS = ("revenue", "operatingincomeloss", "researchanddevelopmentexpense", "capitalexpenditures")


def trailing_values(facts: DataFrame) -> DataFrame:
    """Per company, tag and date the value of the year that ends there: cik, tag, end, val.

    An annual figure ending at the date is taken as it is. Otherwise the year is put
    together from the current period, the annual figure before it, and the same period
    of that earlier year, which is subtracted. Of several choices the longest periods
    win, then the earlier period that is most like the current one in length.
    """
    latest = F.max_by("val", F.struct("filed", "accn", "pos")).alias("val")
    periods = facts.dropna(subset=["start", "end", "filed", "val"]).groupBy("cik", "tag", "start", "end").agg(latest)
    periods = materialize(periods.withColumn("days", duration_days("start", "end")))
    is_annual = F.col("days").between(330, 400)

    def named(rows: DataFrame, side: str) -> DataFrame:
        return rows.select("cik", "tag", *[F.col(name).alias(f"{side}_{name}") for name in ("start", "end", "val", "days")])

    annual = named(periods.where(is_annual), "annual")
    current = named(periods.where("days < 330"), "current").withColumn("annual_end", F.date_sub("current_start", 1))
    earlier = named(periods.where(~is_annual), "earlier").withColumnRenamed("earlier_start", "annual_start")
    gap = F.abs(F.col("earlier_days") - F.col("current_days"))
    built = current.join(annual, ["cik", "tag", "annual_end"]).join(earlier, ["cik", "tag", "annual_start"]).where(gap <= 10)
    built = built.select(
        "cik", "tag", F.col("current_end").alias("end"), (F.col("current_val") + F.col("annual_val") - F.col("earlier_val")).alias("val"),
        F.array(F.lit(1), -F.col("current_days"), -F.col("annual_days"), gap, "earlier_days").alias("place"),
    )
    whole = annual.select("cik", "tag", F.col("annual_end").alias("end"), F.col("annual_val").alias("val"), F.array(F.lit(0), -F.col("annual_days")).alias("place"))
    return whole.unionByName(built).groupBy("cik", "tag", "end").agg(F.min_by("val", "place").alias("val"))


def trailing_year_panel(facts: DataFrame, tag_dictionary: DataFrame) -> DataFrame:
    """One row per company and date with revenue over the year ending there, beside the other flows and the EBIT margin.

    ``facts`` holds observations of annual and quarterly reports. Of a metric's tags the last in the dictionary wins.
    """
    tags = tag_dictionary.select("metric", "tag", "tag_rank").distinct()
    values = trailing_values(facts).join(tags, "tag")

    def own(metric: str, name: str):
        return F.when(F.col("metric") == metric, F.col(name))

    wide = values.groupBy("cik", "end").agg(*[F.max_by(own(m, "val"), own(m, "tag_rank")).alias(m) for m in FLOW_METRICS])
    return wide.where("revenue is not null").withColumn("ebit_margin", safe_ratio("operatingincomeloss", "revenue"))


def run_trailing_year_panel(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    t.tag_dictionary = t.tag_dictionary.where(F.col("metric").isin(*FLOW_METRICS))
    facts = resolved_facts(t).where(F.col("form").isin(*PERIODIC_FORMS))
    return trailing_year_panel(facts, t.tag_dictionary)
