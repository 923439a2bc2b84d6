"""Where the panel's figures come from: their source observations, and figures that were restated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions import pad_identifier, safe_ratio
from panelspark.operators import facts as fx
from panelspark.plans.filings import fallback_facts, resolved_facts, roster_frame, roster_series
from panelspark.session import materialize
from panelspark.sources.tables import Tables

_SOURCE = ("tag", "accn", "form", "filed", "val")


def restated_facts(annual: DataFrame) -> DataFrame:
    """Facts whose last reported value differs from the first.

    ``annual`` holds observations of annual forms. A fact is one company, tag and
    period; a null start, as balance-sheet figures have it, is a period start of its
    own. Observations without value, period end or filing date don't count.
    """
    row = F.struct("taxonomy", "unit", "val", "filed", "accn")
    order = F.struct("filed", "accn", "pos")
    ends = (
        annual.dropna(subset=["val", "end", "filed"])
        .groupBy("cik", "tag", "start", "end")
        .agg(F.min_by(row, order).alias("first"), F.max_by(row, order).alias("last"))
        .where("first.val <> last.val")
    )
    return ends.select(
        "cik", "tag", "start", "end", "first.taxonomy", "first.unit",
        *[F.col(f"{side}.{name}").alias(f"{side}_{name}") for side in ("first", "last") for name in ("val", "filed", "accn")],
        safe_ratio(F.col("last.val") - F.col("first.val"), F.abs("first.val")).alias("change"),
    )


def run_restated_facts(spark: SparkSession, root: str) -> DataFrame:
    return restated_facts(fx.annual_form_facts(resolved_facts(Tables(spark, root))))


def value_lineage(panel: DataFrame, fallback: DataFrame, chosen: DataFrame) -> DataFrame:
    """One row per metric value of the annual ``panel``, with the observation that supplied it.

    ``fallback`` holds the merged facts that the panel was made of, and ``chosen`` the
    taxonomy and unit of each company's tag. Revenue comes from the panel row's own
    filing, any other metric from its smallest filing number. A value without such an
    observation was computed from other metrics.
    """
    metrics = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("val")) for m in fx.METRICS])
    values = panel.select("cik", "end", F.explode(metrics).alias("_m")).select("cik", "end", "_m.*").where("val is not null")
    own = panel.select("cik", "end", F.col("accn").alias("_own"))
    facts = fallback.withColumn("_number", F.col("cik")).withColumn("cik", pad_identifier("cik")).join(own, ["cik", "end"])
    is_revenue = F.col("metric") == fx.ANCHOR_METRIC
    usable = facts.where((is_revenue & F.col("accn").eqNullSafe(F.col("_own"))) | (~is_revenue & F.col("accn").isNotNull()))
    sources = (
        usable.groupBy("cik", "end", "metric", "_number")
        .agg(F.min_by(F.struct(*_SOURCE), F.coalesce("accn", F.lit(""))).alias("_s"))
        .where("_s.val is not null")
        .select("cik", "end", "metric", "_number", "_s.tag", "_s.accn", "_s.form", "_s.filed")
        .join(chosen.withColumnRenamed("cik", "_number"), ["_number", "tag"])
    )
    return values.join(sources, ["cik", "end", "metric"], "left").select(
        "cik", "end", "metric", "val", F.col("tag").isNull().alias("computed"),
        "tag", "taxonomy", "unit", "accn", "form", "filed",
    )


def run_panel_value_lineage(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    roster = materialize(roster_frame(t))
    series = roster_series(t, roster)
    fallback = materialize(fallback_facts(t, series))
    rows = fx.annual_duration_filter(fx.attach_company(fx.widen_on_revenue(fallback), roster))
    panel = materialize(fx.dedup_firm_period(fx.complete_metric_rows(fx.impute_intangibles(rows))))
    chosen = fx.choose_series(series, t.tag_dictionary).select("cik", "tag", "taxonomy", "unit").distinct()
    return value_lineage(panel, fallback, chosen)
