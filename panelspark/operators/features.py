"""Firm-year features: ratios, growth, one row per year, winsorizing, labels and targets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark.operators.ranks import exact_quantiles, sketched_quantiles

from panelspark.functions import fiscal_year, log_size, safe_ratio

# Ratio name -> (numerator, denominator), computed on each annual row.
RATIOS = {
    "ebit_margin": ("operatingincomeloss", "revenue"),
    "rnd_per_revenue": ("researchanddevelopmentexpense", "revenue"),
    "capex_margin": ("capitalexpenditures", "revenue"),
    "capex_per_assets": ("capitalexpenditures", "assets"),
    "asset_turnover": ("revenue", "assets"),
    "intangible_intensity": ("intangibleassetsnetincludinggoodwill", "assets"),
    "current_asset_ratio": ("assetscurrent", "assets"),
}

# The eight ratios that are winsorized, in output order.
WINSORIZED = (
    "ebit_margin",
    "asset_turnover",
    "rnd_per_revenue",
    "capex_margin",
    "capex_per_assets",
    "intangible_intensity",
    "revenue_growth",
    "current_asset_ratio",
)

ENTITY = "ticker"
PERIOD = "year"


def financial_ratios(panel: DataFrame) -> DataFrame:
    """Add year, date, size_log, recomputed total intangibles and seven ratios.

    Total intangibles are recomputed as goodwill plus intangibles excluding
    goodwill. A ratio is null when its numerator or denominator is null or the
    denominator is zero; size_log is null for assets at or below zero.
    """
    with_total = panel.withColumn(
        "intangibleassetsnetincludinggoodwill",
        F.col("goodwill") + F.col("intangibleassetsnetexcludinggoodwill"),
    )
    return with_total.withColumns(
        {
            "year": fiscal_year("end"),
            "date": F.col("end"),
            **{name: safe_ratio(num, den) for name, (num, den) in RATIOS.items()},
            "size_log": log_size("assets"),
        }
    )


def period_growth(
    df: DataFrame, col: str = "revenue", entity: str = ENTITY, order: str = "end",
    out: str = "revenue_growth", consecutive: bool = False,
) -> DataFrame:
    """Relative change from the entity's previous row by ``order``.

    The previous row is the immediately preceding one whatever the gap, unless
    ``consecutive`` is set, in which case a gap of more than one calendar year
    gives null. Null for the first row and for a null or zero base.
    """
    w = Window.partitionBy(entity).orderBy(order)
    prev = F.lag(col).over(w)
    growth = safe_ratio(F.col(col) - prev, prev)
    if consecutive:
        prev_year = F.year(F.lag(order).over(w))
        growth = F.when(F.year(order) - prev_year == 1, growth)
    return df.withColumn(out, growth)


def revenue_growth(df: DataFrame) -> DataFrame:
    """Revenue growth per ticker ordered by period end, before one row per year is kept."""
    return period_growth(df)


def latest_per_period(
    df: DataFrame, keys: tuple[str, ...] = (ENTITY, PERIOD), order: str = "end"
) -> DataFrame:
    """Rows carrying the latest ``order`` value of their group; ties are all kept."""
    w = Window.partitionBy(*keys)
    return (
        df.withColumn("_latest", F.max(order).over(w))
        .where(F.col(order) == F.col("_latest"))
        .drop("_latest")
    )


def quantile_bounds(
    df: DataFrame, cols: tuple[str, ...], probs: tuple[float, float] = (0.01, 0.99), approximate: bool = False
) -> DataFrame:
    """One row of lower and upper quantiles per column, over all rows, all columns in one pass."""
    long = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in cols])).alias("_v"))
    quantiles = sketched_quantiles if approximate else exact_quantiles
    found = quantiles(long.select("_v.*"), "value", probs, ["column"])
    own = {c: F.max(F.when(F.col("column") == c, F.col("quantiles"))) for c in cols}
    return found.agg(*[own[c][i].alias(f"_{side}_{c}") for c in cols for i, side in enumerate(("lo", "hi"))])


def winsorize(
    df: DataFrame,
    cols: tuple[str, ...] = WINSORIZED,
    probs: tuple[float, float] = (0.01, 0.99),
    fit_on: str | None = None,
    approximate: bool = False,
    suffix: str = "_w",
) -> DataFrame:
    """Clip each column to quantiles pooled over all rows, as ``<col>_w``.

    ``fit_on`` is an optional SQL predicate choosing the rows the bounds come
    from (by default every row, test years included). Null stays null. The
    bounds form a single row that is broadcast and joined on a constant key.
    """
    fit = df.where(fit_on) if fit_on else df
    bounds = quantile_bounds(fit, cols, probs, approximate).withColumn("_one", F.lit(1))
    joined = df.withColumn("_one", F.lit(1)).join(F.broadcast(bounds), "_one")
    clipped = {}
    for c in cols:
        x, lo, hi = F.col(c), F.col(f"_lo_{c}"), F.col(f"_hi_{c}")
        clipped[f"{c}{suffix}"] = F.when(x < lo, lo).when(x > hi, hi).otherwise(x)
    return joined.withColumns(clipped).drop("_one", *[f"_lo_{c}" for c in cols], *[f"_hi_{c}" for c in cols])


def label_top_quantile(
    df: DataFrame,
    col: str = "ebit_margin_w",
    by: str = PERIOD,
    q: float = 0.8,
    threshold_col: str = "threshold_80th",
    label_col: str = "is_overperformer",
    approximate: bool = False,
) -> DataFrame:
    """Per-``by`` ``q`` quantile of ``col``; rows at or above it are labelled 1.

    Rows with a null value get a null label. The per-period thresholds are one
    row per period, joined back by period.
    """
    quantiles = sketched_quantiles if approximate else exact_quantiles
    thresholds = quantiles(df, col, [q], [by]).select(by, F.col("quantiles")[0].alias(threshold_col))
    joined = df.join(thresholds, by, "left")
    x, t = F.col(col), F.col(threshold_col)
    return joined.withColumn(
        label_col, F.when(x.isNull(), None).when(x >= t, 1).otherwise(0).cast("int")
    )


def next_period_targets(
    df: DataFrame,
    entity: str = ENTITY,
    period: str = PERIOD,
    label_col: str = "is_overperformer",
    value_col: str = "ebit_margin_w",
    consecutive: bool = False,
) -> DataFrame:
    """Give each row the next row's label and value; drop rows without a next label.

    "Next" is the entity's next row by period (then end), even across missing
    years, unless ``consecutive`` requires the next row to be exactly one
    period later.
    """
    w = Window.partitionBy(entity).orderBy(period, "end")
    target = F.lead(label_col).over(w)
    pred = F.lead(value_col).over(w)
    if consecutive:
        gap_ok = F.lead(period).over(w) - F.col(period) == 1
        target = F.when(gap_ok, target)
        pred = F.when(gap_ok, pred)
    return (
        df.withColumn("target_next_year", target.cast("int"))
        .withColumn("ebit_margin_pred", pred)
        .where(F.col("target_next_year").isNotNull())
    )


# Columns of the labelled panel, in order.
LABELLED_PANEL_COLUMNS = (
    "ticker",
    "year",
    "date",
    "cik",
    "company_name",
    "start",
    "end",
    "filed",
    "days",
    "revenue",
    "researchanddevelopmentexpense",
    "assets",
    "assetscurrent",
    "goodwill",
    "intangibleassetsnetexcludinggoodwill",
    "intangibleassetsnetincludinggoodwill",
    "operatingincomeloss",
    "capitalexpenditures",
    "size_log",
    "ebit_margin_w",
    "asset_turnover_w",
    "rnd_per_revenue_w",
    "capex_margin_w",
    "capex_per_assets_w",
    "intangible_intensity_w",
    "revenue_growth_w",
    "current_asset_ratio_w",
    "threshold_80th",
    "is_overperformer",
    "target_next_year",
    "ebit_margin_pred",
)


def labelled_panel(annual_panel: DataFrame, approximate: bool = False) -> DataFrame:
    """The whole feature chain from the annual panel to the labelled firm-year panel."""
    labelled = (
        annual_panel.transform(financial_ratios)
        .transform(revenue_growth)
        .transform(latest_per_period)
        .transform(lambda d: winsorize(d, approximate=approximate))
        .transform(lambda d: label_top_quantile(d, approximate=approximate))
        .transform(next_period_targets)
    )
    return labelled.select(*LABELLED_PANEL_COLUMNS)
