"""Data-quality and descriptive reports over panels.

Every report is one aggregation (partial aggregates combine across
partitions), and wide single-row results are turned into long tables with an
``explode`` of a short literal-sized array, never by collecting to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.operators.ranks import exact_quantiles


def _long(one_row: DataFrame, items: list) -> DataFrame:
    """Explode a list of struct expressions over a single-row frame."""
    return one_row.select(F.explode(F.array(*items)).alias("_r")).select("_r.*")


def null_profile(df: DataFrame) -> DataFrame:
    """Missing values per column: ``(column_name, n_null, n_rows)``."""
    aggs = [F.count_if(F.col(f"`{c}`").isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)]
    one = df.agg(F.count(F.lit(1)).alias("_rows"), *aggs)
    items = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"_n{i}").alias("n_null"),
            F.col("_rows").alias("n_rows"),
        )
        for i, c in enumerate(df.columns)
    ]
    return _long(one, items)


def key_counts(df: DataFrame, keys: list[str]) -> DataFrame:
    """Row count beside the exact count of distinct values of each key column."""
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_distinct(k).alias(f"n_distinct_{k}") for k in keys],
    )


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """Distinct values of one column with their row counts."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias("n_rows"))


def summary_stats(df: DataFrame, cols: list[str]) -> DataFrame:
    """Count, missing, min, exact quartiles, mean, sample deviation and max per column."""
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c)
        aggs += [
            F.count(x).alias(f"n{i}"),
            F.count_if(x.isNull()).alias(f"z{i}"),
            F.min(x).alias(f"min{i}"),
            F.avg(x).alias(f"mean{i}"),
            F.stddev_samp(x).alias(f"sd{i}"),
            F.max(x).alias(f"max{i}"),
        ]
    one = df.agg(*aggs)
    long = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in cols])).alias("_v"))
    quartiles = exact_quantiles(long.select("_v.*"), "value", (0.25, 0.5, 0.75), ["column"])
    own = [F.max(F.when(F.col("column") == c, F.col("quantiles"))).alias(f"q{i}") for i, c in enumerate(cols)]
    one = one.join(quartiles.agg(*own), F.lit(True))
    items = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"n{i}").alias("n"),
            F.col(f"z{i}").alias("n_null"),
            F.col(f"min{i}").cast("double").alias("min"),
            F.col(f"q{i}")[0].alias("q1"),
            F.col(f"q{i}")[1].alias("median"),
            F.col(f"q{i}")[2].alias("q3"),
            F.col(f"mean{i}").alias("mean"),
            F.when(F.col(f"n{i}") >= 2, F.col(f"sd{i}")).alias("sd"),
            F.col(f"max{i}").cast("double").alias("max"),
        )
        for i, c in enumerate(cols)
    ]
    return _long(one, items)


def iqr_outliers(df: DataFrame, col: str, k: float = 1.5) -> DataFrame:
    """Rows strictly outside the quartile fences ``q1 - k*IQR`` and ``q3 + k*IQR``.

    Quartiles are exact over all non-null values; nulls are never reported.
    """
    q = exact_quantiles(df, col, (0.25, 0.75)).withColumnRenamed("quantiles", "_q")
    fences = q.select(
        F.lit(1).alias("_one"),
        (F.col("_q")[0] - k * (F.col("_q")[1] - F.col("_q")[0])).alias("_lo"),
        (F.col("_q")[1] + k * (F.col("_q")[1] - F.col("_q")[0])).alias("_hi"),
    )
    joined = df.withColumn("_one", F.lit(1)).join(F.broadcast(fences), "_one")
    x = F.col(col)
    return joined.where((x < F.col("_lo")) | (x > F.col("_hi"))).drop("_one", "_lo", "_hi")


def class_balance(
    df: DataFrame, label: str = "target_next_year", period: str = "year", cut: int = 2021
) -> DataFrame:
    """Label counts and shares overall ('all') and in the training and test split."""
    split = F.when(F.col(period) <= cut, "train").otherwise("test")
    by_split = df.groupBy(split.alias("split"), F.col(label).alias("label")).agg(
        F.count(F.lit(1)).alias("n")
    )
    overall = by_split.groupBy(F.lit("all").alias("split"), "label").agg(F.sum("n").alias("n"))
    counts = overall.unionByName(by_split)
    totals = counts.groupBy("split").agg(F.sum("n").alias("_total"))
    return counts.join(totals, "split").select(
        "split",
        F.col("label").cast("int").alias("label"),
        F.col("n").cast("bigint").alias("n"),
        (F.col("n") / F.col("_total")).alias("rate"),
    )


def attrition_audit(before: DataFrame, after: DataFrame, entity: str = "ticker") -> DataFrame:
    """Rows lost between two stages beside the number of entities they should equal."""
    b = before.agg(
        F.count(F.lit(1)).alias("rows_before"), F.count_distinct(entity).alias("n_tickers")
    ).withColumn("_one", F.lit(1))
    a = after.agg(F.count(F.lit(1)).alias("rows_after")).withColumn("_one", F.lit(1))
    return b.join(a, "_one").select(
        "rows_before",
        "rows_after",
        (F.col("rows_before") - F.col("rows_after")).alias("rows_lost"),
        "n_tickers",
    )


def threshold_histogram(
    df: DataFrame, col: str = "ebit_margin_w", threshold: str = "threshold_80th", bins: int = 30
) -> DataFrame:
    """Counts in ``bins`` equal-width bins from min to max, split at the threshold.

    The maximum falls in the last bin; when min equals max every value is in
    bin 1. Only non-empty ``(bin, above)`` cells are returned, with their edges.
    """
    values = df.where(F.col(col).isNotNull())
    rng = values.agg(F.min(col).alias("_min"), F.max(col).alias("_max")).withColumn(
        "_one", F.lit(1)
    )
    joined = values.withColumn("_one", F.lit(1)).join(F.broadcast(rng), "_one")
    lo, hi, x = F.col("_min"), F.col("_max"), F.col(col)
    width = (hi - lo) / bins
    raw = F.floor(bins * (x - lo) / (hi - lo)).cast("int") + 1
    bin_no = F.when(hi == lo, 1).otherwise(F.least(raw, F.lit(bins)))
    binned = joined.select(
        bin_no.alias("bin"),
        (x >= F.col(threshold)).alias("above"),
        lo.alias("_min"),
        width.alias("_width"),
    )
    return binned.groupBy("bin", "above", "_min", "_width").agg(F.count(F.lit(1)).alias("n")).select(
        "bin",
        "above",
        (F.col("_min") + (F.col("bin") - 1) * F.col("_width")).alias("bin_lo"),
        (F.col("_min") + F.col("bin") * F.col("_width")).alias("bin_hi"),
        "n",
    )


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson correlations of every ordered pair of ``cols``, in long form.

    Each pair is ``covar_samp / (sd_a * sd_b)``; a constant column gives null,
    and the diagonal is exactly 1 otherwise.
    """
    aggs = [F.stddev_samp(c).alias(f"_sd{i}") for i, c in enumerate(cols)]
    for i in range(len(cols)):
        for j in range(i + 1, len(cols)):
            aggs.append(F.covar_samp(cols[i], cols[j]).alias(f"_cv{i}_{j}"))
    one = df.agg(*aggs)
    items = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            sd_a, sd_b = F.col(f"_sd{i}"), F.col(f"_sd{j}")
            usable = (sd_a > 0) & (sd_b > 0)
            if i == j:
                value = F.when(usable, F.lit(1.0))
            else:
                cv = F.col(f"_cv{min(i, j)}_{max(i, j)}")
                value = F.when(usable, cv / (sd_a * sd_b))
            items.append(
                F.struct(F.lit(a).alias("var_a"), F.lit(b).alias("var_b"), value.alias("corr"))
            )
    return _long(one, items)
