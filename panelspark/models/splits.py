"""Time-ordered validation splits: expanding year folds, walk-forward schedules, rolling origins.

Splits are described by their bounds, which are model-sized (a few numbers per
fold) and live on the driver; rows are assigned to folds by comparing their
period with those bounds inside Spark.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Fold:
    """Training years ``train_first..train_last``, validated on ``valid_year``."""

    fold: int
    train_first: int
    train_last: int
    valid_year: int


def distinct_periods(df: DataFrame, period: str = "year") -> list[int]:
    """Sorted distinct periods of a frame (a short list: one value per year)."""
    return sorted(r[0] for r in df.select(period).distinct().collect() if r[0] is not None)


def expanding_folds(years: list[int], n_splits: int = 5, test_size: int = 1) -> list[Fold]:
    """Each of the last ``n_splits`` years validates once, trained on all earlier years."""
    years = sorted(set(years))
    if len(years) < n_splits * test_size + 1:
        raise ValueError(
            f"expanding folds need at least {n_splits * test_size + 1} distinct years, got {len(years)}"
        )
    folds = []
    for i in range(n_splits):
        start = len(years) - (n_splits - i) * test_size
        folds.append(Fold(i + 1, years[0], years[start - 1], years[start]))
    return folds


def fold_table(spark, folds: list[Fold]) -> DataFrame:
    schema = T.StructType(
        [T.StructField(n, T.IntegerType(), False) for n in ("fold", "train_first", "train_last", "valid_year")]
    )
    return spark.createDataFrame([(f.fold, f.train_first, f.train_last, f.valid_year) for f in folds], schema)


def expanding_year_folds(df: DataFrame, period: str = "year", n_splits: int = 5,
                         test_size: int = 1) -> DataFrame:
    """Fold bounds with training and validation row counts."""
    folds = expanding_folds(distinct_periods(df, period), n_splits, test_size)
    per_year = df.groupBy(F.col(period).alias("_y")).agg(F.count(F.lit(1)).alias("_n"))
    bounds = fold_table(df.sparkSession, folds)
    y = F.col("_y")
    counted = per_year.join(F.broadcast(bounds), (y >= F.col("train_first")) & (y <= F.col("valid_year")))
    return counted.groupBy("fold", "train_first", "train_last", "valid_year").agg(
        F.sum(F.when(y <= F.col("train_last"), F.col("_n")).otherwise(0)).alias("n_train"),
        F.sum(F.when(y == F.col("valid_year"), F.col("_n")).otherwise(0)).alias("n_valid"),
    )


def backtest_schedule(df: DataFrame, after: int = 2021, period: str = "year",
                      label: str = "target_next_year") -> DataFrame:
    """For each period after ``after``: train on all earlier periods, test on that one."""
    per_year = df.groupBy(F.col(period).alias("_y")).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col(label) == 1).alias("_pos")
    )
    tests = per_year.where(F.col("_y") > after).select(
        F.col("_y").alias("test_year"), F.col("_n").alias("n_test"), F.col("_pos").alias("n_test_positive")
    )
    earlier = per_year.select(F.col("_y").alias("_ty"), F.col("_n").alias("_tn"))
    joined = tests.join(F.broadcast(earlier), F.col("_ty") < F.col("test_year"), "left")
    return joined.groupBy("test_year", "n_test", "n_test_positive").agg(
        F.min("_ty").cast("int").alias("first_train_year"),
        F.max("_ty").cast("int").alias("last_train_year"),
        F.coalesce(F.sum("_tn"), F.lit(0)).cast("bigint").alias("n_train"),
    ).select("test_year", "first_train_year", "last_train_year", "n_train", "n_test", "n_test_positive")


def share_floor(n: int, share: float) -> int:
    """``floor(share * n)`` in exact decimal arithmetic (0.6 * 15 is 9, never 8.999...)."""
    return math.floor(Fraction(str(share)) * n)
