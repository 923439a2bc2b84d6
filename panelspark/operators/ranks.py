"""Positions of rows in a global order, without sorting everything in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.session import materialize


def add_global_rank(df: DataFrame, *order: str, rank: str = "rank") -> DataFrame:
    """Number the rows from 1 in ascending ``order``.

    Rows are dealt out by ranges of the order, numbered within their range, and
    moved up by the size of the ranges before it. End ``order`` with a unique
    column: rows that are equal in it cannot be split between tasks.
    """
    ranged = materialize(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    sizes = ranged.groupBy("_range").agg(F.count("*").alias("_size"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"))
    own = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    ranked = ranged.withColumn("_own", own).join(sizes, "_range")
    return ranked.withColumn(rank, F.col("_before") + F.col("_own")).drop("_range", "_before", "_own")


def _between(low: Column, high: Column, place: Column) -> Column:
    """Linear interpolation between the values at the places around ``place``."""
    return F.when(low == high, low).otherwise((F.ceil(place) - place) * low + (place - F.floor(place)) * high)


#: Half the width, as a share of the rows, of the range in which each quantile is looked for first.
_MARGIN = 0.01


def _narrowed(rows: DataFrame, probs: Sequence[float]) -> tuple[DataFrame, DataFrame]:
    """Cut each group's values into slices; return the rows with their slice, and each slice's size.

    A sketch proposes the cuts, closely around each quantile.
    """
    around = sorted({edge for p in probs for edge in (p - _MARGIN, p + _MARGIN) if 0 < edge < 1})
    # Sketches are random, so the cuts are stored: all later passes must see the same ones.
    edges = materialize(sketched_quantiles(rows.filter(~F.isnan("_value")), "_value", around, ["_group"]))
    above = [F.coalesce((F.col("_value") >= F.get("quantiles", F.lit(i))).cast("int"), F.lit(0)) for i in range(len(around))]
    rows = rows.join(edges, "_group", "left").select("_group", "_value", sum(above, F.lit(0)).alias("_slice"))
    return rows, materialize(rows.groupBy("_group", "_slice").agg(F.count("*").alias("_size")))


def exact_quantiles(
    values: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = (), narrow_from: int = 1_000_000
) -> DataFrame:
    """Per group ``by``, the quantiles of the non-null ``value`` as an array ``quantiles``.

    A quantile interpolates linearly between its two neighbouring order
    statistics, which are found by their global rank. From ``narrow_from`` rows on,
    counting first shows which narrow slices of the values hold them, and only those
    are put in order: a few hundredths of a large group. The result is the same, and
    no task holds all values of a group. Without rows there is no result row for the
    group.
    """
    group = F.struct(F.lit(0).alias("_all"), *by).alias("_group")
    rows = materialize(values.select(group, F.col(value).cast("double").alias("_value")).filter("_value is not null"))
    large = rows.count() >= narrow_from
    if large:
        rows, sizes = _narrowed(rows, probs)
    else:
        rows = rows.withColumn("_slice", F.lit(0))
        sizes = rows.groupBy("_group", "_slice").agg(F.count("*").alias("_size"))
    whole = Window.partitionBy("_group")
    before = F.sum("_size").over(whole.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1))
    slices = sizes.withColumns({"_n": F.sum("_size").over(whole), "_before": F.coalesce(before, F.lit(0))})
    place = [F.lit(p) * (F.col("_n") - 1) for p in probs]
    wanted = F.array(*[side(at).cast("long") for at in place for side in (F.floor, F.ceil)])
    slices = slices.filter(F.exists(wanted, lambda rank: (rank >= F.col("_before")) & (rank < F.col("_before") + F.col("_size"))))

    on = ["_group", "_slice"]
    if large:
        rows = rows.join(slices.select(*on), on)
    ranked = add_global_rank(rows.withColumn("_tie", F.monotonically_increasing_id()), *on, "_value", "_tie")
    first = ranked.groupBy(*on).agg(F.min("rank").alias("_first"))
    own = F.col("rank") - F.col("_first") + F.col("_before")
    sides = [
        F.max(F.when(own == side(at), F.col("_value"))).alias(f"_{name}{i}")
        for i, at in enumerate(place)
        for name, side in (("low", F.floor), ("high", F.ceil))
    ]
    found = ranked.join(slices.join(first, on), on).groupBy("_group", "_n").agg(*sides)
    quantiles = F.array(*[_between(F.col(f"_low{i}"), F.col(f"_high{i}"), at) for i, at in enumerate(place)])
    return found.select(*[F.col("_group")[name].alias(name) for name in by], quantiles.alias("quantiles"))


def sketched_quantiles(values: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = (), size: int = 1600) -> DataFrame:
    """As ``exact_quantiles``, from one mergeable sketch per group.

    Groups of up to about a thousand values are exact; beyond that the rank error
    stays well below one hundredth of the group. The sketch is read at 2,000 even
    steps, because it takes constant ranks only.
    """
    x = F.col(value).cast("double")
    sketches = values.filter(x.isNotNull()).groupBy(*by).agg(F.kll_sketch_agg_double(x, size).alias("_sketch"), F.count(x).alias("_n"))
    steps = F.lit([step / 2000 for step in range(2001)])
    sketches = sketches.withColumn("_read", F.kll_sketch_get_quantile_double("_sketch", steps))
    place = [F.lit(p) * (F.col("_n") - 1) for p in probs]

    def at(position: Column) -> Column:
        return F.get("_read", F.round((position + 0.5) / F.col("_n") * 2000).cast("int"))

    return sketches.select(*by, F.array(*[_between(at(F.floor(p)), at(F.ceil(p)), p) for p in place]).alias("quantiles"))
