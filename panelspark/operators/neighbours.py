"""The closest rows of each row within its group, exactly, without one task holding a whole group."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark.operators.ranks import add_global_rank
from panelspark.session import materialize

BLOCK_ROWS = 2048
SLICE_ROWS = 128


def _closest(asking: pa.Table, held: pa.Table, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places in ``asking`` and ``held`` of up to ``k`` closest other rows each, and their distances; ties to the smaller key."""
    held_keys, own_keys = held["key"].to_numpy(), asking["key"].to_numpy()
    by_key = np.argsort(held_keys, kind="stable")
    points, own = (np.stack(table["point"].to_numpy()) for table in (held.take(by_key), asking))
    rows, places, distances = [], [], []
    for first in range(0, len(own), SLICE_ROWS):
        part = own[first : first + SLICE_ROWS]
        apart = np.sqrt(((part[:, None] - points) ** 2).sum(-1))
        apart[own_keys[first : first + SLICE_ROWS, None] == held_keys[by_key]] = np.inf
        order = np.argsort(apart, axis=1, kind="stable")[:, :k]
        found = np.take_along_axis(apart, order, 1)
        row, place = np.nonzero(np.isfinite(found))
        rows.append(row + first)
        places.append(by_key[order[row, place]])
        distances.append(found[row, place])
    return np.concatenate(rows), np.concatenate(places), np.concatenate(distances)


def closest_rows(rows: DataFrame, k: int = 10, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``k`` closest other rows of the same group for each of ``rows`` (group, key, point).

    Keys are unique in their group and points have no nulls. Returns group, key, peer,
    distance (Euclidean) and rank, ties in favour of the smaller peer.

    Each group is cut into blocks along its points' first coordinate. The closest rows
    of the own block bound how far away better ones can be, so a row visits only the
    blocks whose range of that coordinate is near enough.
    """
    kinds = {field.name: field.dataType.simpleString() for field in rows.schema}
    schema = f"group {kinds['group']}, key {kinds['key']}, peer {kinds['key']}, distance double"
    ranked = add_global_rank(rows.withColumn("x", F.get("point", F.lit(0))), "group", "x", "key")
    firsts = ranked.groupBy("group").agg(F.min("rank").alias("first"))
    dealt = materialize(
        ranked.join(firsts, "group").withColumn("block", F.floor((F.col("rank") - F.col("first")) / block_rows).cast("int")).drop("first", "rank")
    )

    def compare(key: tuple[pa.Scalar, ...], asking: pa.Table, held: pa.Table) -> pa.Table:
        if not len(asking) or not len(held):
            return pa.table({name: pa.array([], kind) for name, kind in zip(names, types(asking), strict=True)})
        own, peers, distances = _closest(asking, held, k)
        asked = asking.take(own)
        columns = [asked["group"], asked["key"], held["key"].take(peers), pa.array(distances)]
        return pa.table(dict(zip(names, columns, strict=True)))

    names = ["group", "key", "peer", "distance"]

    def types(table: pa.Table) -> list[pa.DataType]:
        key = table.schema.field("key").type
        return [table.schema.field("group").type, key, key, pa.float64()]

    def within(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        return compare(key, block, block)

    near = materialize(dealt.groupBy("group", "block").applyInArrow(within, schema))
    bounds = near.groupBy("group", "key").agg(F.when(F.count("*") == k, F.max("distance")).alias("reach"))
    ranges = dealt.groupBy("group", "block").agg(F.min("x").alias("low"), F.max("x").alias("high"))
    ranges = ranges.groupBy("group").agg(F.collect_list(F.struct("block", "low", "high")).alias("ranges"))
    reach = F.coalesce("reach", F.lit(float("inf")))
    others = F.filter("ranges", lambda other: (
        (other.block != F.col("block")) & (other.low - F.col("x") <= reach) & (F.col("x") - other.high <= reach)
    ))
    asking = materialize(
        dealt.join(bounds, ["group", "key"], "left").join(ranges, "group")
        .select("group", "key", "point", "block", F.explode(others.block).alias("other"))
    )
    visits = asking.select("group", "block", "other").distinct()
    held = dealt.withColumnRenamed("block", "other").join(visits, ["group", "other"])
    # Both sides come from one table, so one of them needs columns of its own.
    held = held.select([F.col(name).alias(name) for name in ("group", "key", "point", "block", "other")])
    pair = ["group", "block", "other"]
    far = asking.groupBy(*pair).cogroup(held.groupBy(*pair)).applyInArrow(compare, schema)
    order = Window.partitionBy("group", "key").orderBy("distance", "peer")
    return near.unionByName(far).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
