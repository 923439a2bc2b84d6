"""Mixing sources to target weights by pivotal dependent rounding.

Every document of a source should be taken the same, usually fractional, number
of times. Rounding each document by itself would miss the source's target;
instead pairs of documents trade their fractions until one of them is a whole
number. What one small group cannot settle is a single fraction, which moves on
to the next level of a reduction tree. The trades of a group are between
documents of similar size, so the number of words stays near its target too.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.session import materialize

GROUP_BITS = 6
BANDS_PER_DOUBLING = 8
_WHOLE = 1e-9


def fill_targets(sources: DataFrame, total: Column, max_copies: float) -> DataFrame:
    """Share ``total`` among sources by ``weight``, none above ``max_copies`` times its ``source_size``.

    What a full source cannot take is shared again by weight among the others.
    ``sources`` has one row per source. Sources fill up in the order of limit
    over weight. With the first sources of that order full, the rest has a level:
    its share per weight. The level rises as long as the next source overflows
    and falls after that, so the highest one is right.
    """
    limit = F.col("source_size") * max_copies
    fills_at = limit / F.col("weight")
    order = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    shares = sources.withColumn("limit", limit).withColumn("fills_at", fills_at).withColumn("total", total)
    level = (F.col("total") - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    shares = shares.withColumn("level", level)
    target = F.least("limit", F.max("level").over(everything) * F.col("weight"))
    return shares.withColumn("target", target).drop("limit", "fills_at", "total", "level")


def _uniform(seed: int, *columns: Column) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(1 << 53)) / float(1 << 53)


def _settle(units: Column, seed: int) -> Column:
    """Fold an array of units (size, id, share): all but one end up at 0 or 1.

    Returns a struct with the settled units and the ``open`` one.
    """

    def unit(of: Column, share: Column) -> Column:
        return F.struct(of["size"].alias("size"), of["id"].alias("id"), share.alias("share"))

    def trade(state: Column, new: Column) -> Column:
        old = state["open"]
        both = old["share"] + new["share"]
        draw = _uniform(seed, old["id"], new["id"])
        under = both < 1.0
        # Below one, a unit is emptied in favour of the other; above one, a unit is filled up.
        old_settles = F.when(under, draw * both < new["share"]).otherwise(draw * (2.0 - both) < 1.0 - new["share"])
        settled = F.when(under, F.lit(0.0)).otherwise(F.lit(1.0))
        rest = F.when(under, both).otherwise(both - 1.0)
        return F.struct(
            F.concat(state["done"], F.array(unit(F.when(old_settles, old).otherwise(new), settled))).alias("done"),
            unit(F.when(old_settles, new).otherwise(old), rest).alias("open"),
        )

    none = F.slice(units, 1, 0)
    return F.aggregate(F.slice(units, 2, F.size(units)), F.struct(none.alias("done"), units[0].alias("open")), trade)


def round_shares(units: DataFrame, seed: int = 0) -> DataFrame:
    """Round ``share`` (between 0 and 1) of the rows (``source``, ``id``, ``size``, ``share``) to 0 or 1.

    Each row is rounded up with a probability equal to its share, and the sum of
    each source's shares changes by less than one. Groups hold rows of one
    source and size band; hashed ids split a large band into groups of about 64
    rows, whose open rows meet again on the next level.
    """
    band = F.floor(F.log2(F.greatest("size", F.lit(1))) * BANDS_PER_DOUBLING)
    units = units.withColumn("band", band).withColumn("salt", F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(1 << 60)))
    largest = units.groupBy("source", "band").count().agg(F.max("count")).first()[0] or 0
    levels = max(1, math.ceil(math.log2(max(largest, 1)) / GROUP_BITS))
    settled = None
    for level in reversed(range(levels + 1)):
        keys = ["source", "band", F.shiftright("salt", 60 - GROUP_BITS * (level - 1)).alias("group")] if level else ["source"]
        carried = F.struct("size", "id", "share", "band", "salt")
        groups = units.groupBy(*keys).agg(F.sort_array(F.collect_list(carried), asc=False).alias("units"))
        plain = F.transform("units", lambda u: F.struct(u["size"].alias("size"), u["id"].alias("id"), u["share"].alias("share")))
        folded = materialize(groups.select("source", _settle(plain, seed + level).alias("state")))
        done = folded.select("source", F.explode("state.done").alias("unit")).select("source", "unit.*")
        settled = done if settled is None else settled.unionByName(done)
        units = folded.select("source", "state.open.*")
        units = units.withColumn("band", band).withColumn("salt", F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(1 << 60)))
    last = F.when(_uniform(seed, F.col("id")) < F.col("share"), 1.0).otherwise(0.0)
    return settled.unionByName(units.select("source", "size", "id", last.alias("share")))


def count_words(text: str) -> Column:
    """Runs of characters other than the space and the five control characters that ASCII counts as white space."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def mix_sources(
    documents: DataFrame, weights: DataFrame, share: float = 1.5, max_copies: float = 2.0, seed: int = 0
) -> DataFrame:
    """Decide how often each document of (``doc_id``, ``source``, ``text``) enters the mix.

    ``weights`` gives a positive ``weight`` per ``source``; the mix has ``share``
    times the words of all documents. Returns ``doc_id``, ``size`` (words; a null
    text has none), ``source_size``, the source's ``target``, ``copies`` and
    ``taken``, the words that the copies add up to. A null source is a source of
    its own. The same rows and seed always give the same mix. Ids must be unique.
    """
    sized = materialize(documents.select(F.col("doc_id").alias("id"), "source", count_words("text").alias("size")))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = weights.select(F.col("source").alias("named"), F.col("weight").cast("double").alias("weight"))
    sources = sources.join(weights, F.col("source").eqNullSafe(F.col("named"))).drop("named")
    targets = materialize(fill_targets(sources, F.sum("source_size").over(Window.partitionBy()) * share, max_copies))
    ratio = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    whole = F.floor(ratio + _WHOLE)
    targets = targets.select(
        F.col("source").alias("named"), "source_size", "target", whole.alias("whole"),
        F.greatest(ratio - whole, F.lit(0.0)).alias("share"),
    )
    same = F.col("source").eqNullSafe(F.col("named"))
    planned = sized.join(targets, same)
    rounds = (F.col("share") > _WHOLE) & (F.col("size") > 0)
    rounded = round_shares(planned.filter(rounds).select("source", "id", "size", "share"), seed)
    extra = rounded.select("source", "id", "size", F.col("share").cast("long").alias("extra"))
    settled = planned.filter(~rounds).select("source", "id", "size", F.lit(0).cast("long").alias("extra"))
    copies = F.col("whole") + F.col("extra")
    return extra.unionByName(settled).join(targets, same).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target",
        copies.alias("copies"), (copies * F.col("size")).alias("taken"),
    )
