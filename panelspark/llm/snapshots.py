"""Chat formatting: keep each logged conversation once, at its longest, and render it.

Chat services log the whole conversation again after every turn. Each such
snapshot is a prefix of a later one. Running hashes over the turns name every
prefix; a conversation that equals a prefix of a longer one is dropped by an
anti-join before any text is rendered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def prefix_hashes(conversations: DataFrame) -> DataFrame:
    """One row per conversation and turn: its position, the hash of all turns so far, and the length.

    The hash is the exclusive-or of the turns' position-salted hashes, in two
    64-bit halves, so a running window aggregate is enough.
    """
    order = [F.col("turn").asc_nulls_last(), F.col("role"), F.col("digest")]
    by_turn = Window.partitionBy("conv_id").orderBy(*order)
    digest = F.md5(F.coalesce("text", F.lit("")).cast("binary"))
    turns = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("unknown")).alias("role"), digest.alias("digest"))
    own = F.struct(F.col("turn").isNull().alias("last"), "turn", "role", "digest")
    repeats = F.coalesce(F.lag(own).over(by_turn) == own, F.lit(False))
    turns = turns.withColumn("repeats", repeats).filter(~F.col("repeats"))
    turns = turns.withColumn("position", F.row_number().over(by_turn))
    running = by_turn.rowsBetween(Window.unboundedPreceding, 0)

    def half(seed: int) -> Column:
        return F.bit_xor(F.xxhash64(F.lit(seed), "position", "role", "digest")).over(running)

    whole = Window.partitionBy("conv_id")
    return turns.select(
        "conv_id", "position", half(1).alias("low"), half(2).alias("high"), F.count("*").over(whole).alias("n_turns")
    )


def maximal_conversations(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``n_turns`` and ``n_copies`` of the conversations that no longer one begins with.

    Of equal conversations the one with the smallest id stays, and ``n_copies``
    counts them all.
    """
    prefixes = prefix_hashes(conversations)
    state = ["position", "low", "high"]
    shorter = prefixes.filter(F.col("position") < F.col("n_turns")).select(*state).distinct()
    complete = (
        prefixes.filter(F.col("position") == F.col("n_turns"))
        .groupBy(*state)
        .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
    )
    kept = complete.join(shorter, state, "left_anti")
    return kept.select("conv_id", F.col("position").cast("long").alias("n_turns"), "n_copies")


def format_chats(conversations: DataFrame) -> DataFrame:
    """Render every maximal conversation of (``conv_id``, ``turn``, ``role``, ``text``) as one training text.

    Returns ``conv_id``, ``n_turns``, ``n_copies`` and ``text``. Turns follow
    their number, those without one come last, ties go by role and text, and a
    repeated row counts once. A null role is written as ``unknown``, a null text
    is empty. Where a text contains a turn marker, the marker is broken up, so
    no text can open or close a turn. Other columns are ignored.
    """

    def plain(value: Column) -> Column:
        return F.regexp_replace(value, r"<\|(im_start|im_end)\|>", "< |$1| >")

    turn = F.struct(
        F.col("turn").isNull().alias("last"),
        "turn",
        F.coalesce("role", F.lit("unknown")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    texts = conversations.select("conv_id", turn.alias("said")).join(maximal_conversations(conversations), "conv_id")
    grouped = texts.groupBy("conv_id", "n_turns", "n_copies").agg(F.array_sort(F.collect_set("said")).alias("turns"))
    rendered = F.transform(
        "turns", lambda t: F.concat(F.lit(START), plain(t["role"]), F.lit("\n"), plain(t["text"]), F.lit(END + "\n"))
    )
    return grouped.select("conv_id", "n_turns", "n_copies", F.array_join(rendered, "").alias("text"))
