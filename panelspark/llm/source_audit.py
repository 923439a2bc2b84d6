"""How the word use of each source differs from that of the others in its language."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.llm.byte_words import LETTERS, cut_words, text_bytes, word_table
from panelspark.session import materialize

SCALE = 1_000_000_000
HELD_TERMS = 200_000
TILE_SOURCES = 256
BUCKET_TERMS = 8_192
_TERMS = word_table(LETTERS)


def count_terms(documents: DataFrame) -> DataFrame:
    """Per lang, source and term: occurrences ``n`` and documents ``held_by``.

    Each (lang, source) also has one row with a null term. Tasks add up what they
    have seen and pass it on whenever it exceeds ``HELD_TERMS`` terms.
    """
    names = [F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("text", "lang", "source")]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: defaultdict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

        def passed_on() -> Iterator[pa.RecordBatch]:
            for (lang, source), (n, held_by) in found.items():
                terms = [None, *(term.decode() for term in n)]
                yield pa.RecordBatch.from_pydict({
                    "lang": [lang] * len(terms), "source": [source] * len(terms), "term": pa.array(terms, pa.string()),
                    "n": [0, *n.values()], "held_by": [0, *map(held_by.__getitem__, n)],
                })
            found.clear()

        for batch in batches:
            groups = zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), strict=True)
            for group, text in zip(groups, text_bytes(batch.column("text")), strict=True):
                own: Counter = Counter()
                for words in cut_words(text, _TERMS):
                    own.update(words)
                n, held_by = found[group]
                n.update(own)
                held_by.update(own.keys())
                if sum(len(terms) for terms, _ in found.values()) > HELD_TERMS:
                    yield from passed_on()
        yield from passed_on()

    counted = documents.select(*names).mapInArrow(count, "lang string, source string, term string, n long, held_by long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("held_by").alias("held_by"))


def _share(n: str | Column, total: str, kept: str) -> Column:
    """1 + floor(SCALE * (n + 5) / (total + 5 * kept)) in whole numbers of up to 38 digits."""
    n = F.col(n) if isinstance(n, str) else n
    top = F.lit(SCALE).cast("decimal(10,0)") * (n + 5).cast("decimal(20,0)")
    below = (F.col(total) + 5 * F.col(kept)).cast("decimal(20,0)")
    return F.call_function("div", top, below) + 1


def _pairs(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """Per lang, each source with each other one, and the sum of the gaps between their shares over all kept terms.

    Every source starts from the gap between two terms it lacks, times the number of
    terms; only terms that one of the two uses correct this sum. Sources are compared in
    tiles and terms in buckets, so that a task holds a matrix of bounded size.
    """
    place = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    groups = groups.withColumn("tile", F.floor(place / TILE_SOURCES).cast("int"))
    tiles = groups.groupBy("lang").agg(F.max("tile").alias("last_tile"))
    groups = materialize(groups.join(tiles, "lang").withColumn("buckets", F.ceil(F.col("kept") / BUCKET_TERMS).cast("int")))
    others = F.explode(F.sequence(F.lit(0), F.col("last_tile")))

    def on_tile_pairs(rows: DataFrame) -> DataFrame:
        rows = rows.withColumn("_other", others)
        return rows.withColumn("low", F.least("tile", "_other")).withColumn("high", F.greatest("tile", "_other"))

    keys = ["lang", "low", "high", "bucket"]
    terms = shares.join(groups.select("lang", "source", "tile", "last_tile", "buckets"), ["lang", "source"])
    terms = on_tile_pairs(terms.withColumn("bucket", F.pmod(F.xxhash64("term"), F.col("buckets")).cast("int")))
    buckets = F.explode(F.sequence(F.lit(0), F.col("buckets") - 1))
    members = on_tile_pairs(groups.filter("buckets > 0")).withColumn("bucket", buckets)
    members = members.select([F.col(name).alias(name) for name in (*keys, "source", "tile", "absent")])

    def compare(key: tuple[pa.Scalar, ...], used: pa.Table, sources: pa.Table) -> pa.Table:
        lang, low, high, _ = (value.as_py() for value in key)
        names = sources["source"].to_pylist()
        absent = sources["absent"].to_numpy()
        column = {name: place for place, name in enumerate(names)}
        words = used["term"].combine_chunks().dictionary_encode()
        matrix = np.repeat(absent[None], len(words.dictionary), axis=0)
        matrix[words.indices.to_numpy(), [column[name] for name in used["source"].to_pylist()]] = used["share"].to_numpy()
        tiles = sources["tile"].to_numpy()
        right = np.flatnonzero(tiles == high)
        rows: dict[str, list] = {"source": [], "item": [], "value": []}
        for left in np.flatnonzero(tiles == low):
            gaps = np.abs(matrix[:, right] - matrix[:, [left]]).sum(0) - len(matrix) * np.abs(absent[right] - absent[left])
            for other, gap in zip(right, gaps.tolist(), strict=True):
                if low < high or left < other:
                    rows["source"] += [names[left], names[other]]
                    rows["item"] += [names[other], names[left]]
                    rows["value"] += [gap, gap]
        return pa.table({
            "lang": pa.array([lang] * len(rows["value"]), pa.string()), "source": pa.array(rows["source"], pa.string()),
            "item": pa.array(rows["item"], pa.string()), "value": pa.array(rows["value"], pa.int64()),
        })

    corrections = terms.groupBy(*keys).cogroup(members.groupBy(*keys)).applyInArrow(
        compare, "lang string, source string, item string, value long"
    )
    own, other = groups.alias("own"), groups.alias("other")
    start = own.join(other, (F.col("own.lang") == F.col("other.lang")) & (F.col("own.source") != F.col("other.source"))).select(
        "own.lang", "own.source", F.col("other.source").alias("item"),
        F.coalesce(F.col("own.kept") * F.abs(F.col("own.absent") - F.col("other.absent")), F.lit(0)).alias("value"),
    )
    return start.unionByName(corrections).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def _leading_terms(shares: DataFrame, most: int) -> DataFrame:
    """Per source the ``most`` terms whose share exceeds the language's by most, ties in UTF-8 order.

    Terms with the same two counts form a cell with one excess. Cells of equal excess
    are merged, ranked by how many terms lie before them, and only those that reach the
    first ``most`` places are expanded into terms.
    """
    group = Window.partitionBy("lang", "source")
    cells = shares.groupBy("lang", "source", "n", "lang_n", "share", "lang_share").agg(F.count("*").alias("terms"))
    values = (
        cells.withColumn("value", F.col("share") - F.col("lang_share")).filter("value > 0")
        .groupBy("lang", "source", "value").agg(F.sum("terms").alias("terms"))
        .withColumn("place", F.row_number().over(group.orderBy(F.desc("value")))).filter(F.col("place") <= most)
        .withColumn("before", F.sum("terms").over(group.orderBy("place")) - F.col("terms")).filter(F.col("before") < most)
    )
    expanded = shares.withColumn("value", F.col("share") - F.col("lang_share")).join(
        values.select("lang", "source", "value", "before"), ["lang", "source", "value"]
    )
    tie = F.row_number().over(Window.partitionBy("lang", "source", "value").orderBy("term"))
    ranked = expanded.withColumn("tie", tie).filter(F.col("tie") <= most).withColumn("rank", (F.col("before") + F.col("tie")).cast("int"))
    return ranked.filter(F.col("rank") <= most).select("lang", "source", F.col("term").alias("item"), "value", "rank")


def audit_sources(documents: DataFrame, min_documents: int = 30, most_terms: int = 50) -> DataFrame:
    """Which sources of a language differ most in their words, and which terms mark each source.

    Terms are runs of letters, A to Z lower-cased, that at least ``min_documents``
    documents of the language hold. Shares are smoothed and scaled to whole numbers.
    Rows of part 'pair' give each source's summed distance to each other source of its
    language; rows of part 'term' give the ``most_terms`` terms that it uses more often
    than the language does. Returns lang, source, part, item, value and rank, the largest
    value first, ties in UTF-8 order.

    A null text, lang or source is read as empty text. A source without any kept term
    still has its pairs; in a language without kept terms their values are 0. An empty
    table gives no rows. Other columns are ignored.
    """
    counted = materialize(count_terms(documents))
    kept = (
        counted.filter("term is not null").groupBy("lang", "term")
        .agg(F.sum("n").alias("lang_n"), F.sum("held_by").alias("held_by"))
        .filter(F.col("held_by") >= min_documents).select("lang", "term", "lang_n")
    )
    terms = materialize(counted.join(kept, ["lang", "term"]).select("lang", "source", "term", "n", "lang_n"))
    languages = kept.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("lang_n").alias("lang_total"))
    totals = terms.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = materialize(
        counted.filter("term is null").select("lang", "source").join(totals, ["lang", "source"], "left").join(languages, "lang", "left")
        .select("lang", "source", *[F.coalesce(name, F.lit(0)).alias(name) for name in ("total", "kept", "lang_total")])
        .withColumn("absent", F.when(F.col("kept") > 0, _share(F.lit(0), "total", "kept")))
    )
    shares = materialize(
        terms.join(groups, ["lang", "source"])
        .withColumn("share", _share("n", "total", "kept")).withColumn("lang_share", _share("lang_n", "lang_total", "kept"))
        .select("lang", "source", "term", "n", "lang_n", "share", "lang_share")
    )
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = _pairs(shares, groups).withColumn("rank", F.row_number().over(by_value))
    parts = [(pairs, "pair"), (_leading_terms(shares, most_terms), "term")]
    first, second = (rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank") for rows, part in parts)
    return first.unionByName(second)
