"""N-gram Jaccard join: groups of documents whose word shingles nearly agree.

Documents with equal shingle sets are one class, and only one document of a class
takes part in the join. For a high similarity, each set is dealt into more parts than
similar sets can differ in, so that two similar sets agree in a whole part. Several
shingles at once seldom agree by chance, however large the corpus. For a lower one such
parts would be too small; there, similar sets must share some of their rarest shingles.
Candidates are compared exactly, in blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark.llm.components import connected_components
from panelspark.llm.counters import sum_counters
from panelspark.llm.text import WHITE_SPACE, alphabet, find_words, hash_windows, hash_words, mix, slices
from panelspark.session import materialize

_LETTERS = alphabet(WHITE_SPACE, fold_case=True)

COUNTER_BITS = 20
MAX_SHARED = 4
VERIFY_COST = 20.0
#: Documents that share an ordinary shingle by chance, beyond those that the counters tell of.
CHANCE_PARTNERS = 0.2
PAIRED_UP_TO = 50
#: From this similarity on, sets agree in whole parts that are large enough to be rare.
PARTS_FROM = 85
BLOCK = 256
#: Up to so many candidates (about 30 MB) go to every task; more are joined by a shuffle of the texts.
SENT_MEMBERS = 1_000_000


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text of fewer words is one shingle, one of none has none."""
    for part in slices(column):
        words = find_words(part, _LETTERS)
        hashes = hash_words(part, words, _LETTERS)
        shingles, starts = hash_windows(hashes, words.bounds, width)
        for first, last, own in zip(
            words.bounds[:-1], words.bounds[1:], np.split(shingles, np.searchsorted(starts, words.bounds[1:-1])), strict=True
        ):
            if 0 < last - first < width:
                whole, _ = hash_windows(hashes[first:last], np.array([0, last - first]), int(last - first))
                own = whole + np.uint64(last - first)
            yield np.unique(own)


def _summaries(documents: DataFrame, width: int) -> DataFrame:
    """``doc_id``, the size of its shingle set, and two hashes of the set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (len(own), int(mix(own).sum().view(np.int64)), int(np.bitwise_xor.reduce(mix(~own)).view(np.int64)))
                for own in shingle_sets(batch.column(1), width)
            ]
            columns = [pa.array(values, pa.int64()) for values in (zip(*rows, strict=True) if rows else [[]] * 3)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_shingles", "sum", "xor"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_shingles long, sum long, xor long")


def _shingle_counts(documents: DataFrame, width: int) -> np.ndarray:
    """How many documents have a shingle of each hash bucket; the number of buckets is fixed."""
    mask = np.uint64((1 << COUNTER_BITS) - 1)

    def count(batch: pa.RecordBatch, counts: np.ndarray) -> None:
        for own in shingle_sets(batch.column(0), width):
            np.add.at(counts, (own & mask).astype(np.int64), 1)

    return sum_counters(documents.select("text"), count, 1 << COUNTER_BITS)


def choose_prefix(common: np.ndarray, least: int) -> tuple[int, int]:
    """Prefix length and number of shared shingles with the least expected work.

    ``common`` holds, in order, how many other documents have each shingle of the
    set; a partner shares at least ``least`` of them. A prefix that is longer by one
    looks more documents up, but each candidate then takes one more shared shingle.
    """
    best = (math.inf, 0, 0)
    for shared in range(1, min(MAX_SHARED, least) + 1):
        length = len(common) - least + shared
        met = float(common[:length].sum())
        best = min(best, (length + met + VERIFY_COST * met / shared, length, shared))
    return best[1], best[2]


def _prefixes(documents: DataFrame, width: int, percent: int, counts: np.ndarray) -> DataFrame:
    """``id``, ``shared``, the ``size`` of the whole set, and the ``shingles`` of each document's prefix."""
    sent = documents.sparkSession.sparkContext.broadcast(counts)
    mask = np.uint64((1 << COUNTER_BITS) - 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sent.value
        others = np.maximum(counts - int(counts.mean()) - 1, 0) + CHANCE_PARTNERS
        for batch in batches:
            prefixes, shared, sizes = [], [], []
            for own in shingle_sets(batch.column(1), width):
                buckets = (own & mask).astype(np.int64)
                order = np.lexsort((own, counts[buckets]))
                length, needed = choose_prefix(others[buckets[order]], -(-percent * len(own) // 100))
                prefixes.append(own[order[:length]].view(np.int64))
                shared.append(needed)
                sizes.append(len(own))
            arrays = [pa.array(shared, pa.int32()), pa.array(sizes, pa.int32()), pa.array(prefixes, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], ["id", "shared", "size", "shingles"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"id {kind}, shared int, size int, shingles array<long>")


def _prefix_candidates(prefixes: DataFrame, percent: int) -> DataFrame:
    """Pairs (``a``, ``b``) whose connected components hold every pair that can be similar.

    A shingle in up to 50 prefixes pairs their documents. They must be of similar
    size and share as many shingles as the shorter prefix asks for. A more common one links all its
    documents with the first of them, so the number of rows stays in proportion.
    """
    rows = prefixes.select("id", "shared", "size", F.explode("shingles").alias("shingle"))
    uses = rows.groupBy("shingle").agg(F.count("*").alias("uses")).filter("uses > 1")
    met = materialize(rows.join(uses, "shingle"))
    few = met.filter(F.col("uses") <= PAIRED_UP_TO).select("shingle", "id", "shared", "size")
    other = few.select("shingle", F.col("id").alias("b"), F.col("shared").alias("shared_b"), F.col("size").alias("size_b"))
    alike = F.least("size", "size_b") * 100 >= F.greatest("size", "size_b") * percent
    pairs = few.withColumnRenamed("id", "a").join(other, "shingle").filter((F.col("a") < F.col("b")) & alike).groupBy("a", "b")
    pairs = pairs.agg(F.count("*").alias("found"), F.min(F.least("shared", "shared_b")).alias("needed"))
    many = met.filter(F.col("uses") > PAIRED_UP_TO).select("shingle", F.col("id").alias("b"))
    many = many.join(many.groupBy("shingle").agg(F.min("b").alias("a")), "shingle").select("a", "b")
    return pairs.filter("found >= needed").select("a", "b").unionByName(many.filter("a <> b").distinct())


def size_bands(percent: int, largest: int) -> np.ndarray:
    """First sizes of bands of set sizes; similar sets lie in one band or in neighbouring ones."""
    starts = [1, 2]
    while starts[-1] <= largest:
        starts.append(max(starts[-1] + 1, 100 * (starts[-1] - 1) // percent + 1))
    return np.array(starts)


def signatures(own: np.ndarray, percent: int, bands: np.ndarray) -> np.ndarray:
    """Hashes of which two similar sets have one in common, unless the sets are equal.

    In each band, similar sets differ in at most ``differ`` shingles. Of more parts
    than that, dealt by hash, some hold the same shingles in both sets, and a part's
    signature stands for all its shingles. Parts that are empty, or thin beside the
    average, tell little. A set with so many of them that it may agree with another
    in these alone adds its first shingles, of which similar sets share one.
    """
    if not len(own):
        return own
    band = int(np.searchsorted(bands, len(own), side="right")) - 1
    mixed = mix(own)
    found = []
    for smaller in range(max(band - 1, 0), band + 1):
        differ = (int(bands[smaller + 1]) - 1) * (100 - percent) // percent
        if not differ:
            continue
        spare = 1 + differ // 8
        parts = differ + 1 + spare
        part = (own % np.uint64(parts)).astype(np.int64)
        sums = np.zeros(parts, np.uint64)
        np.add.at(sums, part, mixed)
        thin = int(bands[smaller]) // parts // 4
        filled = np.flatnonzero(np.bincount(part, minlength=parts) > thin)
        found.append(mix(sums[filled] ^ mix(filled.astype(np.uint64) + np.uint64(smaller << 32))))
        if parts - len(filled) > spare:
            found.append(mix(own[: len(own) + 1 - -(-percent * len(own) // 100)] + np.uint64(smaller)))
    return np.concatenate(found) if found else own[:0]


def _part_candidates(documents: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (``a``, ``b``) whose connected components hold every pair that can be similar, but for equal sets.

    All documents with the same signature are linked with the first of them, so the
    number of rows stays in proportion to the texts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands = size_bands(percent, 1)
        for batch in batches:
            found = []
            for own in shingle_sets(batch.column(1), width):
                if len(own) >= bands[-1]:
                    bands = size_bands(percent, 2 * len(own))
                found.append(signatures(own, percent, bands).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))], ["id", "signatures"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    rows = documents.select("doc_id", "text").mapInArrow(run, f"id {kind}, signatures array<long>")
    same = Window.partitionBy("signature").orderBy("id")
    rows = rows.select("id", F.explode("signatures").alias("signature"))
    return rows.select(F.col("id").alias("a"), F.first("id").over(same).alias("b")).filter("a <> b").distinct()


def similar_pairs(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which of the sets are similar, as a square matrix of exact comparisons."""
    sizes = np.array([len(own) for own in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, shingle, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    keep = uses[shingle] > 1
    owner, shingle = owner[keep], (np.cumsum(uses > 1) - 1)[shingle[keep]]
    order = np.argsort(shingle, kind="stable")
    owner, shingle = owner[order], shingle[order]
    both = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int((uses > 1).sum()), 4096):
        part = slice(*np.searchsorted(shingle, [first, first + 4096]))
        has = np.zeros((len(sets), 4096), np.float32)
        has[owner[part], shingle[part] - first] = 1
        both += has @ has.T
    both = both.astype(np.int64)
    return 100 * both >= percent * (sizes[:, None] + sizes - both)


def _spanning_links(similar: np.ndarray) -> np.ndarray:
    """The first member of each row's component, for a symmetric matrix of links."""
    labels = np.arange(len(similar))
    while True:
        lower = np.where(similar, labels, len(labels)).min(axis=1)
        lower = np.minimum(lower, labels)
        lower = lower[lower]
        if (lower == labels).all():
            return labels
        labels = lower


def _verified(documents: DataFrame, candidates: DataFrame, width: int, percent: int) -> DataFrame:
    """Links that connect the same documents as all similar pairs among the candidates do."""
    clusters = materialize(connected_components(candidates))
    sizes = clusters.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = materialize(clusters.join(sizes, "component"))
    if members.count() <= SENT_MEMBERS:
        members = F.broadcast(members)
    kind = documents.schema["doc_id"].dataType.simpleString()

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = pa.array([own.tobytes() for own in shingle_sets(batch.column(3), width)], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], own], ["id", "component", "blocks", "shingles"])

    def compare(table: pa.Table) -> pa.Table:
        ids = table.column("id").to_pylist()
        labels = _spanning_links(similar_pairs([np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()], percent))
        found = [(ids[label], own) for own, label in zip(ids, labels.tolist(), strict=True) if ids[label] != own]
        kinds = table.schema.field("id").type
        return pa.table({"a": pa.array([a for a, _ in found], kinds), "b": pa.array([b for _, b in found], kinds)})

    texts = documents.select(F.col("doc_id").alias("id"), "text").join(members, "id").select("id", "component", "blocks", "text")
    rows = texts.mapInArrow(sets, f"id {kind}, component {kind}, blocks int, shingles binary")
    block = F.pmod(F.hash("id"), "blocks")
    rows = rows.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = ["component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")]
    return rows.select("id", "shingles", *met).groupBy("component", "low", "high").applyInArrow(compare, f"a {kind}, b {kind}")


def join_similar_documents(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of similar documents of (``doc_id``, ``text``).

    Words are separated by ASCII white space, A to Z count as lower case. Two
    documents link if their sets of ``width``-word shingles have a Jaccard
    similarity of at least ``percent`` hundredths. A shorter text is one shingle;
    one without words, or null, has none and links with nothing. Returns
    ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that a
    document reaches over links, its own included. Other columns are not read.
    """
    summaries = materialize(_summaries(documents, width))
    same = ["n_shingles", "sum", "xor"]
    classes = materialize(summaries.filter("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first")))
    firsts = classes.select(F.col("first").alias("id"))
    if percent >= PARTS_FROM:
        candidates = _part_candidates(documents, width, percent).join(firsts.withColumnRenamed("id", "a"), "a", "left_semi")
        candidates = materialize(candidates)
    else:
        prefixes = _prefixes(documents, width, percent, _shingle_counts(documents, width))
        candidates = _prefix_candidates(materialize(prefixes.join(firsts, "id", "left_semi")), percent)
    links = _verified(documents, candidates, width, percent)
    groups = connected_components(links).withColumnRenamed("id", "first")
    classes = classes.join(groups, "first", "left").withColumn("component", F.coalesce("component", "first"))
    found = summaries.join(classes.drop("first"), same, "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
