"""Line deduplication by pairwise alignment.

A document is compared with the first documents that hold any of its runs of lines
that are just long enough to be deleted. The two are aligned as a patience diff
does: lines that are rare, occurring once in each, anchor the alignment. Blocks of
lines that both have in a row are deleted from the later document. Blocks without
rare lines, which have no anchor, are found by the hashes of their runs.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.llm.text import mix
from panelspark.session import materialize

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 2**64)


def _anchors(a: Sequence, b: Sequence, low_a: int, high_a: int, low_b: int, high_b: int) -> list[tuple[int, int]]:
    """The longest run of lines, increasing in both texts, that occur once in each of the two ranges."""
    counts_a, counts_b = Counter(a[low_a:high_a]), Counter(b[low_b:high_b])
    place_b = {b[j]: j for j in range(low_b, high_b) if counts_b[b[j]] == 1}
    tails: list[int] = []
    best: list[tuple[int, int, int]] = []
    last: list[int] = []
    for i in range(low_a, high_a):
        j = place_b.get(a[i])
        if j is None or counts_a[a[i]] != 1:
            continue
        length = bisect_left(tails, j)
        best.append((i, j, last[length - 1] if length else -1))
        tails[length : length + 1] = [j]
        last[length : length + 1] = [len(best) - 1]
    chain, at = [], last[-1] if last else -1
    while at >= 0:
        i, j, at = best[at]
        chain.append((i, j))
    return chain[::-1]


def align(a: Sequence, b: Sequence) -> list[tuple[int, int]]:
    """Pairs of places at which a patience diff of two sequences finds equal items, in order."""
    matched = []
    ranges = [(0, len(a), 0, len(b))]
    while ranges:
        low_a, high_a, low_b, high_b = ranges.pop()
        while low_a < high_a and low_b < high_b and a[low_a] == b[low_b]:
            matched.append((low_a, low_b))
            low_a, low_b = low_a + 1, low_b + 1
        while low_a < high_a and low_b < high_b and a[high_a - 1] == b[high_b - 1]:
            high_a, high_b = high_a - 1, high_b - 1
            matched.append((high_a, high_b))
        if low_a < high_a and low_b < high_b:
            anchors = _anchors(a, b, low_a, high_a, low_b, high_b)
            for i, j in anchors:
                ranges.append((low_a, i, low_b, j))
                matched.append((i, j))
                low_a, low_b = i + 1, j + 1
            if anchors:
                ranges.append((low_a, high_a, low_b, high_b))
    return sorted(matched)


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers, dtype=np.uint64)


def shortest_runs(lines: np.ndarray, words: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the shortest runs of at least ``min_words`` words start and end, and their hashes.

    There is one from each line on and one up to each line. Together, those inside
    a longer run cover all its lines.
    """
    sums = np.concatenate([[0], np.cumsum(words, dtype=np.int64)])
    places, least = np.arange(len(sums)), max(min_words, 1)
    ends = np.searchsorted(sums, sums + least)
    starts = np.searchsorted(sums, sums - least, side="right") - 1
    fits, reaches = ends < len(sums), starts >= 0
    starts = np.concatenate([places[fits], starts[reaches]])
    ends = np.concatenate([ends[fits], places[reaches]])
    codes = np.zeros(len(sums), np.uint64)
    np.cumsum(mix(lines.astype(np.int64).view(np.uint64)) * _powers(_MULTIPLIER, len(lines)), out=codes[1:])
    hashes = mix((codes[ends] - codes[starts]) * _powers(_INVERSE, len(sums))[starts] + (ends - starts).astype(np.uint64))
    return starts, ends, hashes


def _lines_in_shared_runs(earlier: list[int], later: list[int], words: list[int], min_words: int) -> list[int]:
    known = dict(zip(later, words, strict=True))
    _, _, held = shortest_runs(np.array(earlier), np.array([known.get(line, 0) for line in earlier]), min_words)
    starts, ends, hashes = shortest_runs(np.array(later), np.array(words), min_words)
    shared = np.isin(hashes, held)
    depth = np.zeros(len(later) + 1, np.int64)
    np.add.at(depth, starts[shared], 1)
    np.subtract.at(depth, ends[shared], 1)
    return np.flatnonzero(np.cumsum(depth)).tolist()


def repeated_blocks(earlier: list[int], later: list[int], words: list[int], min_words: int) -> list[int]:
    """Lines of ``later`` in blocks of at least ``min_words`` words that ``earlier`` has too.

    The texts are aligned once. Blocks that one alignment can't hold, those that have
    changed places or stand twice in one of the texts, are found by their runs.
    """
    removed: set[int] = set()
    block: list[int] = []
    previous = (-2, -2)
    for i, j in [*align(earlier, later), (-2, -2)]:
        if (i, j) != (previous[0] + 1, previous[1] + 1):
            if sum(words[own] for own in block) >= min_words:
                removed.update(block)
            block = []
        block.append(j)
        previous = (i, j)
    if len(removed) < len(later):
        removed.update(_lines_in_shared_runs(earlier, later, words, min_words))
    return sorted(removed)


def _lines(text: str) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _later_documents(texts: DataFrame, min_words: int) -> DataFrame:
    """Pairs of a document and an earlier one that is the first to hold one of its shortest runs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines, words = (column.flatten().to_numpy() for column in batch.columns[1:])
            cuts = np.cumsum(batch.column(1).value_lengths().to_numpy())[:-1]
            texts = zip(np.split(lines, cuts), np.split(words, cuts), strict=True) if batch.num_rows else ()
            runs = [np.unique(shortest_runs(*text, min_words)[2]).view(np.int64) for text in texts]
            owner = np.repeat(np.arange(len(runs)), [len(own) for own in runs])
            hashes = np.concatenate([np.zeros(0, np.int64), *runs])
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owner, pa.int64())), pa.array(hashes)], ["doc_id", "run"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    runs = materialize(texts.select("doc_id", "lines", "words").mapInArrow(run, f"doc_id {kind}, run long"))
    shared = runs.groupBy("run").agg(F.min("doc_id").alias("earlier"), F.max("doc_id").alias("last"))
    shared = shared.filter("earlier < last").drop("last")
    return runs.join(shared, "run").filter("earlier < doc_id").select("doc_id", "earlier").distinct()


def remove_repeated_lines(documents: DataFrame, min_words: int = 20) -> DataFrame:
    """Delete from every text the blocks of lines that an earlier document has.

    The earlier document is the one with the smaller ``doc_id``. Lines are compared
    without surrounding spaces. A block is deleted if its lines have at least
    ``min_words`` words. The first document that holds a block keeps it. Returns
    ``doc_id``, the new ``text``, and how many lines were removed as
    ``n_removed_lines``; an exact copy of an earlier text becomes empty, a null text
    stays null. Ids must be unique. Other columns are not read.
    """
    hashes = F.transform(_lines("text"), lambda line: F.xxhash64(F.trim(line)))
    words = F.transform(_lines("text"), lambda line: F.regexp_count(line, F.lit(r"\S+")))
    texts = documents.select("doc_id", hashes.alias("lines"), words.alias("words"))
    texts = materialize(texts)
    pairs = materialize(_later_documents(texts, min_words))
    older = texts.select(F.col("doc_id").alias("earlier"), F.col("lines").alias("earlier_lines"))
    both = pairs.join(texts, "doc_id").join(older, "earlier").select("doc_id", "earlier_lines", "lines", "words")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(column.to_pylist() for column in batch.columns[1:]), strict=True)
            removed = pa.array([repeated_blocks(*row, min_words) for row in rows], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(0), removed], ["doc_id", "removed"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    removed = both.mapInArrow(run, f"doc_id {kind}, removed array<int>").filter(F.size("removed") > 0)
    removed = removed.groupBy("doc_id").agg(F.array_distinct(F.flatten(F.collect_list("removed"))).alias("removed"))
    kept = F.filter(_lines("text"), lambda line, place: ~F.array_contains("removed", place))
    text = F.when(F.col("removed").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    count = F.when(F.col("removed").isNull(), 0).otherwise(F.size("removed")).cast("long")
    return documents.select("doc_id", "text").join(removed, "doc_id", "left").select(
        "doc_id", text.alias("text"), count.alias("n_removed_lines")
    )
