"""Benchmark decontamination: find benchmark passages in training texts, and cut them out.

Each task indexes its own texts and looks all benchmark windows up in the index.
Only the windows travel to the tasks, in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.llm.fm_index import FmIndex
from panelspark.llm.text import Slice, Words, alphabet, find_words, hash_words, per_text, slices

_LETTERS = alphabet(bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]), fold_case=True)

SHARD_WORDS = 3_000_000
BLOCK_BYTES = 16_000_000


class Windows(NamedTuple):
    """The distinct word windows of some benchmark items, as numbers into a sorted vocabulary of hashes."""

    vocabulary: np.ndarray
    patterns: np.ndarray
    lengths: np.ndarray
    owners: np.ndarray
    owner_bounds: np.ndarray


def benchmark_windows(texts: list[str | None], width: int) -> Windows:
    """All windows of ``width`` words; a shorter text is one window. ``owners`` gives the texts of each."""
    windows: dict[tuple[int, ...], set[int]] = {}
    for part in slices(pa.array(texts, pa.large_string())):
        words = find_words(part, _LETTERS)
        hashes = hash_words(part, words, _LETTERS).tolist()
        for place, (start, stop) in enumerate(zip(words.bounds[:-1], words.bounds[1:], strict=True)):
            for first in range(start, max(start + 1, stop - width + 1)):
                if stop > start:
                    windows.setdefault(tuple(hashes[first : min(first + width, stop)]), set()).add(part.first + place)
    lengths = np.array([len(window) for window in windows], np.int64)
    flat = np.array([word for window in windows for word in window], np.uint64)
    vocabulary, numbers = np.unique(flat, return_inverse=True)
    patterns = np.zeros((len(windows), width), np.int64)
    patterns[np.arange(width) < lengths[:, None]] = numbers + 1
    owners = [sorted(own) for own in windows.values()]
    bounds = np.cumsum([0, *map(len, owners)])
    return Windows(vocabulary, patterns, lengths, np.array([o for own in owners for o in own], np.int64), bounds)


class Shard(NamedTuple):
    """Texts that are indexed together."""

    parts: list[tuple[Slice, Words]]
    hashes: np.ndarray
    bounds: np.ndarray


def _shards(column: pa.Array) -> Iterator[Shard]:
    parts: list[tuple[Slice, Words]] = []
    hashes: list[np.ndarray] = []

    def closed() -> Shard:
        counts = [np.diff(words.bounds) for _, words in parts]
        return Shard(list(parts), np.concatenate(hashes), np.cumsum(np.concatenate([[0], *counts])))

    for part in slices(column):
        words = find_words(part, _LETTERS)
        parts.append((part, words))
        hashes.append(hash_words(part, words, _LETTERS))
        if sum(map(len, hashes)) >= SHARD_WORDS:
            yield closed()
            parts, hashes = [], []
    if parts:
        yield closed()


def _find(shard: Shard, windows: Windows) -> tuple[np.ndarray, np.ndarray]:
    """Occurrences of the windows in a shard: the window, and the word at which it starts.

    A word that no window has ends a stretch of text, as the end of a text does.
    Stretches shorter than the shortest window are left out of the index.
    """
    nothing = np.zeros(0, np.int64), np.zeros(0, np.int64)
    if not len(shard.hashes) or not len(windows.lengths):
        return nothing
    place = np.minimum(np.searchsorted(windows.vocabulary, shard.hashes), len(windows.vocabulary) - 1)
    known = windows.vocabulary[place] == shard.hashes
    follows = np.zeros(len(known) + 1, bool)
    follows[1:] = known
    follows[shard.bounds] = False
    starts = np.flatnonzero(known & ~follows[:-1])
    ends = np.append(known, False)
    leads = np.append(known[1:], [False, False])
    leads[shard.bounds[1:] - 1] = False
    stops = np.flatnonzero(ends & ~leads) + 1
    long = stops - starts >= windows.lengths.min()
    starts, sizes = starts[long], (stops - starts)[long]
    if not len(starts):
        return nothing
    into = np.cumsum(sizes + 1) - sizes
    inside = np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    words = np.repeat(starts, sizes) + inside
    symbols = np.zeros(int(into[-1] + sizes[-1]), np.int64)
    origin = np.zeros(len(symbols), np.int64)
    spots = np.repeat(into, sizes) + inside
    symbols[spots], origin[spots] = place[words] + 1, words
    found, at = FmIndex(symbols).find(windows.patterns, windows.lengths)
    return found, origin[at]


def _removed(part: Slice, words: Words, hit: np.ndarray, text: int) -> tuple[list[dict], str]:
    """The spans of a text's hit words in characters, and the text without them."""
    first, last = words.bounds[text], words.bounds[text + 1]
    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit[first:last], [0]])))
    spans, kept, done = [], [], int(part.offsets[text])
    chars = 0
    data = part.data
    for start, stop in zip(words.starts[first + edges[::2]], words.ends[first + edges[1::2] - 1], strict=True):
        before = data[done:start].tobytes().decode()
        inside = data[start:stop].tobytes().decode()
        spans.append({"start": chars + len(before), "end": chars + len(before) + len(inside)})
        chars = spans[-1]["end"]
        kept.append(before)
        done = int(stop)
    return spans, "".join([*kept, data[done : part.offsets[text + 1]].tobytes().decode()])


def find_benchmark_passages(
    documents: DataFrame, benchmark: DataFrame, width: int = 10, cut: bool = False
) -> DataFrame:
    """Search every whole text for the windows of ``benchmark`` (``item_id``, ``text``).

    Words are runs of ASCII letters and digits and of all characters beyond ASCII;
    A to Z count as lower case. A window is ``width`` words of an item in a row, or
    the whole of a shorter one. Returns a row per document: ``document``, a struct
    of its columns but ``text``; ``n_words``; ``n_hit``, its words inside any
    occurrence; ``items``, the distinct ids of the items found; ``spans``, the
    merged stretches of hit words as character offsets; with ``cut``, also ``text``
    without them. Null texts have no words. An empty benchmark hits nothing.
    """
    spark = documents.sparkSession
    total = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(total / BLOCK_BYTES))
    number = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    sent = []
    for block in range(blocks):
        items = benchmark.filter(number == block).select("item_id", "text").toArrow()
        sent.append(spark.sparkContext.broadcast((items.column(0).to_pylist(), benchmark_windows(items.column(1).to_pylist(), width))))

    def search(shard: Shard) -> tuple[np.ndarray, dict[int, set]]:
        marks = np.zeros(len(shard.hashes) + 1, np.int64)
        items: dict[int, set] = {}
        for block in sent:
            names, windows = block.value
            found, at = _find(shard, windows)
            np.add.at(marks, at, 1)
            np.add.at(marks, at + windows.lengths[found], -1)
            texts = np.searchsorted(shard.bounds, at, side="right") - 1
            for text, window in np.unique(np.stack([texts, found]), axis=1).T.tolist():
                own = windows.owners[windows.owner_bounds[window] : windows.owner_bounds[window + 1]]
                items.setdefault(text, set()).update(names[item] for item in own.tolist())
        return np.cumsum(marks[:-1]) > 0, items

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: dict[str, list] = {"n_words": [], "n_hit": [], "items": [], "spans": []}
            texts = []
            for shard in _shards(batch.column(1)):
                hit, items = search(shard)
                counts = per_text(hit, shard.bounds)
                columns["n_words"] += np.diff(shard.bounds).tolist()
                columns["n_hit"] += counts.tolist()
                first_text = first_word = 0
                for part, words in shard.parts:
                    size, own = len(words.bounds) - 1, hit[first_word : first_word + len(words.starts)]
                    for text in range(size):
                        columns["items"].append(list(items.get(first_text + text, ())))
                        spans, rest = _removed(part, words, own, text) if counts[first_text + text] else ([], None)
                        columns["spans"].append(spans)
                        texts.append(rest)
                    first_text, first_word = first_text + size, first_word + len(words.starts)
            arrays = [
                pa.array(columns["n_words"], pa.int64()), pa.array(columns["n_hit"], pa.int64()),
                pa.array(columns["items"], pa.list_(item_type)),
                pa.array(columns["spans"], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
            ]
            names = ["document", *columns]
            if cut:
                changed = pa.array([text is not None for text in texts], pa.bool_())
                arrays.append(pa.compute.if_else(changed, pa.array(texts, pa.string()), batch.column(1).cast(pa.string())))
                names.append("text")
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], names)

    item_type = benchmark.select("item_id").limit(0).toArrow().schema.field(0).type
    others = [F.col(f"`{name}`") for name in documents.columns if name != "text"]
    rows = documents.select(F.struct(*others).alias("document"), "text")
    kind = rows.schema["document"].dataType.simpleString()
    item = benchmark.schema["item_id"].dataType.simpleString()
    schema = f"document {kind}, n_words long, n_hit long, items array<{item}>, spans array<struct<start: long, end: long>>"
    return rows.mapInArrow(run, schema + (", text string" if cut else ""))
