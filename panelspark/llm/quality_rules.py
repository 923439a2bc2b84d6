"""Quality rules as a short-circuit cascade.

A document fails if any rule rejects it, so most rules need not run on a
document that an earlier one has rejected. A sample gives each rule's time and
share of rejections; rules then run in the order of rejections per second. The
order changes the cost only, never the verdict.
"""

from __future__ import annotations

import re
import time
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.llm.labelled import sent_labels
from panelspark.llm.text import (
    WHITE_SPACE, alphabet, find_words, hash_windows, hash_words, mix, per_text, slices,
)
from panelspark.session import materialize

_LETTERS = alphabet(WHITE_SPACE)
_STARTS_CHARACTER = (np.arange(256) & 0xC0) != 0x80
_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))

_WORD = re.compile(r"[^\W\d_]+")
#: The words of so many texts are counted before they are passed on.
COUNTED_TEXTS = 1000


class Text(NamedTuple):
    """A whole text in UTF-8, with what every rule may use of it."""

    data: bytes
    words: int
    word_chars: int
    symbols: int
    lines: int
    repeated_lines: int


class Rule(NamedTuple):
    name: str
    rejects: Callable[[Text], bool]


def _shouts(text: Text) -> bool:
    letters = sum(map(str.isalpha, content := text.data.decode()))
    return 2 * sum(map(str.isupper, content)) > letters


def _dominated(text: Text) -> bool:
    words = text.data.split()
    return max(Counter(words).values()) * 4 > len(words)


def _few_letters(text: Text) -> bool:
    return 5 * sum(any(map(str.isalpha, word)) for word in text.data.decode().split()) < 3 * text.words


#: The rules that need no labels. A text passes if no rule rejects it.
RULES = (
    Rule("more than a symbol per ten words", lambda text: 10 * text.symbols > text.words),
    Rule("mean word length outside 2 to 12", lambda text: not 2 * text.words <= text.word_chars <= 12 * text.words),
    Rule("over half of the lines repeat", lambda text: 2 * text.repeated_lines > text.lines),
    Rule("over half of the letters are capitals", _shouts),
    Rule("one word makes up a quarter of the text", _dominated),
    Rule("under three fifths of the words have a letter", _few_letters),
)


def abuse_rule(documents: DataFrame, labels: DataFrame) -> Rule:
    """Reject texts with at least two abusive words, and one in 400 words or more.

    The abusive words are learned, in any language, from the texts that ``labels``
    (``doc_id``, ``toxic``: 0 or 1) marks: a word is abusive if it is in at least five
    toxic texts and in a hundredth of them, and ten times as frequent there as in
    the other labelled texts. So their number does not grow with the table. Words
    that clean texts use as well do not count. Without toxic texts the rule
    rejects nothing.
    """
    marks = labels.filter("toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("long").alias("toxic"))
    marked = documents.select("doc_id", "text").join(sent_labels(marks), "doc_id").select("toxic", "text")

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (batch.slice(first, COUNTED_TEXTS) for batch in batches for first in range(0, batch.num_rows, COUNTED_TEXTS)):
            counts: Counter[tuple[str, int]] = Counter()
            for toxic, text in zip(*(column.to_pylist() for column in part.columns), strict=True):
                counts.update((word, toxic) for word in {"", *_WORD.findall((text or "").lower())})
            rows = [(word, uses * toxic, uses * (1 - toxic)) for (word, toxic), uses in counts.items()]
            columns = list(zip(*rows, strict=True)) or [()] * 3
            arrays = [pa.array(values, kind) for values, kind in zip(columns, (pa.string(), pa.int64(), pa.int64()), strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, ["word", "toxic", "clean"])

    uses = materialize(
        marked.mapInArrow(words, "word string, toxic long, clean long")
        .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).filter("toxic >= 5 or word = ''")
    )
    total = uses.filter("word = ''").first()  # every text counts as having the empty word
    toxic, clean = (total.toxic, total.clean) if total else (0, 0)
    often = (F.col("toxic") * 100 >= toxic) & (F.col("toxic") * clean > 10 * toxic * (F.col("clean") + 1))
    abusive = frozenset(row.word for row in uses.filter("word <> ''").filter(often).select("word").collect())

    def rejects(text: Text) -> bool:
        found = sum(map(abusive.__contains__, _WORD.findall(text.data.decode().lower())))
        return found > 1 and 400 * found > text.words

    return Rule("an abusive word in 400", rejects)


def _repeated_lines(data: bytes) -> tuple[int, int]:
    """Lines with a word, and how many of them equal an earlier line."""
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    return len(lines), len(lines) - len(set(lines))


class Measured(NamedTuple):
    """The base figures of the texts of one slice."""

    texts: list[Text]
    repeated_words: np.ndarray


def measure(column: pa.Array) -> Iterator[Measured]:
    for part in slices(column):
        words = find_words(part, _LETTERS)
        inside = np.zeros(len(part.data) + 1, np.int8)
        inside[words.starts] += 1
        np.subtract.at(inside, words.ends, 1)
        chars = per_text(np.cumsum(inside[:-1], dtype=np.int8) * _STARTS_CHARACTER[part.data], part.offsets)
        symbols = per_text(_SYMBOL[part.data], part.offsets)
        counts = np.diff(words.bounds)
        owner = np.repeat(np.arange(len(counts)), counts)
        windows, starts = hash_windows(hash_words(part, words, _LETTERS), words.bounds, 3)
        windows = mix(windows + owner[starts].astype(np.uint64))
        order = np.argsort(windows)
        ranked = windows[order]
        same = ranked[1:] == ranked[:-1]
        repeated = np.zeros(len(ranked), bool)
        repeated[1:] |= same
        repeated[:-1] |= same
        found = starts[order[repeated]]
        marks = np.zeros(len(owner), bool)
        for step in range(3):
            marks[found + step] = True
        data = part.data.tobytes()
        texts = []
        for place, (start, stop) in enumerate(zip(part.offsets[:-1], part.offsets[1:], strict=True)):
            own = data[start:stop]
            texts.append(Text(own, int(counts[place]), int(chars[place]), int(symbols[place]), *_repeated_lines(own)))
        yield Measured(texts, per_text(marks, words.bounds))


def _base_failed(text: Text, repeated_words: int) -> bool:
    return text.words < 50 or 100 * repeated_words > 50 * text.words


def order_rules(documents: DataFrame, rules: Sequence[Rule] = RULES, sample: int = 1000, seed: int = 0) -> list[Rule]:
    """The rules, those with the most rejections per second on a sample of about ``sample`` texts first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spent, rejected = np.zeros(len(rules)), np.zeros(len(rules))
        for batch in batches:
            for part in measure(batch.column(0)):
                texts = [t for t, n in zip(part.texts, part.repeated_words, strict=True) if not _base_failed(t, n)]
                for place, rule in enumerate(rules):
                    began = time.perf_counter()
                    rejected[place] += sum(map(rule.rejects, texts))
                    spent[place] += time.perf_counter() - began
        yield pa.RecordBatch.from_pydict({"rule": list(range(len(rules))), "rejected": rejected, "spent": spent})

    total = documents.count()
    if not total:
        return list(rules)
    rows = documents.select("text").sample(min(1.0, sample / total), seed)
    figures = rows.mapInArrow(run, "rule long, rejected double, spent double").groupBy("rule")
    worth = {r.rule: r.worth for r in figures.agg((F.sum("rejected") / (F.sum("spent") + 1e-9)).alias("worth")).collect()}
    return [rules[place] for place in sorted(range(len(rules)), key=lambda place: -worth.get(place, 0.0))]


def apply_quality_rules(documents: DataFrame, rules: Sequence[Rule] = RULES, sample: int = 1000) -> DataFrame:
    """Judge every whole text of (``doc_id``, ``text``).

    Words are separated by ASCII white space. Base figures: ``n_words``;
    ``word_chars``, the characters in words; ``n_symbols``, characters of
    ``#*$%&|<>``; ``n_dup_lines``, lines with a word that equal an earlier line;
    ``n_repeat_words``, words in three-word windows that the text has at least
    twice. ``base_failed``: under 50 words, or over half of them repeated.
    ``failed_rule`` is the first rule of the cascade that rejected the text, null
    if it failed the base test or was kept; ``kept`` is the verdict. A null text
    is an empty one and fails. Other columns are not read.
    """
    ordered = order_rules(documents, rules, sample)
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    types = dict.fromkeys(counts, pa.int64()) | {"base_failed": pa.bool_(), "kept": pa.bool_(), "failed_rule": pa.string()}
    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, {' long, '.join(counts)} long, base_failed boolean, kept boolean, failed_rule string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for part in measure(batch.column(1)):
                for text, repeated in zip(part.texts, part.repeated_words.tolist(), strict=True):
                    failed = _base_failed(text, repeated)
                    rule = None if failed else next((rule.name for rule in ordered if rule.rejects(text)), None)
                    rows.append((*text[1:4], text.repeated_lines, repeated, failed, not failed and rule is None, rule))
            columns = list(zip(*rows, strict=True)) or [()] * len(types)
            arrays = [pa.array(values, kind) for values, kind in zip(columns, types.values(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], ["doc_id", *types])

    return documents.select("doc_id", "text").mapInArrow(run, schema)


def keep_good_documents(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """The rows of ``documents`` whose ``text`` passes, with all their columns."""
    ordered = order_rules(documents, rules)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [
                not _base_failed(text, repeated) and not any(rule.rejects(text) for rule in ordered)
                for part in measure(batch.column("text"))
                for text, repeated in zip(part.texts, part.repeated_words.tolist(), strict=True)
            ]
            yield batch.filter(pa.array(kept, pa.bool_()))

    return documents.mapInArrow(run, documents.schema)
