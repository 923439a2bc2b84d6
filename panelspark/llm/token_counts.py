"""Token counts by merging all words of a batch at once.

Byte-pair encoding repeats one step: join the adjacent pair with the lowest
rank. Here the symbols of many words lie in one ragged array, and every round
joins the lowest-ranked pair of each word at the same time. What is left of a
word when no pair can be joined is its number of tokens.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panelspark.llm.chunks import ChunkMemo, text_groups

_NO_RANK = np.iinfo(np.int64).max
_PLAIN = regex.compile(r"[\x00-\x7FÀ-ɏ]*")
#: Characters that can be part of a word but do not stand for their own byte.
_CONTROL = regex.compile(r"[\x00-\x08\x0E-\x1F\x7F]")


class MergeTable:
    """The merges of a byte-level BPE tokenizer file as arrays sorted by pair."""

    def __init__(self, model: dict):
        if model["type"] != "BPE" or model.get("ignore_merges") or model.get("continuing_subword_prefix"):
            raise ValueError("only plain BPE tokenizer files are supported")
        vocabulary = model["vocab"]
        self._width = max(vocabulary.values()) + 1
        suffix = model.get("end_of_word_suffix") or ""
        self._inner = np.full(512, -1, np.int64)
        self._last = np.full(512, -1, np.int64)
        for code in range(512):
            self._inner[code] = vocabulary.get(chr(code), -1)
            self._last[code] = vocabulary.get(chr(code) + suffix, -1)
        merges = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        pairs = np.array([vocabulary[a] * self._width + vocabulary[b] for a, b in merges], np.int64)
        joined = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        self._order = np.argsort(pairs)
        self._pairs = pairs[self._order]
        self._joined = joined
        made = np.full(self._width, -1)
        np.maximum.at(made, joined, np.arange(len(merges)))
        parts = np.stack([pairs // self._width, pairs % self._width])
        #: A merge can join all its places in a word at once if no pair made by it ranks lower.
        self._at_once = bool((made[parts] < np.arange(len(merges))).all())

    def _ranks(self, symbols: np.ndarray, last: np.ndarray) -> np.ndarray:
        ranks = np.full(len(symbols), _NO_RANK)
        wanted = symbols[:-1] * self._width + symbols[1:]
        place = np.minimum(np.searchsorted(self._pairs, wanted), len(self._pairs) - 1)
        found = (self._pairs[place] == wanted) & ~last[:-1]
        ranks[:-1][found] = self._order[place[found]]
        return ranks

    def count(self, words: list[str]) -> np.ndarray:
        """Tokens of each byte-level word; every word has at least one character."""
        counts = np.zeros(len(words), np.int64)
        if not words:
            return counts
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        lengths = np.array([len(word) for word in words])
        owner = np.repeat(np.arange(len(words)), lengths)
        last = np.zeros(len(codes), bool)
        last[np.cumsum(lengths) - 1] = True
        symbols = np.where(last, self._last[codes], self._inner[codes])
        if (symbols < 0).any():
            raise ValueError("the vocabulary lacks a byte")
        while len(symbols):
            ranks = self._ranks(symbols, last)
            starts = np.flatnonzero(np.concatenate([[True], last[:-1]]))
            sizes = np.diff(np.append(starts, len(symbols)))
            lowest = np.minimum.reduceat(ranks, starts)
            done = lowest == _NO_RANK
            counts[owner[starts[done]]] = sizes[done]
            chosen = (ranks == np.repeat(lowest, sizes)) & (ranks != _NO_RANK)
            places = np.flatnonzero(chosen)
            if self._at_once:  # of overlapping places, as in "aaa", every other one counts
                run = np.flatnonzero(np.diff(places, prepend=-2) != 1)
                inside = np.arange(len(places)) - np.repeat(run, np.diff(np.append(run, len(places))))
                places = places[inside % 2 == 0]
            else:
                places = places[np.diff(owner[places], prepend=-1) != 0]
            symbols[places] = self._joined[ranks[places]]
            last[places] = last[places + 1]
            keep = np.repeat(~done, sizes)
            keep[places + 1] = False
            symbols, last, owner = symbols[keep], last[keep], owner[keep]
        return counts


class TokenCounter:
    """Counts tokens of whole texts as the tokenizer file's own library does."""

    def __init__(self, tokenizer_path: str):
        with open(tokenizer_path, encoding="utf-8") as file:
            spec = json.load(file)
        self._tokenizer = Tokenizer.from_file(tokenizer_path)
        self._merges = MergeTable(spec["model"])
        special = [token["content"] for token in spec["added_tokens"]]
        self._special = regex.compile("|".join(map(regex.escape, special)) or r"(?!)")
        self._split, self._byte_level = self._fast_split(spec)
        self.memo = ChunkMemo(self._count)

    @staticmethod
    def _fast_split(spec: dict) -> tuple[regex.Pattern | None, dict[int, str]]:
        """The split pattern of a lower-casing word tokenizer, and the characters that stand for bytes."""
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [code for code in range(256) if code not in visible]
        letters = {code: chr(code) for code in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}
        steps = (spec.get("pre_tokenizer") or {}).get("pretokenizers", [])
        normal = [step["type"] for step in (spec.get("normalizer") or {}).get("normalizers", [])]
        if [s["type"] for s in steps] != ["Split", "ByteLevel"] or normal != ["NFC", "Replace", "Lowercase"]:
            return None, letters
        if steps[0]["behavior"] != "Removed" or not steps[0]["invert"] or steps[1]["use_regex"]:
            return None, letters
        return regex.compile(steps[0]["pattern"]["Regex"]), letters

    def _words(self, text: str) -> list[str]:
        """Pre-tokens of a piece of text in byte-level characters.

        Latin text takes a short way through the file's own pattern; for all
        other text the library normalizes and splits.
        """
        if self._split and _PLAIN.fullmatch(text) and "İ" not in text:
            found = self._split.findall(text.lower())
            if text.isascii() and not _CONTROL.search(text):
                return found
            return ["".join(map(self._byte_level.__getitem__, word.encode())) for word in found]
        if self._tokenizer.normalizer:
            text = self._tokenizer.normalizer.normalize_str(text)
        return [word for word, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def _count(self, chunks: list[str]) -> list[int]:
        words: list[str] = []
        ends = np.zeros(len(chunks) + 1, np.int64)
        specials = np.zeros(len(chunks), np.int64)
        for place, chunk in enumerate(chunks):
            if self._special.search(chunk):
                specials[place] = len(self._special.findall(chunk))
                for part in self._special.split(chunk):
                    words += self._words(part)
            else:
                words += self._words(chunk)
            ends[place + 1] = len(words)
        sums = np.concatenate([[0], np.cumsum(self._merges.count(words))])
        return (sums[ends[1:]] - sums[ends[:-1]] + specials).tolist()

    def count(self, texts: list[str]) -> list[int]:
        return [sum(values) for group in text_groups(texts) for values in self.memo.values(group)]


_counters: dict[str, TokenCounter] = {}


def count_tokens(
    documents: DataFrame, tokenizer_path: str, max_tokens: int = 2048, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Bytes and tokens of every whole text, and whether it has more than ``max_tokens``.

    ``tokenizer_path`` names a byte-level BPE file that every executor can open.
    No begin or end tokens are added; strings of special tokens inside a text
    count as one token each. A null text is empty and has no tokens. Columns
    other than ``key`` and ``text`` are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer_path not in _counters:
            _counters[tokenizer_path] = TokenCounter(tokenizer_path)
        counter = _counters[tokenizer_path]
        for batch in batches:
            counts = counter.count([value or "" for value in batch.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(counts, pa.int64())], ["id", "n_bytes", "n_tokens"]
            )

    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
    rows = documents.select(F.col(key).alias("id"), F.col(text).alias("text"), size.alias("n_bytes"))
    kind = rows.schema["id"].dataType.simpleString()
    counted = rows.mapInArrow(run, f"id {kind}, n_bytes long, n_tokens long")
    return counted.select(
        F.col("id").alias(key), "n_bytes", "n_tokens", (F.col("n_tokens") > max_tokens).alias("over_limit")
    )
