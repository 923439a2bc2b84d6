"""Importance resampling towards a target text collection, by hashed n-grams of up to three words."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.llm.byte_words import DIGITS, LETTERS, cut_words, text_bytes, word_table
from panelspark.operators.ranks import add_global_rank
from panelspark.session import materialize

BUCKETS = 10_000
_WORDS = word_table(LETTERS + DIGITS)


def _checksums(text: bytes) -> Iterator[list[int]]:
    """Checksums of all runs of one to three words, joined by spaces; each list covers one piece of the text.

    A run's checksum continues that of the run without its last word. The first list of
    a piece holds its single words.
    """
    carried: list[bytes] = []
    for words in cut_words(text, _WORDS):
        known = len(carried)
        words = carried + words
        led = [b" " + word for word in words]
        one = list(map(crc32, words))
        two = list(map(crc32, led[1:], one))
        three = list(map(crc32, led[2:], two))
        yield one[known:]
        yield two[max(known - 1, 0) :]
        yield three[max(known - 2, 0) :]
        carried = words[-2:]


def _bucket_counts(texts: DataFrame) -> Counter:
    """How many runs of words fall into each bucket; ``BUCKETS`` numbers at most reach the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for batch in batches:
            for text in text_bytes(batch.column(0)):
                for sums in _checksums(text):
                    total.update([value % BUCKETS for value in sums])
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(total.keys(), pa.int32()), "n": pa.array(total.values(), pa.int64())})

    rows = texts.select("text").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    return Counter({row.bucket: row.n for row in rows.collect()})


def bucket_gains(raw: Counter, target: Counter) -> list[int]:
    """Per bucket the log ratio of its smoothed shares in the target and in the raw texts, in thousandths."""
    raw_total, target_total = float(raw.total() + BUCKETS), float(target.total() + BUCKETS)
    return [
        math.floor(1000 * math.log((target[b] + 1) * raw_total / ((raw[b] + 1) * target_total)))
        for b in range(BUCKETS)
    ]


def sample_towards(documents: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``min_words`` words, preferring those that read like ``target``.

    Returns every document's doc_id, n_features, weight, score and rank; rank is null if
    it isn't drawn. The weight adds up the gains of all runs of one to three words; the
    score adds Gumbel noise from a hash of the id, so that the highest scores are a
    weighted sample without replacement, the same in every run. Ties go to the smaller id.

    A null text is empty: weight 0, no features, never drawn. A document without an id
    counts as a text of the collection, but has no score and is never drawn. Without
    target texts all words weigh by their rarity alone. Other columns are ignored.
    """
    documents = documents.select("doc_id", "text")
    gains = bucket_gains(_bucket_counts(documents), _bucket_counts(target))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, features, weights = [], [], []
            for text in text_bytes(batch.column("text")):
                n_words = n_features = weight = 0
                for place, sums in enumerate(_checksums(text)):
                    n_features += len(sums)
                    n_words += 0 if place % 3 else len(sums)
                    weight += sum([gains[value % BUCKETS] for value in sums])
                words.append(n_words)
                features.append(n_features)
                weights.append(weight)
            columns = {"doc_id": batch.column("doc_id"), "n_words": words, "n_features": features, "weight": weights}
            yield pa.RecordBatch.from_pydict(columns)

    kind = documents.schema["doc_id"].dataType.simpleString()
    weighed = documents.mapInArrow(weigh, f"doc_id {kind}, n_words long, n_features long, weight long")
    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10)
    gumbel = F.floor(-1000 * F.log(-F.log((noise.cast("long") + 0.5) / 4294967296.0)))
    scored = materialize(
        weighed.withColumn("score", F.col("weight") + gumbel)
        .withColumn("_left_out", (F.col("n_words") < min_words) | F.col("doc_id").isNull())
        .withColumn("_falling", -F.col("score"))
    )
    drawn = scored.filter("not _left_out").count() * percent // 100
    ranked = add_global_rank(scored, "_left_out", "_falling", "doc_id")
    rank = F.when(~F.col("_left_out") & (F.col("rank") <= drawn), F.col("rank").cast("long"))
    return ranked.select("doc_id", "n_features", "weight", "score", rank.alias("rank"))
