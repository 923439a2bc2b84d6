"""Quality classification by importance resampling.

Two generative models of hashed n-grams describe wanted texts and all raw texts.
The log ratio of the two says how much a text looks like the wanted ones. A
sample without replacement then favours texts by that weight: each text's weight
gets Gumbel noise, and the highest ones are taken.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.llm.counters import sum_counters
from panelspark.llm.labelled import sent_labels
from panelspark.llm.text import WHITE_SPACE, Words, alphabet, find_words, hash_windows, hash_words, mix, slices
from panelspark.operators.ranks import add_global_rank

_LETTERS = alphabet(WHITE_SPACE, fold_case=True)
_BUCKETS = 1 << 18
_KINDS = 3
_SMOOTHING = 5.0


def text_features(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per slice the hash buckets of all n-grams, and the text that each belongs to.

    N-grams are words, pairs of words, and the first six bytes of words, which stand
    for their stems. Each kind has its own buckets.
    """
    for part in slices(column):
        words = find_words(part, _LETTERS)
        hashes = hash_words(part, words, _LETTERS)
        pairs, starts = hash_windows(hashes, words.bounds, 2)
        stems = hash_words(part, Words(words.starts, np.minimum(words.ends, words.starts + 6), words.bounds), _LETTERS)
        text = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
        buckets = [mix(own) % _BUCKETS + kind * _BUCKETS for kind, own in enumerate((hashes, pairs, stems))]
        yield np.concatenate(buckets).astype(np.int64), np.concatenate([text, text[starts], text]) + part.first


def fit_ratios(documents: DataFrame, wanted: DataFrame) -> np.ndarray:
    """Per bucket the log ratio of its smoothed share in wanted texts and in all texts.

    ``wanted`` lists the ``doc_id`` of wanted texts; at most about ``MOST_LABELS`` are used.
    """
    size = _KINDS * _BUCKETS

    def count(batch: pa.RecordBatch, counts: np.ndarray) -> None:
        chosen = batch.column(1).to_numpy(zero_copy_only=False)
        for buckets, text in text_features(batch.column(0)):
            counts[:size] += np.bincount(buckets, minlength=size)
            counts[size:] += np.bincount(buckets[chosen[text]], minlength=size)

    marks = wanted.select("doc_id").distinct().withColumn("wanted", F.lit(True))
    rows = documents.select("doc_id", "text").join(sent_labels(marks), "doc_id", "left")
    counts = sum_counters(rows.select("text", F.coalesce("wanted", F.lit(False)).alias("wanted")), count, 2 * size)
    raw, target = counts.reshape(2, _KINDS, _BUCKETS).astype(float)
    expected = raw * target.sum(axis=1, keepdims=True) / np.maximum(raw.sum(axis=1, keepdims=True), 1)
    return np.log((target + _SMOOTHING) / (expected + _SMOOTHING)).reshape(-1)


def resample_documents(
    documents: DataFrame, labels: DataFrame, share: float | None = None, temperature: float = 1.0, seed: int = 0
) -> DataFrame:
    """Draw a sample of (``doc_id``, ``text``) that resembles the texts labelled good and not toxic.

    ``labels`` has ``doc_id``, ``quality`` and ``toxic``, each 0 or 1. ``share`` is
    the part of all documents to keep; by default it is the part of the labelled
    ones that are wanted. ``log_weight`` is the log ratio of the text's probabilities
    under the two models, divided by ``temperature``: 1 samples by the ratio itself, more
    lets the noise matter more. Returns every ``doc_id`` with ``log_weight`` and ``kept``. A text without words, or null, has no
    weight and is never kept. The same rows and seed give the same sample.
    """
    good = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    if share is None:
        share = labels.filter("quality is not null").agg(F.avg(good.cast("double"))).first()[0] or 0.0
    sent = documents.sparkSession.sparkContext.broadcast(fit_ratios(documents, labels.filter(good)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums, sizes = np.zeros(batch.num_rows), np.zeros(batch.num_rows)
            for buckets, text in text_features(batch.column(1)):
                sums += np.bincount(text, sent.value[buckets], batch.num_rows)
                sizes += np.bincount(text, minlength=batch.num_rows)
            weights = pa.array(sums / temperature, pa.float64(), mask=sizes == 0)
            yield pa.RecordBatch.from_arrays([batch.column(0), weights], ["doc_id", "log_weight"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    scored = documents.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, log_weight double")
    uniform = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 53)) + 0.5) / float(1 << 53)
    noisy = F.coalesce(F.col("log_weight") - F.log(-F.log(uniform)), F.lit(float("-inf")))
    ranked = add_global_rank(scored.withColumn("draw", -noisy), "draw", "doc_id")
    size = int(round(share * documents.count()))
    return ranked.select(
        "doc_id", "log_weight", ((F.col("rank") <= size) & F.col("log_weight").isNotNull()).alias("kept")
    )
