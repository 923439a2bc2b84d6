"""Nearest vectors, the sample towards a target and the source audit against plain versions of themselves."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pytest

from panelspark.llm.nearest_vectors import find_nearest
from panelspark.llm.source_audit import audit_sources
from panelspark.llm.source_audit_sql import SOURCE_AUDIT_SQL
from panelspark.llm.target_sample import sample_towards
from panelspark.sources.tables import read_table

VECTORS = "vec_id long, embedding array<float>, score string"


def exact_neighbours(rows, query, k):
    """The k nearest (id, distance) of one query by comparing it with every other row."""
    own = np.array(dict(rows)[query], np.float32).astype(float)
    apart = [(math.dist(own, np.array(v, np.float32).astype(float)), i) for i, v in rows if i != query and len(v) == len(own)]
    return [(i, d) for d, i in sorted(apart)[:k]]


def test_few_vectors_are_ranked_exactly(spark):
    plain = [(i, [float(i % 7), 1.0, float(i // 7)]) for i in range(40)] + [(100 + i, [2.0, 1.0, 3.0]) for i in range(30)]
    odd = [(200, None), (201, [0.0, 0.0, 0.0]), (202, [1.0, None, 2.0]), (203, [math.nan, 1.0, 1.0]), (204, [math.inf, 1.0, 1.0]),
           (205, []), (None, [1.0, 1.0, 1.0]), (0, [0.0, 1.0, 0.0])]
    short = [(300, [1.0, 2.0]), (301, [2.0, 2.0])]
    table = spark.createDataFrame([(i, v, "extra") for i, v in plain + odd + short], VECTORS)
    queries = table.filter("vec_id in (0, 17, 110, 201, 202, 300)")
    found = find_nearest(table, queries, shard_rows=25).orderBy("query_id", "rank").collect()
    for query in (0, 17, 110, 300):
        own = [row for row in found if row.query_id == query]
        expected = exact_neighbours(plain + short, query, 10)
        assert [row["rank"] for row in own] == list(range(1, len(expected) + 1))
        assert [row.vec_id for row in own] == [i for i, _ in expected]
        assert [row.score for row in own] == pytest.approx([d for _, d in expected])
    assert {row.query_id for row in found} == {0, 17, 110, 300}


def test_no_vectors_give_no_neighbours(spark):
    table = spark.createDataFrame([], VECTORS)
    assert find_nearest(table, table).count() == 0


def test_most_true_neighbours_are_found(spark):
    points = np.random.default_rng(3).normal(size=(3000, 24)).astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist(), "") for i, v in enumerate(points)], VECTORS)
    found = {(row.query_id, row.vec_id) for row in find_nearest(table, table.filter("vec_id % 50 = 0"), shard_rows=1500).collect()}
    apart = ((points[::50, None].astype(float) - points) ** 2).sum(-1)
    truth = {(50 * i, int(j)) for i, row in enumerate(apart) for j in np.argsort(row)[1:11]}
    assert len(found) == len(truth)
    assert len(found & truth) >= 0.9 * len(truth)


def runs_of(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) % 10000 for run in runs]


def expected_sample(documents, target):
    raw, wanted = (Counter(b for _, text in rows for b in runs_of(text)[1]) for rows in (documents, target))
    total, target_total = raw.total(), wanted.total()
    rows, eligible = {}, []
    for doc_id, text in documents:
        n_words, buckets = runs_of(text)
        weight = sum(
            math.floor(1000 * math.log((wanted[b] + 1) * (total + 10000) / ((raw[b] + 1) * (target_total + 10000)))) for b in buckets
        )
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[doc_id] = [len(buckets), weight, score, None]
        if n_words >= 20:
            eligible.append((-score, doc_id))
    for rank, (_, doc_id) in enumerate(sorted(eligible)[: 5 * len(eligible) // 100], 1):
        rows[doc_id][3] = rank
    return {doc_id: tuple(values) for doc_id, values in rows.items()}


def sampled(documents, target):
    return {row.doc_id: (row.n_features, row.weight, row.score, row["rank"]) for row in sample_towards(documents, target).collect()}


def test_sample_matches_a_plain_version(spark, sf001):
    documents, target = read_table(spark, sf001, "documents"), read_table(spark, sf001, "benchmark")
    plain = [(row.doc_id, row.text) for row in documents.collect()], [(row.item_id, row.text) for row in target.collect()]
    assert sampled(documents, target) == expected_sample(*plain)


def test_sample_of_odd_rows(spark):
    texts = [None, "", "Ärger, Ä-B c9 " * 10, "x " * 700_000, "\x00\x7f[]", "one\ttwo\nthree", *[f"word{i} and more " * 9 for i in range(60)]]
    documents = spark.createDataFrame([(i, text, 1) for i, text in enumerate(texts)], "doc_id long, text string, rank int")
    target = spark.createDataFrame([("a", "word5 and more"), ("b", None)], "item_id string, text string")
    assert sampled(documents, target) == expected_sample(list(enumerate(texts)), [("a", "word5 and more")])
    assert sampled(documents.limit(0), target.limit(0)) == {}


def audited(documents):
    return sorted((r.lang, r.source, r.part, r.item, r.value, r["rank"]) for r in audit_sources(documents).collect())


def audited_by_sql(documents):
    con = duckdb.connect()
    con.register("documents", documents.toPandas())
    return sorted(con.execute(SOURCE_AUDIT_SQL).fetchall())


def test_audit_matches_its_sql(spark, sf001):
    documents = read_table(spark, sf001, "documents").select("doc_id", "text", "lang", "source")
    assert audited(documents) == audited_by_sql(documents)


def test_audit_of_odd_rows(spark, monkeypatch):
    monkeypatch.setattr("panelspark.llm.source_audit.TILE_SOURCES", 2)
    monkeypatch.setattr("panelspark.llm.source_audit.BUCKET_TERMS", 3)
    rows = [(i, f"Alpha beta {'xyz'[i % 3]} " + "Été " * (i % 5) + "gamma9delta " * (i % 2), "en", f"s{i % 5}") for i in range(150)]
    rows += [(200 + i, "few words", "fr", f"s{i}") for i in range(3)] + [(300, None, None, None), (301, "", "en", "quiet"), (302, "alpha", "en", None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = audited(documents.withColumn("value", documents.doc_id))
    assert found == audited_by_sql(documents)
    assert {row[4] for row in found if row[0] == "fr"} == {0}
    assert audited(documents.limit(0)) == []
