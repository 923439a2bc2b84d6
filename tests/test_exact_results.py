"""Edge cases of readers, quantiles and row spreading, on rows made up for the tests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from panelspark.models.backtest import spread_rows
from panelspark.operators.facts import dedup_latest_filed, resolved_observations
from panelspark.operators.ranks import add_global_rank, exact_quantiles, sketched_quantiles
from panelspark.sources.csv import read_csv_table, write_csv_table
from panelspark.sources.profiles import read_company_profiles


def test_csv_keeps_spaces_and_empty_text(spark, tmp_path):
    rows = [("  Acme  ", 1), ("", 2), (None, 3), ('a,"b"\n c', 4), ("NA", 5)]
    write_csv_table(spark.createDataFrame(rows, "title string, n int"), f"{tmp_path}/csv")
    found = read_csv_table(spark, f"{tmp_path}/csv", spark.createDataFrame([], "title string, n int").schema)
    assert sorted(map(tuple, found.collect()), key=lambda row: row[1]) == rows


def test_only_valid_profile_documents_count(spark):
    expected = {
        '{"sic":"3674"}': "3674", "{'sic':'3674'}": None, '{"sic":"3674"} junk': None, '{"sic":"1"},{"sic":"2"}': None,
        '{"sic":3.674e3}': "3674", '{"sic":3670}': "3670", '{"sic":" 36 "}': " 36 ", '{"sic":""}': "", "{}": None,
    }
    docs = list(expected)
    found = read_company_profiles(spark.createDataFrame(list(enumerate(docs)), "cik long, doc string")).collect()
    assert {docs[row.cik]: row.sic for row in found} == expected


@pytest.mark.parametrize("quantiles", [exact_quantiles, sketched_quantiles])
def test_quantiles_match_the_one_task_version(spark, quantiles):
    value = F.when(F.col("id") % 11 > 0, F.pmod(F.xxhash64("id"), F.lit(500)) / 7)
    rows = spark.range(3000).select(F.when(F.col("id") % 5 > 0, F.col("id") % 5).alias("g"), value.alias("v"))
    probs = [0.01, 0.5, 0.8]
    expected = {r.g: r.q for r in rows.groupBy("g").agg(F.percentile("v", F.lit(probs)).alias("q")).collect()}
    found = {r.g: r.quantiles for r in quantiles(rows, "v", probs, ["g"]).collect()}
    assert found.keys() == expected.keys()
    for group, own in found.items():
        assert own == pytest.approx(expected[group])


def test_quantiles_of_large_uneven_groups(spark):
    """One group holds most rows, half of them equal, and its values span many magnitudes."""
    value = F.when(F.col("id") % 2 > 0, 3.5).otherwise(F.exp(F.pmod(F.xxhash64("id"), F.lit(100_003)) / 3000 - 10))
    rows = spark.range(60_000).select((F.col("id") % 50 == 0).alias("g"), value.alias("v"))
    probs = [0.0, 0.01, 0.25, 0.7501, 0.99, 1.0]
    expected = {r.g: r.q for r in rows.groupBy("g").agg(F.percentile("v", F.lit(probs)).alias("q")).collect()}
    assert {r.g: r.quantiles for r in exact_quantiles(rows, "v", probs, ["g"], narrow_from=0).collect()} == {g: pytest.approx(q) for g, q in expected.items()}
    whole = exact_quantiles(rows, "v", probs, narrow_from=0).first().quantiles
    assert whole == pytest.approx(rows.agg(F.percentile("v", F.lit(probs))).first()[0])
    assert not exact_quantiles(rows.limit(0), "v", probs, narrow_from=0).count()


def test_quantiles_do_not_depend_on_the_sketch(spark, monkeypatch):
    """Ranges that miss every quantile still lead to the exact values."""
    misplaced = lambda values, value, probs, by: values.groupBy(*by).agg(F.array(*[F.lit(-5.0 - p) for p in probs]).alias("quantiles"))
    monkeypatch.setattr("panelspark.operators.ranks.sketched_quantiles", misplaced)
    found = exact_quantiles(spark.range(1001).withColumn("v", F.col("id") * 2), "v", [0.25, 0.5], narrow_from=0).first()
    assert found.quantiles == [500.0, 1000.0]


def test_series_are_read_once_and_shuffled_once(spark, odd):
    series, tags = (spark.read.parquet(os.path.join(odd, f"{name}.parquet")) for name in ("fact_series", "tag_dictionary"))
    latest = dedup_latest_filed(resolved_observations(series, tags))
    plan = latest._jdf.queryExecution().executedPlan().toString()
    assert plan.count("fact_series.parquet") == 1
    assert plan.count("Exchange hashpartitioning(cik") == 1


def test_global_rank_counts_every_row_once(spark):
    ranked = add_global_rank(spark.range(1000).select((F.col("id") % 3).alias("a"), "id"), "a", "id").collect()
    ordered = sorted(ranked, key=lambda row: (row.a, row.id))
    assert [row["rank"] for row in ordered] == list(range(1, 1001))


def test_rows_of_one_model_spread_over_tasks(spark):
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")
    try:
        rows = spread_rows(spark.range(5000).withColumn("model_id", F.lit(1)))
        assert rows.groupBy(F.spark_partition_id()).count().count() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    finally:
        spark.conf.set(merging, "true")
