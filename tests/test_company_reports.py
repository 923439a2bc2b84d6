"""Watchlist outcomes, trailing years, leadership spells and closest peers against reference SQL and small rows."""

from __future__ import annotations

import numpy as np
import pytest

from panelspark.operators.neighbours import closest_rows
from panelspark.plans import outcomes, outcomes_sql, peers, peers_sql, trailing, trailing_sql
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck

CASES = [
    (outcomes.run_watchlist_outcomes, outcomes_sql.WATCHLIST_OUTCOMES_SQL),
    (trailing.run_trailing_year_panel, trailing_sql.TRAILING_YEAR_PANEL_SQL),
    (peers.run_leadership_spells, peers_sql.LEADERSHIP_SPELLS_SQL),
    (peers.run_closest_peers, peers_sql.CLOSEST_PEERS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,reference", CASES, ids=[case[0].__name__ for case in CASES])
def test_job_matches_reference_sql(spark, folder, job, reference):
    root = data_dir(folder)
    expected = duck(root).sql(reference).df()
    assert len(expected)
    assert_same_rows(job(spark, root), expected)


def test_closest_rows_are_exact_across_blocks(spark):
    points = np.random.default_rng(3).integers(-9, 9, (300, 3)).astype(float)
    rows = [(place % 2, f"{place:04}", point.tolist()) for place, point in enumerate(points)] + [(2, "only", [0.0, 0.0, 0.0])]
    found = closest_rows(spark.createDataFrame(rows, "group int, key string, point array<double>"), k=4, block_rows=20)
    got = {(r.group, r.key, r["rank"]): (r.peer, r.distance) for r in found.collect()}
    assert len(got) == 300 * 4
    for group, key, point in rows[:300]:
        others = sorted((np.linalg.norm(np.subtract(point, p)).round(9), k) for g, k, p in rows if g == group and k != key)[:4]
        for rank, (distance, peer) in enumerate(others, 1):
            assert got[group, key, rank][0] == peer and got[group, key, rank][1] == pytest.approx(distance, abs=1e-8)


def test_spells_end_with_the_next_row(spark):
    rows = [("a", year, "A", "1", value, 1.0) for year, value in [(2001, 2.0), (2002, 1.0), (2004, 0.5), (2005, 3.0)]]
    rows += [("b", 2001, "B", "1", 0.0, 1.0)]
    found = peers.leadership_spells(spark.createDataFrame(rows, "cik string, year int, company_name string, sic string, value double, threshold_80th double"))
    assert sorted(tuple(row) for row in found.collect()) == [
        ("a", 2001, 2002, 2, "A", "1", 1.0, 1.0, 2004, 0.5, 1.0), ("a", 2005, 2005, 1, "A", "1", 3.0, 1.0, None, None, None),
    ]


def test_trailing_year_is_put_together_from_reports(spark):
    rows = [
        ("2020-01-01", "2020-12-31", 100.0), ("2020-01-01", "2020-03-31", 20.0), ("2021-01-01", "2021-03-31", 30.0),
        ("2021-01-01", "2021-06-30", 70.0), ("2021-04-01", "2021-06-30", 40.0),
    ]
    facts = spark.createDataFrame(rows, "start string, end string, val double").selectExpr(
        "1L as cik", "'t' as tag", "to_date(start) as start", "to_date(end) as end", "val", "to_date(end) as filed", "'x' as accn", "0 as pos"
    )
    found = {str(r.end): r.val for r in trailing.trailing_values(facts).collect()}
    assert found == {"2020-12-31": 100.0, "2021-03-31": 110.0}
