"""Restatements, value lineage and peer positions agree with their reference SQL on the test tables."""

from __future__ import annotations

import pytest

from panelspark.plans import peers, peers_sql, provenance, provenance_sql
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck

CASES = [
    (provenance.run_restated_facts, provenance_sql.RESTATED_FACTS_SQL),
    (provenance.run_panel_value_lineage, provenance_sql.PANEL_VALUE_LINEAGE_SQL),
    (peers.run_industry_peer_positions, peers_sql.INDUSTRY_PEER_POSITIONS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,reference", CASES, ids=[case[0].__name__ for case in CASES])
def test_job_matches_reference_sql(spark, folder, job, reference):
    root = data_dir(folder)
    expected = duck(root).sql(reference).df()
    assert len(expected)
    assert_same_rows(job(spark, root), expected)
