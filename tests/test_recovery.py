"""Tests that job results are unchanged when shuffle output is lost, as on executor failure."""

import pytest

from tests.support import assert_matches_sql
from tillwise.operators import ordered
from tillwise.plans.registry import discover_jobs


@pytest.mark.parametrize(
    "job",
    [
        "stockout_periods",
        "similar_products",
        "customer_identity_clusters",
        "load_orders_typed",
    ],
)
def test_lost_stages_are_recomputed(
    spark, awkward, losing_shuffle_output, monkeypatch, job
):
    monkeypatch.setattr(ordered, "MIN_HOT_ROWS", 5)
    assert_matches_sql(discover_jobs()[job](spark, awkward), job, awkward)
