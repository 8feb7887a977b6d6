"""What the jobs read while their result is computed."""

from __future__ import annotations

import os

import pytest

from shelfstream.plans import inventory, sales

from tests.conftest import data_root


@pytest.mark.parametrize("job", [
    sales.running_units, sales.running_profit, sales.classify_late_lines, inventory.running_stock,
    inventory.detect_stockouts, inventory.build_baskets], ids=lambda job: job.__name__)
def test_ordered_scans_decode_a_topic_once(spark, job):
    """The scans read typed rows that were written once, not the records again."""
    plan = job(spark, os.path.join(data_root(), "sf0.001"))._jdf.queryExecution().optimizedPlan()
    leaves = plan.collectLeaves().mkString("\n").split("\n")
    assert any("RDD" in leaf for leaf in leaves)
    topics = [leaf for leaf in leaves if leaf.startswith("Relation") and "value#" in leaf]
    assert len(topics) == (job is sales.running_profit)      # its price versions come from the catalog


@pytest.mark.parametrize("job", [sales.running_units_in_window, inventory.running_stock], ids=lambda job: job.__name__)
def test_running_totals_join_nothing(spark, job):
    """A join would shuffle and sort all lines once more."""
    plan = job(spark, os.path.join(data_root(), "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" in plan and "Join" not in plan
