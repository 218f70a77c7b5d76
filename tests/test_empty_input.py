"""Tests that every predefined plan handles empty input tables."""

import pyarrow.compute as pc
import pytest

from eventferry.plans import ingest
from eventferry.plans.catalog import PLANS


@pytest.mark.parametrize("data_dir", ["empty"], indirect=True)
@pytest.mark.parametrize("plan", PLANS.values())
def test_empty_tables_produce_empty_result(plan, plan_result):
    if plan is ingest.stream_progress_metrics:
        plan_result = plan_result.filter(pc.field("input_records") > 0)
    assert plan_result.num_rows == 0
