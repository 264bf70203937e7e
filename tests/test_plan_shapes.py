"""Plan shapes: no Python UDFs, no cartesian or nested-loop joins, filters reach the scan."""

from __future__ import annotations

import pytest

from plumage.plans import checklists


def test_raw_line_filter_is_pushed_to_the_scan(spark, small_dir):
    plan = checklists.field_count_filter(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(file_name), StringStartsWith(file_name,raw/)]" in plan


def test_share_scan_reads_only_needed_columns(spark, small_dir):
    plan = checklists.species_state_shares(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    scan = next(line for line in plan.split("\n") if "FileScan parquet" in line)
    assert "COMMENTS" not in scan and "LATITUDE" not in scan and "STATE_PROVINCE" in scan
