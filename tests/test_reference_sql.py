"""Every named query with a fixed result equals its reference SQL run by DuckDB."""

from __future__ import annotations

import pytest

from inspectra.plans import jobs
from inspectra.plans.reference_sql import reference_sql
from tests.oracle import assert_matches

# Queries whose scenario input is prepared outside the library are checked elsewhere.
LIBRARY_QUERIES = sorted(name for name in reference_sql() if hasattr(jobs, name))

# Queries over the cleaned log, the star schema and the reports, also run on the
# copy of the tables with extra NULLs, repeated rows and repeated keys.
ODD_QUERIES = [
    "clean_inspections", "conform_defect_codes", "parse_inspection_timestamps", "deduplicate_inspections",
    "evaluate_inspection_rules", "rule_failing_rows", "rule_failures_by_day", "dim_date", "fact_inspections",
    "star_join", "agg_daily_defects_by_model", "agg_station_bottlenecks", "agg_quality_by_color",
    "agg_shift_performance", "zone_bottlenecks", "defect_rate_by_model", "first_pass_yield_by_model",
    "defects_by_zone_and_severity", "duplicate_inspection_ids", "master_key_check", "orphan_defect_codes",
    "mart_reconciliation", "vehicle_inspection_history", "landing_lag_by_day", "defect_pareto",
    "source_file_quality", "station_hourly_load", "repeat_defects_by_vehicle", "defect_rate_by_station_and_shift",
    "rework_time_by_station", "rework_cycle_time", "late_file_impact",
    "model_defect_mix",
    "station_weekly_throughput", "defect_control_chart", "defects_found_together", "waits_between_stations",
    "vehicle_release_check", "dashboard_vehicle_totals", "recover_vehicle_numbers",
    "unusual_durations",
]


@pytest.mark.parametrize("name", LIBRARY_QUERIES)
def test_small_tables(spark, sf_small, name):
    assert_matches(getattr(jobs, name)(spark, sf_small), sf_small, reference_sql()[name])


@pytest.mark.parametrize("name", ODD_QUERIES)
def test_odd_tables(spark, odd_dir, name):
    rows = assert_matches(getattr(jobs, name)(spark, odd_dir), odd_dir, reference_sql()[name])
    assert rows > 0
