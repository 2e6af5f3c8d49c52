"""Physical plans: pruning and pushdown reach the scan, top-k avoids a full
sort, per-row work stays in the JVM, and grouping combines map-side."""

from __future__ import annotations

import contextlib
import io

import pytest

from strata.plans import estimates, flight_reports, lake_reports, profiling, status_feed


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_day_selection_is_pushed_to_the_scan(spark, medium):
    plan = _plan(lake_reports.silver_scan(spark, medium))
    assert "PushedFilters: [IsNotNull(ingest_date), EqualTo(ingest_date" in plan


def test_narrow_report_reads_only_its_columns(spark, medium):
    plan = _plan(profiling.flights_per_airline(spark, medium))
    assert "ReadSchema: struct<airline:struct<name:string>>" in plan


def test_top_k_is_a_bounded_sort(spark, medium):
    assert "TakeOrderedAndProject" in _plan(profiling.top_dep_airports(spark, medium))
    assert "TakeOrderedAndProject" in _plan(profiling.preview(spark, medium))


@pytest.mark.parametrize("fn", [
    profiling.clean_flights, profiling.describe_table, flight_reports.latest_flight_snapshot,
    flight_reports.route_delay_stats, flight_reports.local_departure_hour,
    status_feed.status_history_scd2, estimates.approx_delay_quantiles,
])
def test_no_python_in_the_plan(spark, medium, fn):
    plan = _plan(fn(spark, medium))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "MapInPandas" not in plan


def test_snapshot_combines_before_the_shuffle(spark, medium):
    plan = _plan(flight_reports.latest_flight_snapshot(spark, medium))
    assert "partial_max" in plan


def test_ingest_day_filter_reaches_the_record_scan(spark, medium):
    plan = _plan(profiling.select_day(spark, medium))
    assert "PushedFilters: [IsNotNull(ingest_date), EqualTo(ingest_date" in plan
