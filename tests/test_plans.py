"""Physical plans: no Python in the reports, trips never shuffle for the lookup, filters reach the scan."""

import pytest

from ridelens.plans import durations, pipeline, planning, usage


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [
    durations.duration_summary, durations.segment_outlier_routes, durations.hinge_outliers_all_segments,
    usage.monthly_median_pivot, usage.hourly_share, usage.station_usage_by_rider,
    planning.station_net_flow, planning.ride_length_bands, planning.casual_weekend_routes,
    planning.member_conversion_candidates, planning.station_dock_pressure,
])
def test_reports_run_without_python(spark, sf001, query):
    text = plan_text(query(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas"):
        assert node not in text


def test_cleaning_does_not_shuffle_trips(spark, sf001):
    text = plan_text(pipeline.cleaned(spark, sf001))
    assert "BroadcastHashJoin" in text
    assert "Exchange hashpartitioning" not in text


def test_trip_filters_reach_the_scan(spark, sf001):
    df = pipeline.trips(spark, sf001).where("member_casual = 'casual'").select("ride_id")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(member_casual), EqualTo(member_casual,casual)]" in text
    assert "ReadSchema: struct<ride_id:string,member_casual:string>" in text


def test_weekend_routes_rank_by_per_task_top_k(spark, sf001):
    text = plan_text(planning.casual_weekend_routes(spark, sf001))
    assert "TakeOrderedAndProject" in text


def test_dock_pressure_broadcasts_docks(spark, sf001):
    text = plan_text(planning.station_dock_pressure(spark, sf001))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text
