"""Exact medians from binned counts, and reports that read the trips once."""

import random
import statistics

import pytest

from ridelens.operators.stats import binned_median, binned_summary
from ridelens.plans import durations, usage


def test_binned_median_is_exact(spark):
    rng = random.Random(5)
    groups = {
        "odd": [rng.uniform(0, 50) for _ in range(101)],
        "even": [rng.uniform(0, 50) for _ in range(100)],
        "ties": [0.0] * 7 + [2.5] * 7 + [9.0],
        "far apart": [1.0, 1000.0],
        "one": [3.25],
        None: [4.0, 5.0, 6.0],
    }
    rows = [(name, value) for name, values in groups.items() for value in [*values, None]] + [("none", None)]
    df = spark.createDataFrame(rows, "name string, value double")
    got = {r["name"]: r["median"] for r in binned_median(df, ["name"], "value", width=1.0).collect()}
    assert got == pytest.approx({name: statistics.median(values) for name, values in groups.items()})


def test_binned_summary_counts_groups_with_and_without_values(spark):
    groups = {"mixed": [0.0, 7.5, None, 0.0, 2.25], "one": [4.0], "none": [None, None], None: [None, 1.5, 3.0]}
    df = spark.createDataFrame([(n, v) for n, vs in groups.items() for v in vs], "name string, value double")
    found = {r["name"]: r[1:] for r in binned_summary(df, ["name"], "value", width=1.0).collect()}
    assert set(found) == set(groups)
    for name, values in groups.items():
        known = [v for v in values if v is not None]
        figures = (statistics.mean(known), statistics.median(known), max(known)) if known else (None,) * 3
        assert found[name] == (len(values), len(known), *figures, known.count(0.0))
    assert binned_summary(df.limit(0), ["name"], "value", width=1.0).collect() == []


def test_distances_scan_the_trips_twice(spark, sf0001):
    plan = durations.distance_summary(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("trip_records.parquet") == 2


@pytest.mark.parametrize("query", [
    durations.duration_summary, durations.duration_box, durations.hinge_outliers_all_segments,
    usage.hourly_median_by_bike,
])
def test_report_scans_the_trips_once(spark, sf0001, query):
    plan = query(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("trip_records.parquet") == 1
