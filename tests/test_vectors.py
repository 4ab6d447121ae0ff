"""Small hand-computed vectors for statistics, bins, distances, labels and calendar fields."""

import datetime
import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ridelens.functions import (
    haversine_m,
    sunday_week,
    weekday_name,
)
from ridelens.operators.stats import summary_stats


def values(spark, xs, group="g"):
    return spark.createDataFrame([(group, float(x)) for x in xs], "g string, x double")


def test_summary_statistics(spark):
    r = summary_stats(values(spark, [1, 2, 3, 4, 5, 9]), ["g"], "x").first()
    assert r.mean_x == 4
    assert r.sd_x == pytest.approx(2.828427, abs=1e-6)
    assert r.median_x == 3.5
    assert r.interquartile_x == 2.5
    assert (r.minimum_x, r.maximum_x, r["count"]) == (1, 9, 6)


def test_one_value_has_no_sd(spark):
    assert summary_stats(values(spark, [7]), ["g"], "x").first().sd_x is None


@pytest.mark.parametrize("pts,expected", [
    ((0, 0, 0, 1), 111319.491),
    ((0, 0, 0, 180), 20037508.343),
    ((41.875, -87.625, 41.9375, -87.65625), 7423.566),
])
def test_haversine(spark, pts, expected):
    df = spark.createDataFrame([tuple(float(p) for p in pts)], "a double, b double, c double, d double")
    assert df.select(haversine_m("a", "b", "c", "d")).first()[0] == pytest.approx(expected, abs=1e-3)


def test_haversine_null_point(spark):
    df = spark.createDataFrame([(None, 0.0, 0.0, 1.0)], "a double, b double, c double, d double")
    assert df.select(haversine_m("a", "b", "c", "d")).first()[0] is None


def test_percent_text_sorts_like_text(spark):
    df = spark.createDataFrame([("9%",), ("10%",), ("11%",), ("2%",)], "p string")
    ranked = df.withColumn("r", F.row_number().over(Window.orderBy(F.desc("p")))).orderBy("r")
    assert [r.p for r in ranked.collect()] == ["9%", "2%", "11%", "10%"]


def test_sunday_weeks_match_strftime(spark):
    days = spark.sql(
        "SELECT explode(sequence(timestamp_ntz'2019-01-01 12:00:00', timestamp_ntz'2030-12-31 12:00:00', "
        "interval 1 day)) AS ts"
    )
    got = days.select("ts", sunday_week("ts").alias("w"), weekday_name("ts").alias("d")).collect()
    for r in got:
        assert r.w == r.ts.strftime("%U")
        assert r.d == r.ts.strftime("%A")
    assert len(got) == (datetime.date(2030, 12, 31) - datetime.date(2019, 1, 1)).days + 1
