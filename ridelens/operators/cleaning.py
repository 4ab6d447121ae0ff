"""Cleaning of enriched trips: the repair stages, the lookup and the filters.

The default rules keep a trip when it has a positive duration, a ride id,
a start code, a start name (its own or looked up by exact start point)
and both end coordinates; a missing end name then becomes ``E_station``
and a missing end code ``E01``. The electric and classic marking stages
are exposed on their own because the default table hides them; the
``keep_dockless_starts`` variant uses them to keep electric rides that
start away from a station.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.columns import (
    CLASSIC,
    ELECTRIC,
    ENRICHED_COLUMNS,
    UNKNOWN_STATION_ID,
    UNKNOWN_STATION_NAME,
)
from ridelens.operators.enrich import positive_duration
from ridelens.operators.lookup import (
    MAX_BROADCAST_STATIONS,
    fill_start_names,
    one_station_per_point,
)


def _null(c: str) -> Column:
    return F.col(c).isNull()


def _set(c: str) -> Column:
    return F.col(c).isNotNull()


def _all(*conds: Column) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def _mark(cond: Column, column: str) -> Column:
    # A null condition (never the case for isNull tests) keeps the value.
    return F.when(cond, F.lit(UNKNOWN_STATION_NAME)).otherwise(F.col(column)).alias(column)


def _replace(df: DataFrame, **columns: Column) -> DataFrame:
    return df.select(*[columns[c].alias(c) if c in columns else F.col(c) for c in df.columns])


def impute_electric_no_start(df: DataFrame) -> DataFrame:
    """Electric rides without a start station but with a full end station get start name E_station."""
    cond = _all(
        F.col("rideable_type") == ELECTRIC,
        _null("start_station_name"), _null("start_station_id"),
        _set("end_station_name"), _set("end_station_id"), _set("end_lat"), _set("end_lng"),
    )
    return _replace(df, start_station_name=_mark(cond, "start_station_name"))


def impute_electric_no_end(df: DataFrame) -> DataFrame:
    """Electric rides without an end station but with a full start station and both points get end name E_station."""
    cond = _all(
        F.col("rideable_type") == ELECTRIC,
        _null("end_station_name"), _null("end_station_id"),
        _set("start_station_name"), _set("start_station_id"),
        _set("start_lat"), _set("start_lng"), _set("end_lat"), _set("end_lng"),
    )
    return _replace(df, end_station_name=_mark(cond, "end_station_name"))


def impute_electric_no_station(df: DataFrame) -> DataFrame:
    """Electric rides without a start station but with an end point.

    The end name becomes E_station when missing; the start name becomes
    E_station when the end code is missing too. Both tests read the values
    from before this stage.
    """
    base = _all(
        F.col("rideable_type") == ELECTRIC,
        _null("start_station_name"), _null("start_station_id"),
        _set("end_lat"), _set("end_lng"),
    )
    return _replace(
        df,
        end_station_name=_mark(base & _null("end_station_name"), "end_station_name"),
        start_station_name=_mark(base & _null("end_station_id"), "start_station_name"),
    )


def impute_classic_no_end(df: DataFrame) -> DataFrame:
    """Classic rides without an end name but with a full start station and both points get end name E_station."""
    cond = _all(
        F.col("rideable_type") == CLASSIC,
        _null("end_station_name"),
        _set("start_station_name"), _set("start_station_id"),
        _set("start_lat"), _set("start_lng"), _set("end_lat"), _set("end_lng"),
    )
    return _replace(df, end_station_name=_mark(cond, "end_station_name"))


def clean_trips(
    enriched: DataFrame,
    stations: DataFrame,
    keep_dockless_starts: bool = False,
    dedupe_stations: bool = False,
    max_broadcast_rows: int = MAX_BROADCAST_STATIONS,
) -> DataFrame:
    """Cleaned trips: drop unusable rows, look up start names, default end fields.

    ``keep_dockless_starts`` runs the three electric marking stages before
    the lookup and no longer requires a start code, so marked electric
    rides stay (their start code becomes E01). ``dedupe_stations`` lets
    only the lowest-id station at each point take part in the lookup, so
    no trip is repeated.
    """
    rows = positive_duration(enriched)
    if keep_dockless_starts:
        rows = impute_electric_no_station(impute_electric_no_end(impute_electric_no_start(rows)))
    lookup = one_station_per_point(stations) if dedupe_stations else stations
    rows = fill_start_names(rows, lookup, max_broadcast_rows)
    keep = _all(_set("ride_id"), _set("start_station_name"), _set("end_lat"), _set("end_lng"))
    if not keep_dockless_starts:
        keep = keep & _set("start_station_id")
    rows = rows.where(keep)
    fills = {
        "end_station_id": F.coalesce(F.col("end_station_id"), F.lit(UNKNOWN_STATION_ID)),
        "end_station_name": F.coalesce(F.col("end_station_name"), F.lit(UNKNOWN_STATION_NAME)),
    }
    if keep_dockless_starts:
        fills["start_station_id"] = F.coalesce(F.col("start_station_id"), F.lit(UNKNOWN_STATION_ID))
    return _replace(rows, **fills).select(*ENRICHED_COLUMNS)


REJECT_COLUMNS = [
    "ride_id", "src_file", "rideable_type", "member_casual", "started_at", "ended_at", "used_time", "reason",
]


def clean_trips_rejects(
    enriched: DataFrame, stations: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_STATIONS
) -> DataFrame:
    """Enriched rows the default cleaning drops, with the first rule each fails.

    Whether a station sits at the start point is a flag from a broadcast
    join against one station per point, so no row is repeated here.
    """
    points = one_station_per_point(stations).select(
        F.col("latitude").alias("_p_lat"), F.col("longitude").alias("_p_lng"), F.lit(True).alias("_has_station")
    )
    if stations.count() <= max_broadcast_rows:
        points = F.broadcast(points)
    cond = (F.col("start_lat") == F.col("_p_lat")) & (F.col("start_lng") == F.col("_p_lng"))
    flagged = enriched.join(points, cond, "left")
    reason = (
        F.when(F.col("used_time").isNull() | (F.col("used_time") <= 0), "non_positive_duration")
        .when(_null("ride_id"), "missing_ride_id")
        .when(_null("start_station_id") | (_null("start_station_name") & F.col("_has_station").isNull()),
              "missing_start_station")
        .when(_null("end_lat") | _null("end_lng"), "missing_end_point")
    )
    return flagged.select(*REJECT_COLUMNS[:-1], reason.alias("reason")).where(F.col("reason").isNotNull())
