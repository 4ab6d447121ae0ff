"""Every query of the library by name, for the command line and the tests."""

from __future__ import annotations

from ridelens.plans import (
    analysis, durations, fleet, planning, raw_files, records, riders, station_codes, stations, streams, trip_tables, usage,
    weather,
)

QUERIES = {
    # trip tables and their audits
    "enrich_trips": trip_tables.enrich_trips,
    "load_stations": trip_tables.load_stations,
    "clean_trips": trip_tables.clean_trips,
    "clean_trips_keep_dockless": trip_tables.clean_trips_keep_dockless,
    "clean_trips_dedupe_stations": trip_tables.clean_trips_dedupe_stations,
    "clean_trips_rejects": trip_tables.clean_trips_rejects,
    "impute_electric_no_start": trip_tables.impute_electric_no_start,
    "impute_electric_no_end": trip_tables.impute_electric_no_end,
    "impute_electric_no_station": trip_tables.impute_electric_no_station,
    "impute_classic_no_end": trip_tables.impute_classic_no_end,
    "station_lookup_join": trip_tables.station_lookup_join,
    "station_coordinate_collisions": trip_tables.station_coordinate_collisions,
    "shadow_columns": trip_tables.shadow_columns,
    "missing_patterns": trip_tables.missing_patterns,
    "missing_by_column": trip_tables.missing_by_column,
    "table_profile": trip_tables.table_profile,
    "preview": trip_tables.preview,
    # delivered records
    "dedupe_exact_trip_rows": records.dedupe_exact_trip_rows,
    "upsert_trips_by_ride_id": records.upsert_trips_by_ride_id,
    "late_trip_rows": records.late_trip_rows,
    "duplicate_ride_ids": records.duplicate_ride_ids,
    # durations
    "duration_summary": durations.duration_summary,
    "median_by_rider": durations.median_by_rider,
    "median_by_bike_rider": durations.median_by_bike_rider,
    "histogram_by_rider": durations.histogram_by_rider,
    "histogram_by_bike_rider": durations.histogram_by_bike_rider,
    "duration_quartile_fences": durations.duration_quartile_fences,
    "duration_outliers": durations.duration_outliers,
    "duration_outliers_tukey": durations.duration_outliers_tukey,
    "duration_box": durations.duration_box,
    "duration_points": durations.duration_points,
    "segment_hinge_fences": durations.segment_hinge_fences,
    "segment_outlier_count": durations.segment_outlier_count,
    "segment_outlier_routes": durations.segment_outlier_routes,
    "segment_outlier_end_stations": durations.segment_outlier_end_stations,
    "segment_outlier_end_calendar": durations.segment_outlier_end_calendar,
    "hinge_outliers_all_segments": durations.hinge_outliers_all_segments,
    "distance_summary": durations.distance_summary,
    # usage
    "rider_share": usage.rider_share,
    "monthly_share": usage.monthly_share,
    "monthly_rides": usage.monthly_rides,
    "monthly_rides_by_year": usage.monthly_rides_by_year,
    "weekly_rides": usage.weekly_rides,
    "end_hour_rides": usage.end_hour_rides,
    "monthly_count_pivot": usage.monthly_count_pivot,
    "monthly_median_pivot": usage.monthly_median_pivot,
    "monthly_rides_by_bike": usage.monthly_rides_by_bike,
    "monthly_median_by_bike": usage.monthly_median_by_bike,
    "hourly_share": usage.hourly_share,
    "hourly_share_by_count": usage.hourly_share_by_count,
    "weekday_share": usage.weekday_share,
    "weekday_share_by_count": usage.weekday_share_by_count,
    "weekday_rides": usage.weekday_rides,
    "weekday_rides_by_bike": usage.weekday_rides_by_bike,
    "weekday_median_by_bike": usage.weekday_median_by_bike,
    "hourly_rides_by_bike": usage.hourly_rides_by_bike,
    "hourly_median_by_bike": usage.hourly_median_by_bike,
    "route_counts": usage.route_counts,
    "top_start_stations_by_rider": usage.top_start_stations_by_rider,
    "station_daily_starts": usage.station_daily_starts,
    "station_usage_by_rider": usage.station_usage_by_rider,
}

QUERIES.update({
    "load_trip_files": raw_files.load_trip_files,
    "trip_file_audit": raw_files.trip_file_audit,
    "malformed_trip_lines": raw_files.malformed_trip_lines,
    "ingest_trip_files_incremental": raw_files.ingest_trip_files_incremental,
})

QUERIES.update({
    "stream_clean_trips_append": streams.stream_clean_trips_append,
    "stream_hourly_rides": streams.stream_hourly_rides,
    "stream_station_starts": streams.stream_station_starts,
    "stream_dedupe_trips": streams.stream_dedupe_trips,
    "stream_upsert_trips": streams.stream_upsert_trips,
})

QUERIES.update({
    "rider_usage_analysis": analysis.rider_usage_analysis,
    # its folder is a download of CSV files
    "import_trip_download": analysis.import_trip_download,
})

QUERIES.update({
    # rebalancing, pricing and the membership campaign
    "station_net_flow": planning.station_net_flow,
    "ride_length_bands": planning.ride_length_bands,
    "casual_weekend_routes": planning.casual_weekend_routes,
    "member_conversion_candidates": planning.member_conversion_candidates,
    "station_dock_pressure": planning.station_dock_pressure,
    "route_duration_by_weather": weather.route_duration_by_weather,
    "ridership_weather_effect": weather.ridership_weather_effect,
    "bikes_in_use_by_hour": fleet.bikes_in_use_by_hour,
    "station_demand_forecast": fleet.station_demand_forecast,
    "station_code_crosswalk": station_codes.station_code_crosswalk,
    "monthly_figures_by_delivery": records.monthly_figures_by_delivery,
    "delivery_drift_check": records.delivery_drift_check,
    "rider_difference_intervals": riders.rider_difference_intervals,
    "rides_taken_together": riders.rides_taken_together,
    "overnight_rebalancing_plan": stations.overnight_rebalancing_plan,
    "station_outages": stations.station_outages,
    "stream_quiet_station_alerts": streams.stream_quiet_station_alerts,
    "same_route_rider_gap": riders.same_route_rider_gap,
    "service_areas": riders.service_areas,
    "hub_stations": riders.hub_stations,
    "station_demand_breaks": stations.station_demand_breaks,
    "similar_station_names": stations.similar_station_names,
    "station_usage_patterns": stations.station_usage_patterns,
})
