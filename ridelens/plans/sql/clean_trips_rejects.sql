SELECT * FROM (
    SELECT e.ride_id, e.src_file, e.rideable_type, e.member_casual, e.started_at, e.ended_at, e.used_time,
           CASE WHEN e.used_time IS NULL OR e.used_time <= 0 THEN 'non_positive_duration'
                WHEN e.ride_id IS NULL THEN 'missing_ride_id'
                WHEN e.start_station_id IS NULL
                     OR (e.start_station_name IS NULL
                         AND NOT EXISTS (SELECT 1 FROM stations s WHERE s.latitude = e.start_lat AND s.longitude = e.start_lng))
                     THEN 'missing_start_station'
                WHEN e.end_lat IS NULL OR e.end_lng IS NULL THEN 'missing_end_point'
           END AS reason
    FROM enriched e
) r WHERE reason IS NOT NULL
