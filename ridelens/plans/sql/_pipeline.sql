enriched AS (
    SELECT ride_id, rideable_type, started_at, ended_at,
           start_station_name, start_station_id, end_station_name, end_station_id,
           start_lat, start_lng, end_lat, end_lng, member_casual, src_file,
           strftime(started_at, '%Y') AS year,
           strftime(started_at, '%b') AS month,
           strftime(started_at, '%U') AS week,
           strftime(started_at, '%A') AS weekday,
           strftime(started_at, '%H') AS hour,
           strftime(ended_at, '%H') AS hour_end,
           round_even(epoch(ended_at - started_at) / 60e0, 2) AS used_time,
           2e0 * 6378137e0 * atan2(sqrt(CASE WHEN hav > 1 THEN 1e0 ELSE hav END),
                                   sqrt(1e0 - CASE WHEN hav > 1 THEN 1e0 ELSE hav END)) AS distance
    FROM (
        SELECT *,
               pow(sin(radians(end_lat - start_lat) / 2), 2)
               + cos(radians(start_lat)) * cos(radians(end_lat)) * pow(sin(radians(end_lng - start_lng) / 2), 2) AS hav
        FROM trip_records
    ) t
),
positive AS (
    SELECT * FROM enriched WHERE used_time > 0
),
stations AS (
    SELECT CAST(station_id AS VARCHAR) AS station_id, station_name, latitude, longitude
    FROM station_directory
),
clean_trips AS (
    SELECT p.ride_id, p.rideable_type, p.started_at, p.ended_at,
           coalesce(p.start_station_name, s.station_name) AS start_station_name,
           p.start_station_id,
           coalesce(p.end_station_name, 'E_station') AS end_station_name,
           coalesce(p.end_station_id, 'E01') AS end_station_id,
           p.start_lat, p.start_lng, p.end_lat, p.end_lng, p.member_casual, p.src_file,
           p.year, p.month, p.week, p.weekday, p.hour, p.hour_end, p.used_time, p.distance
    FROM positive p
    LEFT JOIN stations s ON p.start_lat = s.latitude AND p.start_lng = s.longitude
    WHERE p.ride_id IS NOT NULL
      AND coalesce(p.start_station_name, s.station_name) IS NOT NULL
      AND p.start_station_id IS NOT NULL
      AND p.end_lat IS NOT NULL AND p.end_lng IS NOT NULL
)
