WITH one_station AS (
    SELECT * FROM stations QUALIFY row_number() OVER (PARTITION BY latitude, longitude ORDER BY CAST(station_id AS BIGINT)) = 1
)
SELECT p.ride_id, p.rideable_type, p.started_at, p.ended_at,
       coalesce(p.start_station_name, s.station_name) AS start_station_name,
       p.start_station_id AS start_station_id,
       coalesce(p.end_station_name, 'E_station') AS end_station_name,
       coalesce(p.end_station_id, 'E01') AS end_station_id,
       p.start_lat, p.start_lng, p.end_lat, p.end_lng, p.member_casual, p.src_file,
       p.year, p.month, p.week, p.weekday, p.hour, p.hour_end, p.used_time, p.distance
FROM positive p
LEFT JOIN one_station s ON p.start_lat = s.latitude AND p.start_lng = s.longitude
WHERE p.ride_id IS NOT NULL
  AND coalesce(p.start_station_name, s.station_name) IS NOT NULL
  AND p.start_station_id IS NOT NULL
  AND p.end_lat IS NOT NULL AND p.end_lng IS NOT NULL
