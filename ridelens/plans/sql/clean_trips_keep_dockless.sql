WITH s1 AS (SELECT * REPLACE (CASE WHEN rideable_type = 'electric_bike' AND start_station_name IS NULL AND start_station_id IS NULL AND end_station_name IS NOT NULL AND end_station_id IS NOT NULL AND end_lat IS NOT NULL AND end_lng IS NOT NULL THEN 'E_station' ELSE start_station_name END AS start_station_name) FROM positive),
s2 AS (SELECT * REPLACE (CASE WHEN rideable_type = 'electric_bike' AND end_station_name IS NULL AND end_station_id IS NULL AND start_station_name IS NOT NULL AND start_station_id IS NOT NULL AND start_lat IS NOT NULL AND start_lng IS NOT NULL AND end_lat IS NOT NULL AND end_lng IS NOT NULL THEN 'E_station' ELSE end_station_name END AS end_station_name) FROM s1),
s3 AS (SELECT * REPLACE (
    CASE WHEN rideable_type = 'electric_bike' AND start_station_name IS NULL AND start_station_id IS NULL AND end_lat IS NOT NULL AND end_lng IS NOT NULL AND end_station_name IS NULL THEN 'E_station' ELSE end_station_name END AS end_station_name,
    CASE WHEN rideable_type = 'electric_bike' AND start_station_name IS NULL AND start_station_id IS NULL AND end_lat IS NOT NULL AND end_lng IS NOT NULL AND end_station_id IS NULL THEN 'E_station' ELSE start_station_name END AS start_station_name) FROM s2)
SELECT p.ride_id, p.rideable_type, p.started_at, p.ended_at,
       coalesce(p.start_station_name, s.station_name) AS start_station_name,
       coalesce(p.start_station_id, 'E01') AS start_station_id,
       coalesce(p.end_station_name, 'E_station') AS end_station_name,
       coalesce(p.end_station_id, 'E01') AS end_station_id,
       p.start_lat, p.start_lng, p.end_lat, p.end_lng, p.member_casual, p.src_file,
       p.year, p.month, p.week, p.weekday, p.hour, p.hour_end, p.used_time, p.distance
FROM s3 p
LEFT JOIN stations s ON p.start_lat = s.latitude AND p.start_lng = s.longitude
WHERE p.ride_id IS NOT NULL
  AND coalesce(p.start_station_name, s.station_name) IS NOT NULL
  
  AND p.end_lat IS NOT NULL AND p.end_lng IS NOT NULL
