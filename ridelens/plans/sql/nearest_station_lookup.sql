WITH wanted AS (
    SELECT * FROM trip_records
    WHERE start_station_name IS NULL AND start_lat IS NOT NULL AND start_lng IS NOT NULL
),
points AS (SELECT DISTINCT start_lat, start_lng FROM wanted),
candidates AS (
    SELECT p.start_lat, p.start_lng, s.station_id, s.station_name,
           2e0 * 6378137e0 * atan2(sqrt(least(h, 1e0)), sqrt(1e0 - least(h, 1e0))) AS distance_m
    FROM (
        SELECT p.start_lat, p.start_lng, s.station_id,
               pow(sin(radians(s.latitude - p.start_lat) / 2), 2)
               + cos(radians(p.start_lat)) * cos(radians(s.latitude)) * pow(sin(radians(s.longitude - p.start_lng) / 2), 2) AS h
        FROM points p CROSS JOIN station_directory s
    ) p JOIN station_directory s USING (station_id)
),
best AS (
    SELECT * FROM candidates
    QUALIFY row_number() OVER (PARTITION BY start_lat, start_lng ORDER BY distance_m, station_id) = 1
)
SELECT w.ride_id, w.src_file, w.rideable_type, w.start_lat, w.start_lng, b.station_id, b.station_name, b.distance_m
FROM wanted w JOIN best b USING (start_lat, start_lng)
