WITH uses AS (
    SELECT start_station_id AS station_code, start_station_name AS station_name, start_lat AS lat, start_lng AS lng
    FROM trip_records WHERE start_station_id IS NOT NULL
    UNION ALL
    SELECT end_station_id, end_station_name, end_lat, end_lng FROM trip_records WHERE end_station_id IS NOT NULL
),
names AS (
    SELECT station_code, station_name,
           row_number() OVER (PARTITION BY station_code ORDER BY count(*) DESC, station_name) AS position
    FROM uses WHERE station_name IS NOT NULL GROUP BY station_code, station_name
),
codes AS (
    SELECT u.station_code, any_value(n.station_name) AS station_name, count(*) AS uses,
           median(u.lat) FILTER (WHERE u.lng IS NOT NULL) AS latitude, median(u.lng) FILTER (WHERE u.lat IS NOT NULL) AS longitude
    FROM uses u LEFT JOIN names n ON n.station_code = u.station_code AND n.position = 1
    GROUP BY u.station_code
),
candidates AS (
    SELECT c.station_code, d.station_id,
           coalesce(lower(trim(c.station_name)) = lower(trim(d.station_name)), false) AS named,
           2 * 6378137 * asin(sqrt(least(1, pow(sin(radians(d.latitude - c.latitude) / 2), 2)
               + cos(radians(c.latitude)) * cos(radians(d.latitude))
               * pow(sin(radians(d.longitude - c.longitude) / 2), 2)))) AS distance_m
    FROM codes c CROSS JOIN station_directory d
),
matched AS (
    SELECT *, row_number() OVER (PARTITION BY station_code ORDER BY named DESC, distance_m, station_id) AS position
    FROM candidates WHERE named OR distance_m IS NOT NULL
)
SELECT c.station_code, c.station_name, c.uses, c.latitude, c.longitude, m.station_id,
       CASE WHEN m.named THEN 'name' WHEN NOT m.named THEN 'point' END AS matched_by, m.distance_m
FROM codes c LEFT JOIN matched m ON m.station_code = c.station_code AND m.position = 1
