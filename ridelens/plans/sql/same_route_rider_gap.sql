WITH known AS (
    SELECT row_number() OVER () AS ride, * FROM clean_trips WHERE end_station_name <> 'E_station'
),
members AS (SELECT * FROM known WHERE member_casual = 'member'),
route AS (
    SELECT c.ride, c.rideable_type, c.used_time, c.used_time - avg(m.used_time) AS gap,
           avg(CASE WHEN m.used_time < c.used_time THEN 1.0 WHEN m.used_time = c.used_time THEN 0.5 ELSE 0 END) AS longer
    FROM known c JOIN members m USING (rideable_type, start_station_name, end_station_name)
    WHERE c.member_casual = 'casual' GROUP BY c.ride, c.rideable_type, c.used_time
),
bike AS (
    SELECT r.ride, r.used_time - avg(m.used_time) AS gap,
           avg(CASE WHEN m.used_time < r.used_time THEN 1.0 WHEN m.used_time = r.used_time THEN 0.5 ELSE 0 END) AS longer
    FROM route r JOIN members m USING (rideable_type) GROUP BY r.ride, r.used_time
)
SELECT rideable_type, count(*) AS casual_rides, avg(b.gap) AS bike_gap_minutes, avg(b.longer) AS bike_longer_share,
       avg(r.gap) AS route_gap_minutes, avg(r.longer) AS route_longer_share
FROM route r JOIN bike b USING (ride) GROUP BY rideable_type
