WITH route_days AS (
    SELECT start_station_name, end_station_name, CAST(started_at AS DATE) AS date, count(*) AS trips
    FROM clean_trips
    WHERE member_casual = 'casual'
      AND weekday NOT IN ('Saturday', 'Sunday')
      AND hour IN ('06', '07', '08', '09', '16', '17', '18', '19')
      AND start_station_name <> end_station_name
      AND end_station_name <> 'E_station'
    GROUP BY 1, 2, 3
),
routes AS (
    SELECT start_station_name, end_station_name, count(*) AS days, sum(trips) AS trips
    FROM route_days GROUP BY 1, 2
    HAVING count(*) >= 3
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY start_station_name
                                 ORDER BY trips DESC, days DESC, end_station_name) AS r
    FROM routes
)
SELECT start_station_name,
       count(*) AS repeated_routes,
       CAST(sum(trips) AS BIGINT) AS commute_trips,
       max(end_station_name) FILTER (WHERE r = 1) AS top_end_station_name,
       CAST(max(trips) FILTER (WHERE r = 1) AS BIGINT) AS top_route_trips,
       CAST(max(days) FILTER (WHERE r = 1) AS BIGINT) AS top_route_days
FROM ranked
GROUP BY 1
