WITH stops AS (
    SELECT start_station_name AS station_name, member_casual, 1 AS s, 0 AS e FROM clean_trips
    UNION ALL
    SELECT end_station_name AS station_name, member_casual, 0 AS s, 1 AS e FROM clean_trips
)
SELECT station_name, member_casual, CAST(sum(s) AS BIGINT) AS starts, CAST(sum(e) AS BIGINT) AS ends
FROM stops GROUP BY 1, 2
