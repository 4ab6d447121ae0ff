WITH rides AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY ride_id
            ORDER BY substr(src_file, 1, 6) DESC, ended_at DESC, rideable_type DESC, started_at DESC, start_station_name DESC, start_station_id DESC, end_station_name DESC, end_station_id DESC, start_lat DESC, start_lng DESC, end_lat DESC, end_lng DESC, member_casual DESC, src_file DESC
        ) AS place
        FROM trip_records WHERE ride_id IS NOT NULL
    ) WHERE place = 1 AND ended_at > started_at
),
stops AS (
    SELECT start_station_name AS station_name, CAST(started_at AS DATE) AS date, strftime(started_at, '%H') AS hour,
           member_casual, 1 AS leaving, 0 AS arriving
    FROM rides WHERE start_station_name IS NOT NULL
    UNION ALL
    SELECT end_station_name AS station_name, CAST(ended_at AS DATE) AS date, strftime(ended_at, '%H') AS hour,
           member_casual, 0 AS leaving, 1 AS arriving
    FROM rides WHERE end_station_name IS NOT NULL
),
flows AS (
    SELECT station_name, date, hour, member_casual,
           CAST(sum(leaving) AS BIGINT) AS departures, CAST(sum(arriving) AS BIGINT) AS arrivals
    FROM stops GROUP BY 1, 2, 3, 4
)
SELECT station_name, date, hour, member_casual, departures, arrivals, arrivals - departures AS net_flow
FROM flows
