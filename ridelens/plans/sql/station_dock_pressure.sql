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
    SELECT start_station_name AS station_name, CAST(started_at AS DATE) AS date, strftime(started_at, '%H') AS hour, 1 AS leaving, 0 AS arriving
    FROM rides WHERE start_station_name IS NOT NULL
    UNION ALL
    SELECT end_station_name AS station_name, CAST(ended_at AS DATE) AS date, strftime(ended_at, '%H') AS hour, 0 AS leaving, 1 AS arriving
    FROM rides WHERE end_station_name IS NOT NULL
),
hourly AS (
    SELECT station_name, date, hour,
           CAST(sum(leaving) AS BIGINT) AS departures, CAST(sum(arriving) AS BIGINT) AS arrivals
    FROM stops GROUP BY 1, 2, 3
),
running AS (
    SELECT *, arrivals - departures AS net_flow,
           CAST(sum(arrivals - departures) OVER (PARTITION BY station_name, date ORDER BY hour
                                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_net
    FROM hourly
),
docks AS (
    SELECT lower(trim(station_name)) AS dock_name, CAST(sum(docks_in_service) AS BIGINT) AS docks_in_service
    FROM station_directory GROUP BY 1
)
SELECT r.station_name, r.date, r.hour, r.departures, r.arrivals, r.net_flow, r.running_net,
       d.docks_in_service,
       CASE WHEN d.docks_in_service > 0 THEN r.running_net / d.docks_in_service END AS pressure,
       CASE WHEN d.docks_in_service > 0 AND r.running_net >= d.docks_in_service THEN 'overflow'
            WHEN d.docks_in_service > 0 AND -r.running_net >= d.docks_in_service THEN 'empty' END AS flag
FROM running r LEFT JOIN docks d ON lower(trim(r.station_name)) = d.dock_name
