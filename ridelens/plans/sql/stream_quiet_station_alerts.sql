WITH starts AS (
    SELECT DISTINCT start_station_id AS station_code, started_at AS quiet_since
    FROM trip_records WHERE start_station_id IS NOT NULL
),
following AS (
    SELECT *, lead(quiet_since) OVER (PARTITION BY station_code ORDER BY quiet_since) AS resumed_at FROM starts
)
SELECT * FROM following
WHERE coalesce(resumed_at, (SELECT max(quiet_since) FROM starts)) > quiet_since + INTERVAL 24 HOURS
