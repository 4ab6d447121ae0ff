WITH latest AS (
    SELECT *, row_number() OVER (
        PARTITION BY ride_id ORDER BY src_file[1:6] DESC, ended_at DESC, started_at, rideable_type) AS position
    FROM trip_records WHERE ride_id IS NOT NULL
),
hourly AS (
    SELECT rideable_type, unnest(range(date_trunc('hour', started_at), ended_at, INTERVAL 1 HOUR)) AS hour_start,
           started_at, ended_at
    FROM latest WHERE position = 1 AND ended_at > started_at
),
inside AS (
    SELECT rideable_type, hour_start, greatest(started_at, hour_start) AS since,
           least(ended_at, hour_start + INTERVAL 1 HOUR) AS until
    FROM hourly
),
changes AS (
    SELECT rideable_type, hour_start, since AS moment, 1 AS change FROM inside
    UNION ALL SELECT rideable_type, hour_start, until, -1 FROM inside
),
running AS (
    SELECT rideable_type, hour_start, sum(change) OVER (
        PARTITION BY rideable_type, hour_start ORDER BY moment, change ROWS UNBOUNDED PRECEDING) AS in_use
    FROM changes
),
peaks AS (SELECT rideable_type, hour_start, max(in_use)::BIGINT AS peak_in_use FROM running GROUP BY ALL),
minutes AS (
    SELECT rideable_type, hour_start, sum(epoch_us(until) - epoch_us(since)) / 60000000.0 AS bike_minutes
    FROM inside GROUP BY ALL
)
SELECT hour_start, rideable_type, peak_in_use, bike_minutes
FROM peaks JOIN minutes USING (rideable_type, hour_start)
