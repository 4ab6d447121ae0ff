WITH deliveries AS (SELECT DISTINCT src_file[1:6] AS delivery FROM trip_records),
known AS (
    SELECT d.delivery, t.*, row_number() OVER (
        PARTITION BY d.delivery, t.ride_id
        ORDER BY t.src_file[1:6] DESC, t.ended_at DESC, t.started_at, t.member_casual) AS position
    FROM deliveries d JOIN trip_records t ON t.src_file[1:6] <= d.delivery
    WHERE t.ride_id IS NOT NULL
)
SELECT delivery, strftime(started_at, '%Y-%m') AS start_month, member_casual, count(*) AS rides,
       sum(epoch_us(ended_at) - epoch_us(started_at)) / 60000000.0 AS ride_minutes
FROM known WHERE position = 1 AND ended_at > started_at
GROUP BY ALL
