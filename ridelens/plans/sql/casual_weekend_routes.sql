WITH routes AS (
    SELECT start_station_name, end_station_name,
           count(*) FILTER (WHERE weekday IN ('Saturday', 'Sunday')) AS weekend_rides,
           count(*) FILTER (WHERE weekday NOT IN ('Saturday', 'Sunday')) AS weekday_rides
    FROM clean_trips
    WHERE member_casual = 'casual' AND end_station_name <> 'E_station'
    GROUP BY 1, 2
    HAVING count(*) FILTER (WHERE weekday IN ('Saturday', 'Sunday')) > 0
),
dates AS (
    SELECT DISTINCT CAST(started_at AS DATE) AS date, weekday IN ('Saturday', 'Sunday') AS is_weekend
    FROM clean_trips
),
days AS (
    SELECT count(*) FILTER (WHERE is_weekend) AS weekend_days,
           count(*) FILTER (WHERE NOT is_weekend) AS weekday_days
    FROM dates
),
ranked AS (
    SELECT CAST(row_number() OVER (ORDER BY weekend_rides DESC, start_station_name, end_station_name) AS INTEGER) AS position,
           start_station_name, end_station_name, weekend_rides, weekday_rides,
           weekend_rides / weekend_days AS weekend_per_day,
           weekday_rides / weekday_days AS weekday_per_day
    FROM routes, days
)
SELECT position, start_station_name, end_station_name, weekend_rides, weekday_rides,
       weekend_per_day, weekday_per_day,
       CASE WHEN weekday_rides > 0 THEN weekend_per_day / weekday_per_day END AS weekend_lift
FROM ranked
WHERE position <= 20
