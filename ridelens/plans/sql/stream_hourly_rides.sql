SELECT date_trunc('hour', started_at) AS window_start, member_casual, count(*) AS rides
FROM clean_trips GROUP BY 1, 2
