SELECT start_station_name, CAST(started_at AS DATE) AS start_date, member_casual, count(*) AS count FROM clean_trips GROUP BY 1, 2, 3
