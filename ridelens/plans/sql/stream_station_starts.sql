SELECT start_station_name, member_casual, count(*) AS starts
FROM trip_records WHERE start_station_name IS NOT NULL GROUP BY 1, 2
