SELECT *,
       CASE WHEN ride_id IS NULL THEN 'NA' ELSE '!NA' END AS ride_id_NA,
       CASE WHEN rideable_type IS NULL THEN 'NA' ELSE '!NA' END AS rideable_type_NA,
       CASE WHEN started_at IS NULL THEN 'NA' ELSE '!NA' END AS started_at_NA,
       CASE WHEN ended_at IS NULL THEN 'NA' ELSE '!NA' END AS ended_at_NA,
       CASE WHEN start_station_name IS NULL THEN 'NA' ELSE '!NA' END AS start_station_name_NA,
       CASE WHEN start_station_id IS NULL THEN 'NA' ELSE '!NA' END AS start_station_id_NA,
       CASE WHEN end_station_name IS NULL THEN 'NA' ELSE '!NA' END AS end_station_name_NA,
       CASE WHEN end_station_id IS NULL THEN 'NA' ELSE '!NA' END AS end_station_id_NA,
       CASE WHEN start_lat IS NULL THEN 'NA' ELSE '!NA' END AS start_lat_NA,
       CASE WHEN start_lng IS NULL THEN 'NA' ELSE '!NA' END AS start_lng_NA,
       CASE WHEN end_lat IS NULL THEN 'NA' ELSE '!NA' END AS end_lat_NA,
       CASE WHEN end_lng IS NULL THEN 'NA' ELSE '!NA' END AS end_lng_NA,
       CASE WHEN member_casual IS NULL THEN 'NA' ELSE '!NA' END AS member_casual_NA,
       CASE WHEN src_file IS NULL THEN 'NA' ELSE '!NA' END AS src_file_NA,
       CASE WHEN year IS NULL THEN 'NA' ELSE '!NA' END AS year_NA,
       CASE WHEN month IS NULL THEN 'NA' ELSE '!NA' END AS month_NA,
       CASE WHEN week IS NULL THEN 'NA' ELSE '!NA' END AS week_NA,
       CASE WHEN weekday IS NULL THEN 'NA' ELSE '!NA' END AS weekday_NA,
       CASE WHEN hour IS NULL THEN 'NA' ELSE '!NA' END AS hour_NA,
       CASE WHEN hour_end IS NULL THEN 'NA' ELSE '!NA' END AS hour_end_NA,
       CASE WHEN used_time IS NULL THEN 'NA' ELSE '!NA' END AS used_time_NA,
       CASE WHEN distance IS NULL THEN 'NA' ELSE '!NA' END AS distance_NA
FROM positive
