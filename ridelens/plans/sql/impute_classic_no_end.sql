SELECT * REPLACE (CASE WHEN rideable_type = 'classic_bike' AND end_station_name IS NULL AND start_station_name IS NOT NULL AND start_station_id IS NOT NULL AND start_lat IS NOT NULL AND start_lng IS NOT NULL AND end_lat IS NOT NULL AND end_lng IS NOT NULL THEN 'E_station' ELSE end_station_name END AS end_station_name) FROM positive
