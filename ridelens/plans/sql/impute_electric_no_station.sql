SELECT * REPLACE (
    CASE WHEN rideable_type = 'electric_bike' AND start_station_name IS NULL AND start_station_id IS NULL AND end_lat IS NOT NULL AND end_lng IS NOT NULL AND end_station_name IS NULL THEN 'E_station' ELSE end_station_name END AS end_station_name,
    CASE WHEN rideable_type = 'electric_bike' AND start_station_name IS NULL AND start_station_id IS NULL AND end_lat IS NOT NULL AND end_lng IS NOT NULL AND end_station_id IS NULL THEN 'E_station' ELSE start_station_name END AS start_station_name) FROM positive
