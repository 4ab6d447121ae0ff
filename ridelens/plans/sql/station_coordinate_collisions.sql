SELECT latitude, longitude, count(*) AS stations, list(station_id ORDER BY station_id) AS station_ids,
       list(station_name ORDER BY station_id) AS station_names
FROM station_directory GROUP BY latitude, longitude HAVING count(*) > 1
