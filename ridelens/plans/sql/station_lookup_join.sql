SELECT p.ride_id, p.rideable_type, p.started_at, p.ended_at, p.start_station_name, p.start_station_id,
       p.end_station_name, p.end_station_id,
       CASE WHEN p.ride_id IS NULL AND p.started_at IS NULL THEN s.latitude ELSE p.start_lat END AS start_lat,
       CASE WHEN p.ride_id IS NULL AND p.started_at IS NULL THEN s.longitude ELSE p.start_lng END AS start_lng,
       p.end_lat, p.end_lng, p.member_casual, p.src_file, p.year, p.month, p.week, p.weekday, p.hour, p.hour_end,
       p.used_time, p.distance, s.station_id AS lookup_station_id, s.station_name AS lookup_station_name
FROM positive p FULL OUTER JOIN stations s ON p.start_lat = s.latitude AND p.start_lng = s.longitude
