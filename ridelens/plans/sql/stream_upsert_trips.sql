SELECT ride_id, rideable_type, started_at, ended_at, start_station_name, start_station_id, end_station_name, end_station_id, start_lat, start_lng, end_lat, end_lng, member_casual, src_file FROM (
    SELECT *, row_number() OVER (
        PARTITION BY ride_id
        ORDER BY substr(src_file, 1, 6) DESC, ended_at DESC, rideable_type DESC, started_at DESC, start_station_name DESC, start_station_id DESC, end_station_name DESC, end_station_id DESC, start_lat DESC, start_lng DESC, end_lat DESC, end_lng DESC, member_casual DESC, src_file DESC
    ) AS rn
    FROM trip_records WHERE ride_id IS NOT NULL
) t WHERE rn = 1
