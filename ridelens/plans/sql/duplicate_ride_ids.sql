WITH versions AS (
    SELECT ride_id, rideable_type, started_at, ended_at, start_station_name, start_station_id,
           end_station_name, end_station_id, start_lat, start_lng, end_lat, end_lng, member_casual, src_file,
           count(*) AS copies
    FROM trip_records WHERE ride_id IS NOT NULL
    GROUP BY ALL
)
SELECT ride_id, CAST(sum(copies) AS BIGINT) AS copies, count(*) AS versions,
       list(DISTINCT src_file ORDER BY src_file) AS src_files
FROM versions GROUP BY ride_id HAVING sum(copies) > 1
