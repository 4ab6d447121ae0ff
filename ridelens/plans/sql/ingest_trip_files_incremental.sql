WITH sel AS (
    SELECT file_name, line_no, line, regexp_replace(line, '\r$', '') AS text
    FROM trip_lines WHERE regexp_matches(file_name, 'data.*csv')
),
hdr AS (
    SELECT file_name, list_transform(regexp_extract_all(',' || text, ',("[^"]*(?:""[^"]*)*"|[^,]*)', 1), lambda t: CASE WHEN (CASE WHEN length(t) >= 2 AND starts_with(t, '"') AND ends_with(t, '"') THEN replace(substr(t, 2, length(t) - 2), '""', '"') ELSE trim(t, ' ') END) = '' OR (CASE WHEN length(t) >= 2 AND starts_with(t, '"') AND ends_with(t, '"') THEN replace(substr(t, 2, length(t) - 2), '""', '"') ELSE trim(t, ' ') END) = 'NA' THEN NULL ELSE (CASE WHEN length(t) >= 2 AND starts_with(t, '"') AND ends_with(t, '"') THEN replace(substr(t, 2, length(t) - 2), '""', '"') ELSE trim(t, ' ') END) END) AS names
    FROM sel WHERE line_no = 1
),
dat AS (
    SELECT s.file_name, s.line_no, s.line, h.names,
           list_transform(regexp_extract_all(',' || s.text, ',("[^"]*(?:""[^"]*)*"|[^,]*)', 1), lambda t: CASE WHEN (CASE WHEN length(t) >= 2 AND starts_with(t, '"') AND ends_with(t, '"') THEN replace(substr(t, 2, length(t) - 2), '""', '"') ELSE trim(t, ' ') END) = '' OR (CASE WHEN length(t) >= 2 AND starts_with(t, '"') AND ends_with(t, '"') THEN replace(substr(t, 2, length(t) - 2), '""', '"') ELSE trim(t, ' ') END) = 'NA' THEN NULL ELSE (CASE WHEN length(t) >= 2 AND starts_with(t, '"') AND ends_with(t, '"') THEN replace(substr(t, 2, length(t) - 2), '""', '"') ELSE trim(t, ' ') END) END) AS vals
    FROM sel s LEFT JOIN hdr h USING (file_name)
    WHERE s.line_no > 1
),
raw AS (
    SELECT file_name, line_no, line, coalesce(len(vals) = len(names), false) AS fits,
           CASE WHEN list_position(names, 'ride_id') > 0 THEN vals[list_position(names, 'ride_id')] END AS ride_id,
           CASE WHEN list_position(names, 'rideable_type') > 0 THEN vals[list_position(names, 'rideable_type')] END AS rideable_type,
           CASE WHEN list_position(names, 'started_at') > 0 THEN vals[list_position(names, 'started_at')] END AS started_at,
           CASE WHEN list_position(names, 'ended_at') > 0 THEN vals[list_position(names, 'ended_at')] END AS ended_at,
           CASE WHEN list_position(names, 'start_station_name') > 0 THEN vals[list_position(names, 'start_station_name')] END AS start_station_name,
           CASE WHEN list_position(names, 'start_station_id') > 0 THEN vals[list_position(names, 'start_station_id')] END AS start_station_id,
           CASE WHEN list_position(names, 'end_station_name') > 0 THEN vals[list_position(names, 'end_station_name')] END AS end_station_name,
           CASE WHEN list_position(names, 'end_station_id') > 0 THEN vals[list_position(names, 'end_station_id')] END AS end_station_id,
           CASE WHEN list_position(names, 'start_lat') > 0 THEN vals[list_position(names, 'start_lat')] END AS start_lat,
           CASE WHEN list_position(names, 'start_lng') > 0 THEN vals[list_position(names, 'start_lng')] END AS start_lng,
           CASE WHEN list_position(names, 'end_lat') > 0 THEN vals[list_position(names, 'end_lat')] END AS end_lat,
           CASE WHEN list_position(names, 'end_lng') > 0 THEN vals[list_position(names, 'end_lng')] END AS end_lng,
           CASE WHEN list_position(names, 'member_casual') > 0 THEN vals[list_position(names, 'member_casual')] END AS member_casual
    FROM dat
),
parsed AS (
    SELECT file_name, line_no, line, fits,
           coalesce((started_at IS NOT NULL AND TRY_CAST(CASE WHEN regexp_matches(started_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN started_at END AS TIMESTAMP) IS NULL)
                 OR (ended_at IS NOT NULL AND TRY_CAST(CASE WHEN regexp_matches(ended_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN ended_at END AS TIMESTAMP) IS NULL), false) AS bad_timestamp,
           ride_id,
           rideable_type,
           TRY_CAST(CASE WHEN regexp_matches(started_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN started_at END AS TIMESTAMP) AS started_at,
           TRY_CAST(CASE WHEN regexp_matches(ended_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN ended_at END AS TIMESTAMP) AS ended_at,
           start_station_name,
           start_station_id,
           end_station_name,
           end_station_id,
           TRY_CAST(CASE WHEN regexp_matches(start_lat, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN start_lat END AS DOUBLE) AS start_lat,
           TRY_CAST(CASE WHEN regexp_matches(start_lng, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN start_lng END AS DOUBLE) AS start_lng,
           TRY_CAST(CASE WHEN regexp_matches(end_lat, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN end_lat END AS DOUBLE) AS end_lat,
           TRY_CAST(CASE WHEN regexp_matches(end_lng, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN end_lng END AS DOUBLE) AS end_lng,
           member_casual
    FROM raw
),
loaded AS (
SELECT ride_id, rideable_type, started_at, ended_at, start_station_name, start_station_id, end_station_name, end_station_id, start_lat, start_lng, end_lat, end_lng, member_casual, file_name AS src_file FROM parsed WHERE fits
),
ingest_enriched AS (
    SELECT ride_id, rideable_type, started_at, ended_at,
           start_station_name, start_station_id, end_station_name, end_station_id,
           start_lat, start_lng, end_lat, end_lng, member_casual, src_file,
           strftime(started_at, '%Y') AS year,
           strftime(started_at, '%b') AS month,
           strftime(started_at, '%U') AS week,
           strftime(started_at, '%A') AS weekday,
           strftime(started_at, '%H') AS hour,
           strftime(ended_at, '%H') AS hour_end,
           round_even(epoch(ended_at - started_at) / 60e0, 2) AS used_time,
           2e0 * 6378137e0 * atan2(sqrt(CASE WHEN hav > 1 THEN 1e0 ELSE hav END),
                                   sqrt(1e0 - CASE WHEN hav > 1 THEN 1e0 ELSE hav END)) AS distance
    FROM (
        SELECT *,
               pow(sin(radians(end_lat - start_lat) / 2), 2)
               + cos(radians(start_lat)) * cos(radians(end_lat)) * pow(sin(radians(end_lng - start_lng) / 2), 2) AS hav
        FROM loaded
    ) t
),
ingest_positive AS (
    SELECT * FROM ingest_enriched WHERE used_time > 0
),
ingest_stations AS (
    SELECT CAST(station_id AS VARCHAR) AS station_id, station_name, latitude, longitude
    FROM station_directory
),
ingest_clean_trips AS (
    SELECT p.ride_id, p.rideable_type, p.started_at, p.ended_at,
           coalesce(p.start_station_name, s.station_name) AS start_station_name,
           p.start_station_id,
           coalesce(p.end_station_name, 'E_station') AS end_station_name,
           coalesce(p.end_station_id, 'E01') AS end_station_id,
           p.start_lat, p.start_lng, p.end_lat, p.end_lng, p.member_casual, p.src_file,
           p.year, p.month, p.week, p.weekday, p.hour, p.hour_end, p.used_time, p.distance
    FROM ingest_positive p
    LEFT JOIN ingest_stations s ON p.start_lat = s.latitude AND p.start_lng = s.longitude
    WHERE p.ride_id IS NOT NULL
      AND coalesce(p.start_station_name, s.station_name) IS NOT NULL
      AND p.start_station_id IS NOT NULL
      AND p.end_lat IS NOT NULL AND p.end_lng IS NOT NULL
)
SELECT * FROM ingest_clean_trips
