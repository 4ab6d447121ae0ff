SELECT member_casual, position, start_station_name, count FROM (
    SELECT member_casual, start_station_name, count(*) AS count,
           CAST(row_number() OVER (PARTITION BY member_casual ORDER BY count(*) DESC, start_station_name) AS INTEGER) AS position
    FROM clean_trips GROUP BY 1, 2
) r WHERE position <= 10
