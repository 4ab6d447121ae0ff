WITH current AS (
    SELECT *, row_number() OVER () AS number FROM (
        SELECT *, row_number() OVER (
            PARTITION BY ride_id
            ORDER BY substr(src_file, 1, 6) DESC, ended_at DESC, started_at, member_casual NULLS LAST,
                     start_station_id NULLS LAST, end_station_id NULLS LAST) AS rn
        FROM trip_records WHERE ride_id IS NOT NULL
    ) t WHERE rn = 1 AND ended_at > started_at AND start_station_id IS NOT NULL AND end_station_id IS NOT NULL
),
pairs AS (
    SELECT a.number, bool_or(b.member_casual = 'member') AS member, bool_or(b.member_casual = 'casual') AS casual
    FROM current a JOIN current b
      ON a.start_station_id = b.start_station_id AND a.end_station_id = b.end_station_id AND a.number <> b.number
     AND abs(epoch_us(a.started_at) - epoch_us(b.started_at)) <= 120000000
     AND abs(epoch_us(a.ended_at) - epoch_us(b.ended_at)) <= 120000000
    GROUP BY a.number
)
SELECT member_casual, strftime(started_at, '%A') AS weekday, count(*) AS rides,
       count(*) FILTER (member) AS with_member, count(*) FILTER (casual) AS with_casual
FROM current LEFT JOIN pairs USING (number)
GROUP BY ALL
