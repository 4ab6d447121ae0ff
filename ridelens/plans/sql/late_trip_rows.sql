SELECT src_file, substr(src_file, 1, 6) AS file_month, count(*) AS rows,
       count(*) FILTER (WHERE strftime(started_at, '%Y%m') < substr(src_file, 1, 6)) AS late_rows,
       count(*) FILTER (WHERE strftime(started_at, '%Y%m') > substr(src_file, 1, 6)) AS early_rows
FROM trip_records GROUP BY src_file
