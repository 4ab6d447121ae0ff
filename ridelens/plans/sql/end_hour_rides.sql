SELECT hour_end, member_casual, count(*) AS count FROM clean_trips GROUP BY 1, 2
