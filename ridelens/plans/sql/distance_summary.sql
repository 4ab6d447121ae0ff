SELECT rideable_type, member_casual, count(*) AS trips, count(distance) AS with_distance,
       avg(distance) AS mean_distance, median(distance) AS median_distance, max(distance) AS max_distance,
       count(*) FILTER (WHERE distance = 0) AS zero_distance
FROM clean_trips GROUP BY 1, 2
