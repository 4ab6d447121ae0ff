WITH segment AS (SELECT * FROM clean_trips WHERE rideable_type = 'docked_bike' AND member_casual = 'casual'),
hinges AS (
    SELECT n,
           (xs[CAST(floor(d) AS INTEGER)] + xs[CAST(ceil(d) AS INTEGER)]) / 2 AS lower_hinge,
           med AS median,
           (xs[CAST(floor(n + 1 - d) AS INTEGER)] + xs[CAST(ceil(n + 1 - d) AS INTEGER)]) / 2 AS upper_hinge
    FROM (
        SELECT *, floor((n + 3) / 2) / 2 AS d FROM (
            SELECT list_sort(list(used_time)) AS xs, count(used_time) AS n, median(used_time) AS med
            FROM segment 
        ) s
    ) t
),
hfences AS (
    SELECT *, lower_hinge - 1.5 * (upper_hinge - lower_hinge) AS lower_fence,
           upper_hinge + 1.5 * (upper_hinge - lower_hinge) AS upper_fence
    FROM hinges
),
outliers AS (SELECT s.* FROM segment s, hfences f WHERE s.used_time < f.lower_fence OR s.used_time > f.upper_fence)
SELECT strftime(ended_at, '%b') AS end_month, strftime(ended_at, '%A') AS end_weekday, count(*) AS count
FROM outliers GROUP BY 1, 2
