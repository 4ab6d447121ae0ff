WITH
hinges AS (
    SELECT rideable_type, member_casual, n,
           (xs[CAST(floor(d) AS INTEGER)] + xs[CAST(ceil(d) AS INTEGER)]) / 2 AS lower_hinge,
           med AS median,
           (xs[CAST(floor(n + 1 - d) AS INTEGER)] + xs[CAST(ceil(n + 1 - d) AS INTEGER)]) / 2 AS upper_hinge
    FROM (
        SELECT *, floor((n + 3) / 2) / 2 AS d FROM (
            SELECT rideable_type, member_casual, list_sort(list(used_time)) AS xs, count(used_time) AS n, median(used_time) AS med
            FROM clean_trips GROUP BY rideable_type, member_casual
        ) s
    ) t
),
hfences AS (
    SELECT *, lower_hinge - 1.5 * (upper_hinge - lower_hinge) AS lower_fence,
           upper_hinge + 1.5 * (upper_hinge - lower_hinge) AS upper_fence
    FROM hinges
)
SELECT f.rideable_type, f.member_casual, f.n, f.lower_hinge, f.median, f.upper_hinge, f.lower_fence, f.upper_fence,
       count(*) FILTER (WHERE c.used_time < f.lower_fence OR c.used_time > f.upper_fence) AS outliers
FROM hfences f JOIN clean_trips c USING (rideable_type, member_casual)
GROUP BY ALL
