WITH
fences AS (
    SELECT n, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence, q1 + 1.5 * (q3 - q1) AS upper_fence,
           q3 + 1.5 * (q3 - q1) AS tukey_upper_fence
    FROM (SELECT count(used_time) AS n, quantile_cont(used_time, 0.25) AS q1, quantile_cont(used_time, 0.75) AS q3
          FROM clean_trips) q
)
SELECT c.* FROM clean_trips c, fences f WHERE c.used_time < f.lower_fence OR c.used_time > f.tukey_upper_fence
