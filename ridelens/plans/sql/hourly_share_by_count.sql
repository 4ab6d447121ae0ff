WITH g AS (SELECT hour, member_casual, count(*) AS count FROM clean_trips GROUP BY 1, 2),
t AS (SELECT *, CAST(sum(count) OVER (PARTITION BY member_casual) AS DOUBLE) AS total FROM g),
p AS (SELECT hour, member_casual, count, CAST(round_even(round_even(count / total, 2) * 100, 0) AS INTEGER) || '%' AS percent FROM t)
SELECT hour, member_casual, count, percent,
       CAST(row_number() OVER (PARTITION BY member_casual ORDER BY count DESC, hour) AS INTEGER) AS position
FROM p
