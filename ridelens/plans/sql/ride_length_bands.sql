WITH banded AS (
    SELECT year, month, member_casual,
           CASE WHEN used_time < 10 THEN 1 WHEN used_time < 30 THEN 2 WHEN used_time < 60 THEN 3 ELSE 4 END AS band_order,
           CASE WHEN used_time < 10 THEN 'under 10' WHEN used_time < 30 THEN '10-30'
                WHEN used_time < 60 THEN '30-60' ELSE 'over 60' END AS band
    FROM clean_trips
),
counts AS (
    SELECT year, month, member_casual, band_order, band, count(*) AS count
    FROM banded GROUP BY 1, 2, 3, 4, 5
),
shared AS (
    SELECT *, round_even(count / sum(count) OVER (PARTITION BY year, month, member_casual), 2) AS share
    FROM counts
)
SELECT year, month, member_casual, CAST(band_order AS INTEGER) AS band_order, band, count, share,
       CAST(CAST(round_even(share * 100, 0) AS INTEGER) AS VARCHAR) || '%' AS percent
FROM shared
