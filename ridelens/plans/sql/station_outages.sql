WITH starts AS (
    SELECT *, hour(started_at) * 2 + CAST(dayofweek(started_at) IN (0, 6) AS INTEGER) AS kind FROM (
        SELECT DISTINCT start_station_id AS station_code, started_at FROM trip_records WHERE start_station_id IS NOT NULL)
),
shares AS (
    SELECT station_code, kind, count(*) / sum(count(*)) OVER (PARTITION BY kind) AS share
    FROM starts GROUP BY station_code, kind
),
silences AS (
    SELECT station_code, started_at AS silent_from,
           lead(started_at) OVER (PARTITION BY station_code ORDER BY started_at) AS silent_until
    FROM starts
),
running AS (
    SELECT s.station_code, a.started_at, sum(share * n) OVER (PARTITION BY s.station_code ORDER BY a.started_at) AS through,
           sum(share * n) OVER (PARTITION BY s.station_code) AS total
    FROM (SELECT started_at, kind, count(*) AS n FROM starts GROUP BY ALL) a JOIN shares s USING (kind)
),
own AS (
    SELECT station_code, kind, started_at FROM starts
),
placed AS (
    SELECT o.station_code, o.started_at, r.through, r.total,
           r.through - s.share * (SELECT count(*) FROM starts x WHERE x.started_at = o.started_at) AS before
    FROM own o JOIN running r USING (station_code, started_at) JOIN shares s USING (station_code, kind)
),
missed AS (
    SELECT i.station_code, silent_from, silent_until, coalesce(u.before, f.total) - f.through AS missed_starts
    FROM silences i JOIN placed f ON f.station_code = i.station_code AND f.started_at = silent_from
    LEFT JOIN placed u ON u.station_code = i.station_code AND u.started_at = silent_until
)
SELECT *, missed_starts > ln(100 * (SELECT count(*) FROM starts)) AS beyond_chance
FROM missed WHERE missed_starts > ln(100)
