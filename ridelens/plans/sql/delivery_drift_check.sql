WITH cells AS (
    SELECT left(src_file, 6) AS delivery, unnest([
        {'column_name': 'rideable_type', 'text': rideable_type, 'number': NULL::DOUBLE},
        {'column_name': 'member_casual', 'text': member_casual, 'number': NULL},
        {'column_name': 'start_station_name', 'text': start_station_name, 'number': NULL},
        {'column_name': 'start_station_id', 'text': start_station_id, 'number': NULL},
        {'column_name': 'end_station_name', 'text': end_station_name, 'number': NULL},
        {'column_name': 'end_station_id', 'text': end_station_id, 'number': NULL},
        {'column_name': 'start_lat', 'text': NULL, 'number': start_lat},
        {'column_name': 'start_lng', 'text': NULL, 'number': start_lng},
        {'column_name': 'end_lat', 'text': NULL, 'number': end_lat},
        {'column_name': 'end_lng', 'text': NULL, 'number': end_lng},
        {'column_name': 'used_time', 'text': NULL, 'number': used_time}
    ], recursive := true)
    FROM enriched
),
counts AS (
    SELECT delivery, column_name, text, number, text IS NOT NULL OR number IS NOT NULL AS filled, count(*) AS n
    FROM cells GROUP BY ALL
),
deliveries AS (SELECT DISTINCT delivery AS d FROM counts),
sizes AS (
    SELECT d, column_name, sum(n) FILTER (delivery = d) AS row_count,
           coalesce(sum(n) FILTER (delivery = d AND filled), 0) AS own_values,
           sum(n) FILTER (delivery < d) AS earlier_rows,
           coalesce(sum(n) FILTER (delivery < d AND filled), 0) AS earlier_values
    FROM deliveries CROSS JOIN counts GROUP BY ALL
),
-- every value against every delivery: its rows there and in all deliveries before
sides AS (
    SELECT d, column_name, text, number,
           coalesce(sum(n) FILTER (delivery = d), 0) AS own, coalesce(sum(n) FILTER (delivery < d), 0) AS earlier
    FROM deliveries CROSS JOIN counts WHERE filled GROUP BY ALL
),
shares AS (
    SELECT d, column_name, text, own, earlier, own_values, own / own_values AS own_share, earlier / earlier_values AS earlier_share,
           sum(own) OVER so_far / own_values AS own_below, sum(earlier) OVER so_far / earlier_values AS earlier_below
    FROM sides JOIN sizes USING (d, column_name)
    WHERE own_values > 0 AND earlier_values > 0
    WINDOW so_far AS (PARTITION BY d, column_name ORDER BY number)
),
shifts AS (
    SELECT d, column_name,
           CASE WHEN count(text) > 0 THEN coalesce(sum(own) FILTER (earlier = 0), 0) / any_value(own_values) END AS new_value_share,
           CASE WHEN count(text) > 0 THEN sum(abs(own_share - earlier_share)) / 2
                ELSE max(abs(own_below - earlier_below)) END AS shift
    FROM shares GROUP BY ALL
)
SELECT d AS delivery, column_name, CAST(row_count AS BIGINT) AS row_count,
       (row_count - own_values) / row_count AS null_share,
       (earlier_rows - earlier_values) / earlier_rows AS earlier_null_share, new_value_share, shift
FROM sizes LEFT JOIN shifts USING (d, column_name)
