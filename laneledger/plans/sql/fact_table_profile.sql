WITH declared (table_name, column_name, row_count) AS (
    SELECT 'raw_orders', column_name, (SELECT count(*) FROM raw_orders)
    FROM (DESCRIBE raw_orders)
    UNION ALL
    SELECT 'shipments', column_name, (SELECT count(*) FROM shipments)
    FROM (DESCRIBE shipments)
    UNION ALL
    SELECT 'stage_events', column_name, (SELECT count(*) FROM stage_events)
    FROM (DESCRIBE stage_events)
),
cells (table_name, column_name, value) AS (
    SELECT 'raw_orders', * FROM (UNPIVOT (FROM raw_orders SELECT COLUMNS(*)::TEXT) ON COLUMNS(*))
    UNION ALL
    SELECT 'shipments', * FROM (UNPIVOT (FROM shipments SELECT COLUMNS(*)::TEXT) ON COLUMNS(*))
    UNION ALL
    SELECT 'stage_events', *
    FROM (UNPIVOT (FROM stage_events SELECT COLUMNS(*)::TEXT) ON COLUMNS(*))
)
SELECT
    table_name, column_name, row_count,
    (row_count - coalesce(sum(uses), 0))::BIGINT AS null_count,
    count(value) AS distinct_count,
    coalesce(max(uses), 0) AS top_value_rows
FROM declared
LEFT JOIN (SELECT *, count(*) AS uses FROM cells GROUP BY ALL) USING (table_name, column_name)
GROUP BY table_name, column_name, row_count
