WITH texts (table_name, column_name, value, row_count) AS (
    SELECT 'raw_orders', 'dest_region', dest_region, count(*) FROM raw_orders GROUP BY ALL
    UNION ALL
    SELECT 'raw_orders', 'product_category', product_category, count(*) FROM raw_orders GROUP BY ALL
    UNION ALL
    SELECT 'stage_events', 'stage', stage, count(*) FROM stage_events GROUP BY ALL
)
SELECT
    *,
    first(value) OVER (
        PARTITION BY table_name, column_name, lower(regexp_replace(value, '[ _\t]', '', 'g'))
        ORDER BY row_count DESC, value
    ) AS usual_value
FROM texts
QUALIFY value <> usual_value
