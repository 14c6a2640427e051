-- uses: checked_lines, read_order_files
WITH kept_orders AS (
    SELECT *
    FROM read_order_files
    QUALIFY row_number() OVER (PARTITION BY drop_id, order_id ORDER BY order_ts, warehouse_id) = 1
),
good_lines AS (
    SELECT *, row_number() OVER (PARTITION BY drop_id, file_name, fields[1]) > 1 AS repeated
    FROM checked_lines
    WHERE reason IS NULL
),
violations (drop_id, kind) AS (
    SELECT drop_id, file_name FROM good_lines WHERE repeated
    UNION ALL
    SELECT drop_id, 'warehouse' FROM kept_orders ANTI JOIN warehouses USING (warehouse_id)
    UNION ALL
    SELECT drop_id, 'order'
    FROM good_lines AS line
    ANTI JOIN kept_orders AS kept ON kept.drop_id = line.drop_id AND order_id = fields[2]
    WHERE file_name = 'shipments.csv'
    UNION ALL
    SELECT drop_id, 'carrier'
    FROM good_lines
    ANTI JOIN carriers ON carrier_id = fields[3]
    WHERE file_name = 'shipments.csv' AND fields[3] <> ''
    UNION ALL
    SELECT drop_id, 'lane'
    FROM good_lines
    ANTI JOIN lanes ON lane_id = fields[4]
    WHERE file_name = 'shipments.csv'
)
SELECT
    drop_id,
    count(*) FILTER (kind = 'shipments.csv') AS duplicate_shipments,
    count(*) FILTER (kind = 'stage_events.csv') AS duplicate_events,
    count(*) FILTER (kind = 'warehouse') AS unknown_warehouse,
    count(*) FILTER (kind = 'order') AS unknown_order,
    count(*) FILTER (kind = 'carrier') AS unknown_carrier,
    count(*) FILTER (kind = 'lane') AS unknown_lane
FROM (SELECT DISTINCT drop_id FROM landing_lines)
LEFT JOIN violations USING (drop_id)
GROUP BY drop_id
