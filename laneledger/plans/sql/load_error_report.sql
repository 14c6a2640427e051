-- uses: checked_lines, checked_fields, read_order_files
WITH good_lines AS (
    FROM checked_lines WHERE reason IS NULL
),
kept_orders AS (
    SELECT drop_id, line_id, order_id, warehouse_id
    FROM read_order_files
    JOIN good_lines USING (drop_id, line_id)
    QUALIFY row_number() OVER (
        PARTITION BY drop_id, order_id
        ORDER BY order_ts, warehouse_id, dest_region, product_category, order_value, units,
            line_no, line_id
    ) = 1
),
shipment_lines AS (
    SELECT drop_id, line_id, fields[2] AS order_id, fields[3] AS carrier_id, fields[4] AS lane_id
    FROM good_lines
    WHERE file_name = 'shipments.csv'
),
unknown (line_id, column_name, field_text) AS (
    SELECT line_id, 'warehouse_id', warehouse_id
    FROM kept_orders ANTI JOIN warehouses USING (warehouse_id)
    UNION ALL
    SELECT line_id, 'order_id', order_id
    FROM shipment_lines ANTI JOIN kept_orders USING (drop_id, order_id)
    UNION ALL
    SELECT line_id, 'carrier_id', carrier_id
    FROM shipment_lines ANTI JOIN carriers USING (carrier_id)
    WHERE carrier_id <> ''
    UNION ALL
    SELECT line_id, 'lane_id', lane_id FROM shipment_lines ANTI JOIN lanes USING (lane_id)
),
faults (line_id, column_name, reason, field_text) AS (
    SELECT line_id, column_name, reason, nullif(field, '') FROM checked_fields WHERE reason NOTNULL
    UNION ALL
    SELECT line_id, NULL, reason, NULL FROM checked_lines WHERE reason = 'MALFORMED'
    UNION ALL
    SELECT line_id, column_name, 'UNKNOWN_REFERENCE', field_text FROM unknown
    UNION ALL
    SELECT
        line_id, if(file_name = 'shipments.csv', 'shipment_id', 'event_id'), 'DUPLICATE_KEY',
        fields[1]
    FROM good_lines
    WHERE file_name <> 'orders.csv'
    QUALIFY row_number() OVER (
        PARTITION BY drop_id, file_name, fields[1] ORDER BY line_no, line_id
    ) > 1
)
SELECT line_id, drop_id, file_name, line_no, column_name, reason, field_text, line_text
FROM faults
JOIN landing_lines USING (line_id)
