-- uses: checked_lines, constraint_violations
WITH drops AS (
    SELECT
        drop_id,
        count(line_id) AS data_lines,
        count(reason) AS bad_lines,
        min(duplicate_shipments + duplicate_events
            + unknown_warehouse + unknown_order + unknown_carrier + unknown_lane) AS key_violations,
        count(DISTINCT fields[1]) FILTER (file_name = 'orders.csv') AS order_rows,
        count(*) FILTER (file_name = 'shipments.csv') AS shipment_rows,
        count(*) FILTER (file_name = 'stage_events.csv') AS event_rows
    FROM constraint_violations
    LEFT JOIN checked_lines USING (drop_id)
    GROUP BY drop_id
)
SELECT
    drop_id, data_lines, bad_lines, key_violations,
    bad_lines = 0 AND key_violations = 0 AS accepted,
    if(accepted, order_rows, 0) AS orders_loaded,
    if(accepted, shipment_rows, 0) AS shipments_loaded,
    if(accepted, event_rows, 0) AS events_loaded
FROM drops
