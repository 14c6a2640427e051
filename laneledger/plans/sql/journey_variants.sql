-- uses: scan_sequence
WITH paths AS (
    SELECT shipment_id, string_agg(stage, '>' ORDER BY event_ts, event_id) AS stages
    FROM scan_sequence
    WHERE stage IS DISTINCT FROM next_stage
    GROUP BY shipment_id
)
SELECT
    coalesce(stages, '') AS path,
    count(*) AS shipments,
    count(*) FILTER (actual_delivery_ts > promised_delivery_ts) AS late_shipments,
    sum(late_penalty_cost)::DECIMAL(18,2) AS penalty_usd,
    path = 'ORDERED>PICKED>PACKED>SHIPPED>IN_TRANSIT>DELIVERED' AS regular
FROM shipments
LEFT JOIN paths USING (shipment_id)
GROUP BY path
