-- The clean shipments once all updates are applied and flags are repaired.
-- uses: shipment_history, orders_dedup, scanned_journeys
SELECT * REPLACE (
    if(on_time_flag IN (0, 1), (actual_delivery_ts <= promised_delivery_ts)::INT, on_time_flag)
        AS on_time_flag
)
FROM shipment_history
JOIN scanned_journeys USING (shipment_id)
JOIN orders_dedup USING (order_id)
SEMI JOIN warehouses USING (warehouse_id)
SEMI JOIN lanes USING (lane_id)
WHERE valid_to IS NULL
    AND event_count = 6 AND delivered_ts > shipped_ts AND actual_delivery_ts > order_ts
