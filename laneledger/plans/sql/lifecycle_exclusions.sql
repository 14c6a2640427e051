-- uses: order_lifecycle
SELECT
    shipment_id,
    CASE
        WHEN orders_dedup.order_id IS NULL THEN 'UNKNOWN_ORDER'
        WHEN warehouse_id NOT IN (SELECT warehouse_id FROM warehouses) THEN 'UNKNOWN_WAREHOUSE'
        WHEN lane_id NOT IN (SELECT lane_id FROM lanes) THEN 'UNKNOWN_LANE'
        WHEN event_count IS NULL THEN 'NO_EVENTS'
        WHEN event_count < 6 THEN 'TOO_FEW_EVENTS'
        WHEN event_count > 6 THEN 'TOO_MANY_EVENTS'
        WHEN shipped_ts IS NULL OR delivered_ts IS NULL THEN 'MISSING_STAGE'
        WHEN delivered_ts <= shipped_ts THEN 'NOT_AFTER_SHIPPED'
        ELSE 'NOT_AFTER_ORDER'
    END AS reason,
    coalesce(event_count, 0) AS event_count,
    late_penalty_cost
FROM (SELECT * FROM shipments ANTI JOIN order_lifecycle USING (shipment_id))
LEFT JOIN orders_dedup USING (order_id)
LEFT JOIN event_pivot USING (shipment_id)
