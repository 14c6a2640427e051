-- uses: orders_dedup, remediate_flags, flag_repair_preview
SELECT shipment_id, 'T3' AS test_id, order_id, true AS fails_before, true AS fails_after
FROM shipments
JOIN orders_dedup USING (order_id)
WHERE actual_delivery_ts < order_ts
UNION ALL
SELECT shipment_id, 'T4', order_id, true, true
FROM shipments
WHERE carrier_id IS NULL
UNION ALL
SELECT shipment_id, 'T6', order_id, true, false
FROM flag_repair_preview
UNION ALL
SELECT shipment_id, 'T7', stored.order_id, stored.on_time_flag = 0, repaired.on_time_flag = 0
FROM shipments AS stored
JOIN remediate_flags AS repaired USING (shipment_id)
WHERE stored.late_penalty_cost = 0 AND 0 IN (stored.on_time_flag, repaired.on_time_flag)
