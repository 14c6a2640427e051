-- uses: remediate_flags
SELECT
    shipment_id, stored.on_time_flag AS current_flag, repaired.on_time_flag AS correct_flag,
    stored.order_id, stored.actual_delivery_ts, stored.promised_delivery_ts
FROM shipments AS stored
JOIN remediate_flags AS repaired USING (shipment_id)
WHERE current_flag <> correct_flag
