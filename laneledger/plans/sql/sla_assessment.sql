-- uses: orders_dedup
SELECT
    shipment_id, carrier_id,
    order_ts + to_days(sla_days) AS due_ts,
    (actual_delivery_ts <= due_ts)::INT AS on_time,
    promised_delivery_ts = due_ts AS promise_matches
FROM shipments
LEFT JOIN orders_dedup USING (order_id)
LEFT JOIN carriers USING (carrier_id)
