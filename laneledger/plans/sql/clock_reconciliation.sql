-- uses: orders_dedup, event_pivot
SELECT
    shipment_id,
    date_diff('microsecond', order_ts, ordered_ts) / 1e6 AS order_gap_seconds,
    date_diff('microsecond', actual_delivery_ts, delivered_ts) / 1e6 AS delivery_gap_seconds,
    ((delivered_ts > promised_delivery_ts) <> (actual_delivery_ts > promised_delivery_ts)) IS TRUE
        AS verdict_differs
FROM shipments
LEFT JOIN event_pivot USING (shipment_id)
LEFT JOIN orders_dedup USING (order_id)
WHERE order_gap_seconds <> 0 OR delivery_gap_seconds <> 0
