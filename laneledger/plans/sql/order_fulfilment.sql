-- uses: orders_dedup
SELECT
    order_id, order_value,
    count(shipment_id) AS shipments,
    count(*) FILTER (actual_delivery_ts > promised_delivery_ts) AS late_shipments,
    max(actual_delivery_ts) AS completed_ts,
    coalesce(sum(shipping_cost) + sum(late_penalty_cost), 0)::DECIMAL(18,2) AS total_cost,
    if(completed_ts IS NULL, 'NO_SHIPMENT', if(late_shipments > 0, 'LATE', 'ON_TIME')) AS outcome
FROM orders_dedup
LEFT JOIN shipments USING (order_id)
GROUP BY order_id, order_value
