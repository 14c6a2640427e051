-- uses: orders_dedup
SELECT
    order_id,
    count(*) AS raw_rows,
    count(DISTINCT raw_orders) AS versions,
    min(raw_orders.order_ts) AS first_order_ts,
    max(raw_orders.order_ts) AS last_order_ts,
    (sum(raw_orders.order_value) - min(kept.order_value))::DECIMAL(18,2) AS discarded_value
FROM raw_orders
JOIN orders_dedup AS kept USING (order_id)
GROUP BY order_id
HAVING raw_rows > 1
