-- uses: orders_dedup
SELECT
    warehouse_id, o.dest_region, lane_id,
    count(*) AS shipments,
    count(*) FILTER (actual_delivery_ts > promised_delivery_ts) AS late_shipments,
    sum(late_penalty_cost)::DECIMAL(18,2) AS penalty_usd,
    EXISTS (
        FROM lanes AS direct
        WHERE direct.origin_warehouse_id = warehouse_id AND direct.dest_region = o.dest_region
    ) AS direct_lane_exists
FROM shipments
JOIN orders_dedup AS o USING (order_id)
JOIN lanes USING (lane_id)
WHERE origin_warehouse_id <> warehouse_id OR lanes.dest_region <> o.dest_region
GROUP BY warehouse_id, o.dest_region, lane_id
