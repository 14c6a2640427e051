-- uses: orders_dedup, event_pivot, remediate_flags
SELECT
    shipment_id, order_id, order_ts, product_category, order_value, units,
    warehouse_id, warehouse_name, region AS origin_region,
    carrier_id, carrier_name, service_level, sla_days,
    lane_id, lanes.dest_region, baseline_transit_days,
    event_pivot.* EXCLUDE (shipment_id, event_count),
    promised_delivery_ts, actual_delivery_ts, on_time_flag, shipping_cost, late_penalty_cost,
    date_diff('microsecond', ordered_ts, shipped_ts) / 3600e6 AS warehouse_dwell_hours,
    date_diff('microsecond', shipped_ts, delivered_ts) / 86400e6 AS transit_days,
    date_diff('microsecond', ordered_ts, delivered_ts) / 86400e6 AS total_fulfilment_days,
    date_diff('microsecond', promised_delivery_ts, actual_delivery_ts) / 86400e6 AS sla_breach_days,
    (shipping_cost + late_penalty_cost)::DECIMAL(18,2) AS total_shipment_cost
FROM remediate_flags
JOIN event_pivot USING (shipment_id)
JOIN orders_dedup USING (order_id)
JOIN warehouses USING (warehouse_id)
JOIN lanes USING (lane_id)
LEFT JOIN carriers USING (carrier_id)
WHERE event_count = 6 AND delivered_ts > shipped_ts AND actual_delivery_ts > order_ts
