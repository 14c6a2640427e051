-- uses: orders_dedup
SELECT
    order_id, replace(order_id, 'ORD', 'SHP') AS shipment_id, warehouse_id, o.dest_region,
    lane_id, baseline_transit_days
FROM orders_dedup AS o
LEFT JOIN lanes ON origin_warehouse_id = warehouse_id AND lanes.dest_region = o.dest_region
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY lane_id) = 1
