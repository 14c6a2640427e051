SELECT *
FROM raw_orders
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY order_ts, warehouse_id, dest_region, product_category, order_value, units
) = 1
