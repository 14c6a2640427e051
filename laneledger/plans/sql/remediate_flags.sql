SELECT * REPLACE (
    if(on_time_flag IN (0, 1), (actual_delivery_ts <= promised_delivery_ts)::INT, on_time_flag)
        AS on_time_flag
)
FROM shipments
