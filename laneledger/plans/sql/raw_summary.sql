SELECT
    count(*) AS shipments,
    (100 * avg(on_time_flag) FILTER (carrier_id IS NOT NULL))::DECIMAL(38,10)::DECIMAL(18,1)
        AS on_time_pct,
    sum(shipping_cost)::DECIMAL(18,0) AS total_shipping_cost,
    sum(late_penalty_cost)::DECIMAL(18,0) AS total_late_penalties
FROM shipments
