-- uses: order_lifecycle
SELECT
    warehouse_id, warehouse_name, origin_region AS region,
    count(*) AS shipments,
    favg(warehouse_dwell_hours)::DECIMAL(38,10)::DECIMAL(18,2) AS avg_dwell_hours,
    favg(transit_days)::DECIMAL(38,10)::DECIMAL(18,2) AS avg_transit_days,
    favg(total_fulfilment_days)::DECIMAL(38,10)::DECIMAL(18,2) AS avg_total_fulfilment_days,
    (100 * avg(on_time_flag))::DECIMAL(38,10)::DECIMAL(18,2) AS on_time_pct,
    sum(late_penalty_cost)::DECIMAL(18,0) AS total_penalty_paid
FROM order_lifecycle
GROUP BY ALL
