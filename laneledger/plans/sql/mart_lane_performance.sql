-- uses: order_lifecycle
SELECT
    lane_id, warehouse_id AS origin_warehouse_id, warehouse_name AS origin_warehouse,
    dest_region, baseline_transit_days,
    count(*) AS shipments,
    favg(transit_days)::DECIMAL(38,10)::DECIMAL(18,2) AS avg_transit_days,
    (favg(transit_days)::DECIMAL(30,10) - min(baseline_transit_days))::DECIMAL(18,2)
        AS transit_drag_days,
    (100 * avg(on_time_flag))::DECIMAL(38,10)::DECIMAL(18,2) AS on_time_pct,
    sum(late_penalty_cost)::DECIMAL(18,0) AS total_penalty_paid
FROM order_lifecycle
GROUP BY ALL
