-- uses: order_lifecycle
SELECT
    count(*) AS total_shipments_clean,
    (100 * avg(shipments.on_time_flag))::DECIMAL(38,10)::DECIMAL(18,1) AS on_time_pct,
    favg(transit_days)::DECIMAL(38,10)::DECIMAL(18,2) AS avg_transit_days,
    favg(warehouse_dwell_hours)::DECIMAL(38,10)::DECIMAL(18,1) AS avg_warehouse_dwell_hours,
    sum(total_shipment_cost)::DECIMAL(18,0) AS total_logistics_spend,
    sum(shipments.late_penalty_cost)::DECIMAL(18,0) AS total_late_penalties
FROM order_lifecycle
JOIN shipments USING (shipment_id)
