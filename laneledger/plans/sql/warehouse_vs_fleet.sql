-- uses: order_lifecycle
SELECT DISTINCT
    warehouse_id,
    own_dwell::DECIMAL(38,10)::DECIMAL(18,2) AS avg_dwell_hours,
    fleet_dwell::DECIMAL(38,10)::DECIMAL(18,2) AS fleet_dwell_hours,
    (100 * (own_dwell - fleet_dwell) / nullif(fleet_dwell, 0))::DECIMAL(38,10)::DECIMAL(18,1)
        AS dwell_gap_pct,
    (100 * own_rate)::DECIMAL(38,10)::DECIMAL(18,2) AS on_time_pct,
    (100 * fleet_rate)::DECIMAL(38,10)::DECIMAL(18,2) AS fleet_on_time_pct
FROM (
    SELECT
        warehouse_id,
        favg(warehouse_dwell_hours) OVER (PARTITION BY warehouse_id) AS own_dwell,
        favg(warehouse_dwell_hours) OVER () AS fleet_dwell,
        avg(on_time_flag) OVER (PARTITION BY warehouse_id) AS own_rate,
        avg(on_time_flag) OVER () AS fleet_rate
    FROM order_lifecycle
)
