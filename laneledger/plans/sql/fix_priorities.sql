-- uses: order_lifecycle, warehouse_vs_fleet, mart_lane_performance
WITH fixes (factor, warehouse_id, fixed_lane, hours_gained) AS (
    SELECT 'warehouse', warehouse_id, NULL, avg_dwell_hours - fleet_dwell_hours
    FROM warehouse_vs_fleet
    UNION ALL
    SELECT 'lane', origin_warehouse_id, lane_id, 24 * transit_drag_days FROM mart_lane_performance
),
moved AS (
    SELECT
        fixes.*,
        date_diff('microsecond', promised_delivery_ts, actual_delivery_ts) AS late_before,
        late_before - (hours_gained * 100)::BIGINT * 36000000 AS late_after,
        [
            if(late > 0, 5 + 3.5 * least(late / 86400e6, 10), 0)::DECIMAL(38,12)::DECIMAL(18,2)
            FOR late IN [late_before, late_after]
        ] AS due
    FROM fixes
    JOIN order_lifecycle USING (warehouse_id)
    WHERE hours_gained > 0 AND coalesce(fixed_lane = lane_id, true)
),
effects AS (
    SELECT
        factor, warehouse_id, fixed_lane AS lane_id, hours_gained::DECIMAL(18,2) AS hours_gained,
        count(*) AS shipments,
        count(*) FILTER (late_before > 0) AS late_shipments,
        count(*) FILTER (late_before > 0 AND late_after <= 0) AS rescued_shipments,
        sum(due[1] - due[2])::DECIMAL(18,2) AS saving_usd
    FROM moved
    GROUP BY ALL
)
SELECT
    row_number() OVER (ORDER BY saving_usd DESC, warehouse_id, lane_id NULLS FIRST)::INT
        AS priority,
    *
FROM effects
