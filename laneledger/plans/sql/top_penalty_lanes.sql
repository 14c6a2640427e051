-- uses: ranked_lanes
SELECT
    origin_warehouse, dest_region, shipments, avg_transit_days,
    transit_drag_days AS days_over_baseline, on_time_pct, total_penalty_paid AS penalty_usd,
    (100 * penalty_usd / all_penalties)::DECIMAL(38,10)::DECIMAL(18,2) AS pct_of_total_penalty
FROM ranked_lanes
WHERE position <= 5
ORDER BY position
