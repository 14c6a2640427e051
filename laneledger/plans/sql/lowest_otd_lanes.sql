-- uses: mart_lane_performance
SELECT lane_id, origin_warehouse_id, dest_region, shipments, on_time_pct, total_penalty_paid
FROM mart_lane_performance
ORDER BY on_time_pct, lane_id, origin_warehouse_id
LIMIT 5
