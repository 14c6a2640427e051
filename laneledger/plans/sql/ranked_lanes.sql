-- uses: mart_lane_performance
SELECT
    *,
    row_number() OVER (ORDER BY total_penalty_paid DESC, lane_id, origin_warehouse_id) AS position,
    count(*) OVER () AS all_lanes,
    nullif(sum(total_penalty_paid) OVER (), 0) AS all_penalties
FROM mart_lane_performance
