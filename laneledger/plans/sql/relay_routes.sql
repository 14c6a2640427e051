-- uses: mart_lane_performance, mart_warehouse_performance
WITH RECURSIVE hops AS (
    SELECT
        warehouse_id, region, dest_region,
        (24 * lane.avg_transit_days + avg_dwell_hours)::DECIMAL(18,2) AS hours
    FROM mart_lane_performance AS lane
    JOIN mart_warehouse_performance ON warehouse_id = origin_warehouse_id
    WHERE hours > 0
),
routes AS (
    SELECT warehouse_id, dest_region, hours, 1 AS hop_count FROM hops
    UNION ALL
    SELECT routes.warehouse_id, hops.dest_region, min(routes.hours + hops.hours), hop_count + 1
    FROM routes
    JOIN hops ON hops.region = routes.dest_region
    WHERE hop_count <= (SELECT count(DISTINCT region) FROM hops)
    GROUP BY ALL
)
SELECT
    warehouse_id, dest_region,
    min(hours) AS best_hours,
    first(hop_count ORDER BY hours, hop_count) AS legs,
    min(hours) FILTER (hop_count = 1) AS direct_hours
FROM routes
GROUP BY ALL
