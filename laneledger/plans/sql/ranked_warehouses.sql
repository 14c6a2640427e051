-- uses: mart_warehouse_performance
SELECT *, row_number() OVER (ORDER BY avg_dwell_hours DESC NULLS FIRST, warehouse_id) AS position
FROM mart_warehouse_performance
