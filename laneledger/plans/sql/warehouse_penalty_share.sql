-- uses: mart_warehouse_performance
SELECT
    warehouse_id, warehouse_name, total_penalty_paid AS penalty_usd,
    (100 * penalty_usd / nullif(sum(penalty_usd) OVER (), 0))::DECIMAL(38,10)::DECIMAL(18,2)
        AS pct_of_total,
    row_number() OVER (ORDER BY penalty_usd DESC, warehouse_id) <= 2 AS top_two
FROM mart_warehouse_performance
