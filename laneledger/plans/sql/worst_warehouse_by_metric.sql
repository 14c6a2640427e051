-- uses: mart_warehouse_performance
SELECT metric, warehouse_id, warehouse_name, value
FROM mart_warehouse_performance
UNPIVOT (value FOR metric IN (avg_dwell_hours, on_time_pct, avg_total_fulfilment_days))
QUALIFY row_number() OVER (
    PARTITION BY metric ORDER BY if(metric = 'on_time_pct', value, -value), warehouse_id
) = 1
