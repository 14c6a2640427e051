-- uses: mart_carrier_performance, mart_kpi_daily, mart_lane_performance, mart_warehouse_performance
SELECT *
FROM (VALUES
    ('mart_carrier_performance', (SELECT count(*) FROM mart_carrier_performance)),
    ('mart_kpi_daily', (SELECT count(*) FROM mart_kpi_daily)),
    ('mart_lane_performance', (SELECT count(*) FROM mart_lane_performance)),
    ('mart_warehouse_performance', (SELECT count(*) FROM mart_warehouse_performance))
) AS sizes (mart, rows)
