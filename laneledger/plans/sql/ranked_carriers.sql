-- uses: mart_carrier_performance
SELECT *, row_number() OVER (ORDER BY on_time_pct DESC, carrier_id) AS position
FROM mart_carrier_performance
