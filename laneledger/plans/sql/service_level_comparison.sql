-- uses: mart_carrier_performance
SELECT
    service_level,
    count(*) AS carriers,
    sum(shipments)::BIGINT AS total_shipments,
    avg(on_time_pct)::DECIMAL(38,10)::DECIMAL(18,2) AS avg_otd_pct,
    avg(avg_shipping_cost)::DECIMAL(38,10)::DECIMAL(18,2) AS avg_cost_per_shipment,
    sum(total_penalty_paid)::DECIMAL(18,0) AS total_penalty_paid
FROM mart_carrier_performance
GROUP BY ALL
ORDER BY avg_otd_pct DESC, service_level NULLS LAST
