-- uses: mart_carrier_performance
SELECT
    carrier_id, avg_shipping_cost, on_time_pct,
    first(carrier_id) OVER by_price AS cheapest_carrier_id,
    (avg_shipping_cost / nullif(first(avg_shipping_cost) OVER by_price, 0))
        ::DECIMAL(38,10)::DECIMAL(18,2) AS cost_ratio,
    (on_time_pct / nullif(first(on_time_pct) OVER by_price, 0))
        ::DECIMAL(38,10)::DECIMAL(18,2) AS otd_ratio
FROM mart_carrier_performance
WINDOW by_price AS (ORDER BY avg_shipping_cost, carrier_id)
