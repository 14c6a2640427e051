-- uses: order_lifecycle
SELECT
    strftime(order_ts, '%Y-%m') AS year_month,
    count(*) AS shipments,
    (100 * avg(on_time_flag))::DECIMAL(38,10)::DECIMAL(18,2) AS otd_pct,
    sum(late_penalty_cost)::DECIMAL(18,0) AS monthly_penalty
FROM order_lifecycle
GROUP BY ALL
ORDER BY year_month
