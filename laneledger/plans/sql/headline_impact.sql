-- uses: order_lifecycle
SELECT
    total_shipments,
    (100 * on_time)::DECIMAL(38,10)::DECIMAL(18,1) AS overall_otd_pct,
    spend::DECIMAL(18,0) AS total_shipping_spend,
    penalties::DECIMAL(18,0) AS total_late_penalties,
    (100 * penalties / nullif(spend, 0))::DECIMAL(38,10)::DECIMAL(18,1) AS penalty_pct_of_spend,
    (penalties / nullif(years, 0))::DECIMAL(38,10)::DECIMAL(18,0) AS annualized_penalty_run_rate
FROM (
    SELECT
        count(*) AS total_shipments,
        avg(on_time_flag) AS on_time,
        sum(shipping_cost) AS spend,
        sum(late_penalty_cost) AS penalties,
        date_diff('microsecond', min(order_ts), max(order_ts)) / 86400e6 / 365.25 AS years
    FROM order_lifecycle
)
