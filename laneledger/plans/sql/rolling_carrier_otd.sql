-- uses: order_lifecycle
SELECT DISTINCT
    carrier_id,
    order_ts::DATE AS order_date,
    count(*) OVER recent AS shipments_28d,
    (100 * avg(on_time_flag) OVER recent)::DECIMAL(38,10)::DECIMAL(18,2) AS on_time_pct_28d,
    sum(late_penalty_cost) OVER recent::DECIMAL(18,2) AS penalty_28d,
    (100 * avg(on_time_flag) OVER earlier)::DECIMAL(38,10)::DECIMAL(18,2) AS prior_on_time_pct
FROM order_lifecycle
WHERE carrier_id IS NOT NULL
WINDOW
    recent AS (
        PARTITION BY carrier_id ORDER BY order_ts::DATE
        RANGE BETWEEN INTERVAL 27 DAYS PRECEDING AND CURRENT ROW
    ),
    earlier AS (
        PARTITION BY carrier_id ORDER BY order_ts::DATE
        RANGE BETWEEN INTERVAL 55 DAYS PRECEDING AND INTERVAL 28 DAYS PRECEDING
    )
