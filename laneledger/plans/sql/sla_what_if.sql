-- uses: order_lifecycle
WITH trials AS (
    SELECT
        carrier_id,
        date_diff('microsecond', order_ts, actual_delivery_ts) / 86400e6 AS lead_days,
        unnest(generate_series(1, 14))::INT AS candidate_days
    FROM order_lifecycle
    WHERE carrier_id IS NOT NULL
)
SELECT
    carrier_id, candidate_days,
    count(*) AS shipments,
    (100 * avg((lead_days <= candidate_days)::INT))::DECIMAL(38,10)::DECIMAL(18,2) AS on_time_pct,
    sum(
        if(lead_days > candidate_days, 5 + 3.5 * least(lead_days - candidate_days, 10), 0)
            ::DECIMAL(18,12)::DECIMAL(18,2)
    )::DECIMAL(18,2) AS penalty_usd
FROM trials
GROUP BY ALL
