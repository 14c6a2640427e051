-- uses: order_lifecycle
SELECT
    warehouse_id, carrier_id,
    CASE
        WHEN order_ts + planned > promised_delivery_ts THEN 'PROMISE'
        WHEN shipped_ts + planned > promised_delivery_ts THEN 'WAREHOUSE'
        ELSE 'TRANSIT'
    END AS cause,
    count(*) AS late_shipments,
    sum(late_penalty_cost)::DECIMAL(18,2) AS penalty_usd,
    favg(sla_breach_days)::DECIMAL(38,10)::DECIMAL(18,2) AS avg_days_late
FROM (SELECT *, to_seconds((baseline_transit_days * 86400)::BIGINT) AS planned FROM order_lifecycle)
WHERE actual_delivery_ts > promised_delivery_ts
GROUP BY ALL
