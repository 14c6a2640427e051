-- uses: order_lifecycle
SELECT
    carrier_id, carrier_name, service_level, sla_days,
    count(*) AS shipments,
    sum(on_time_flag)::BIGINT AS on_time_shipments,
    (100 * avg(on_time_flag))::DECIMAL(38,10)::DECIMAL(18,2) AS on_time_pct,
    favg(transit_days)::DECIMAL(38,10)::DECIMAL(18,2) AS avg_transit_days,
    favg(sla_breach_days)::DECIMAL(38,10)::DECIMAL(18,2) AS avg_breach_days,
    avg(shipping_cost)::DECIMAL(38,10)::DECIMAL(18,2) AS avg_shipping_cost,
    sum(shipping_cost)::DECIMAL(18,0) AS total_shipping_spend,
    sum(late_penalty_cost)::DECIMAL(18,0) AS total_penalty_paid,
    (100 * sum(late_penalty_cost) / nullif(sum(shipping_cost), 0))::DECIMAL(38,10)::DECIMAL(18,2)
        AS penalty_pct_of_spend
FROM order_lifecycle
WHERE carrier_id IS NOT NULL
GROUP BY ALL
