-- uses: orders_dedup
WITH rated AS (
    SELECT
        s.carrier_id, order_ts, promised_delivery_ts, shipping_cost, sla_days,
        (base_cost + 0.8 * baseline_transit_days)::DECIMAL(18,2) AS rate
    FROM shipments AS s
    JOIN orders_dedup USING (order_id)
    JOIN lanes USING (lane_id)
    LEFT JOIN carrier_revisions AS r ON r.carrier_id = s.carrier_id AND effective_ts <= order_ts
    WHERE s.carrier_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY shipment_id ORDER BY effective_ts DESC, revision_id DESC
    ) = 1
)
SELECT
    carrier_id,
    strftime(order_ts, '%Y-%m') AS year_month,
    count(*) AS shipments,
    count(*) - count(rate) AS without_terms,
    sum(if(rate IS NULL, 0, shipping_cost))::DECIMAL(18,2) AS billed_usd,
    coalesce(sum(rate), 0)::DECIMAL(18,2) AS rated_usd,
    count(*) FILTER (shipping_cost > rate + 6) AS overbilled_shipments,
    sum(greatest(shipping_cost - rate - 6, 0))::DECIMAL(18,2) AS overbilled_usd,
    count(*) FILTER (promised_delivery_ts <> order_ts + to_days(sla_days)) AS promise_mismatches
FROM rated
GROUP BY ALL
