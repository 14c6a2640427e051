-- uses: order_lifecycle
SELECT
    coalesce(strftime(order_ts, '%Y-%m'), 'UNKNOWN') AS year_month,
    count(*) AS billed_shipments,
    sum(late_penalty_cost)::DECIMAL(18,2) AS billed_penalty,
    count(*) FILTER (shown_in = 'none') AS excluded_shipments,
    sum(if(shown_in = 'none', late_penalty_cost, 0))::DECIMAL(18,2) AS excluded_penalty,
    count(*) FILTER (shown_in = 'some') AS no_carrier_shipments,
    sum(if(shown_in = 'some', late_penalty_cost, 0))::DECIMAL(18,2) AS no_carrier_penalty,
    count(*) FILTER (shown_in = 'all') AS carrier_mart_shipments,
    sum(if(shown_in = 'all', late_penalty_cost, 0))::DECIMAL(18,2) AS carrier_mart_penalty
FROM (
    SELECT
        *,
        CASE
            WHEN shipment_id NOT IN (SELECT shipment_id FROM order_lifecycle) THEN 'none'
            WHEN carrier_id IS NULL THEN 'some'
            ELSE 'all'
        END AS shown_in
    FROM shipments
)
LEFT JOIN orders_dedup USING (order_id)
GROUP BY ALL
