-- uses: order_lifecycle, corrected_lifecycle
WITH sides AS (
    SELECT
        corrected, shipment_id, on_time_flag, late_penalty_cost,
        strftime(order_ts, '%Y-%m') AS year_month,
        row(
            order_id, carrier_id, lane_id, promised_delivery_ts, actual_delivery_ts,
            shipping_cost, late_penalty_cost, on_time_flag
        ) AS content
    FROM (
        SELECT *, false AS corrected FROM order_lifecycle
        UNION ALL BY NAME
        SELECT *, true AS corrected FROM corrected_lifecycle
    )
)
SELECT
    year_month,
    count(*) FILTER (was.shipment_id IS NULL) AS added,
    count(*) FILTER (now.shipment_id IS NULL) AS removed,
    count(*) FILTER (was.shipment_id = now.shipment_id AND was.content IS DISTINCT FROM now.content)
        AS changed,
    count(*) FILTER (was.content IS NOT DISTINCT FROM now.content) AS unchanged,
    (100 * avg(was.on_time_flag))::DECIMAL(38,10)::DECIMAL(18,2) AS otd_pct_before,
    (100 * avg(now.on_time_flag))::DECIMAL(38,10)::DECIMAL(18,2) AS otd_pct_after,
    coalesce(sum(was.late_penalty_cost), 0)::DECIMAL(18,2) AS penalty_before,
    coalesce(sum(now.late_penalty_cost), 0)::DECIMAL(18,2) AS penalty_after
FROM (FROM sides WHERE NOT corrected) AS was
FULL JOIN (FROM sides WHERE corrected) AS now USING (year_month, shipment_id)
GROUP BY year_month
