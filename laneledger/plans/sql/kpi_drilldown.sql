-- uses: order_lifecycle
SELECT
    grouping(year_month, warehouse_id, carrier_id, product_category)::INT AS rolled_up,
    year_month, warehouse_id, carrier_id, product_category,
    count(*) AS shipments,
    count(DISTINCT order_id) AS order_count,
    (100 * avg(on_time_flag))::DECIMAL(38,10)::DECIMAL(18,2) AS on_time_pct,
    favg(transit_days)::DECIMAL(38,10)::DECIMAL(18,2) AS avg_transit_days,
    sum(shipping_cost)::DECIMAL(18,2) AS shipping_spend,
    sum(late_penalty_cost)::DECIMAL(18,2) AS penalty_usd
FROM (SELECT *, strftime(order_ts, '%Y-%m') AS year_month FROM order_lifecycle)
GROUP BY CUBE (year_month, warehouse_id, carrier_id, product_category)
HAVING count(*) > 0
