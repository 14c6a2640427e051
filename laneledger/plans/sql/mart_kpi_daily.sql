-- uses: order_lifecycle
SELECT
    order_ts::DATE AS order_date,
    count(*) AS shipments,
    sum(on_time_flag)::BIGINT AS on_time_shipments,
    (100 * avg(on_time_flag))::DECIMAL(38,10)::DECIMAL(18,2) AS on_time_pct,
    favg(transit_days)::DECIMAL(38,10)::DECIMAL(18,2) AS avg_transit_days,
    favg(warehouse_dwell_hours)::DECIMAL(38,10)::DECIMAL(18,2) AS avg_dwell_hours,
    sum(shipping_cost)::DECIMAL(18,2) AS daily_shipping_cost,
    sum(late_penalty_cost)::DECIMAL(18,2) AS daily_penalty_cost,
    sum(total_shipment_cost)::DECIMAL(18,2) AS daily_total_cost,
    sum(units)::BIGINT AS units_shipped,
    sum(order_value)::DECIMAL(18,2) AS revenue_shipped
FROM order_lifecycle
GROUP BY ALL
