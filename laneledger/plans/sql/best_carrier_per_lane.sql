-- uses: order_lifecycle
WITH whole AS (
    SELECT lane_id, count(*) AS shipments, avg(total_shipment_cost) AS lane_mean
    FROM order_lifecycle
    GROUP BY ALL
),
best AS (
    SELECT lane_id, carrier_id, avg(total_shipment_cost) AS best_mean
    FROM order_lifecycle
    WHERE carrier_id IS NOT NULL
    GROUP BY lane_id, carrier_id
    HAVING count(*) >= 10
    QUALIFY row_number() OVER (PARTITION BY lane_id ORDER BY best_mean, carrier_id) = 1
)
SELECT
    lane_id, shipments,
    lane_mean::DECIMAL(38,10)::DECIMAL(18,2) AS avg_total_cost,
    carrier_id AS best_carrier_id,
    best_mean::DECIMAL(38,10)::DECIMAL(18,2) AS best_avg_total_cost,
    (shipments * (lane_mean - best_mean))::DECIMAL(38,8)::DECIMAL(18,2) AS saving_usd
FROM whole
LEFT JOIN best USING (lane_id)
