-- uses: order_lifecycle
WITH shares AS (
    SELECT lane_id, count(*) AS n, avg((actual_delivery_ts <= promised_delivery_ts)::INT) AS p
    FROM order_lifecycle
    GROUP BY ALL
),
intervals AS (
    SELECT
        *,
        1.96::DOUBLE AS z,
        (p + z * z / (2 * n)) / (1 + z * z / n) AS centre,
        z * sqrt(p * (1 - p) / n + z * z / (4 * n * n)) / (1 + z * z / n) AS reach
    FROM shares
)
SELECT
    lane_id, n AS shipments,
    (100 * p)::DECIMAL(38,10)::DECIMAL(18,2) AS on_time_pct,
    (100 * (centre - reach))::DECIMAL(18,2) AS low_pct,
    (100 * (centre + reach))::DECIMAL(18,2) AS high_pct,
    p < 1 AND centre + reach < sum(p * n) OVER () / sum(n) OVER () AS worse_than_network
FROM intervals
