-- uses: order_lifecycle
WITH carriers_by_month AS (
    SELECT
        date_trunc('month', order_ts) AS month, carrier_id,
        count(*) / sum(count(*)) OVER (PARTITION BY month) AS share,
        100 * avg(on_time_flag) AS rate
    FROM order_lifecycle
    GROUP BY month, carrier_id
),
network AS (
    SELECT month, sum(share * rate) AS rate FROM carriers_by_month GROUP BY month
),
pairs AS (
    SELECT
        coalesce(now.month, was.month + INTERVAL 1 MONTH) AS month,
        coalesce(now.carrier_id, was.carrier_id) AS carrier_id,
        coalesce(now.share, 0) AS new_share,
        coalesce(was.share, 0) AS old_share,
        coalesce(now.rate, was.rate) AS new_rate,
        coalesce(was.rate, now.rate) AS old_rate
    FROM carriers_by_month AS now
    FULL JOIN carriers_by_month AS was
        ON now.month = was.month + INTERVAL 1 MONTH
        AND now.carrier_id IS NOT DISTINCT FROM was.carrier_id
)
SELECT
    strftime(pairs.month, '%Y-%m') AS year_month,
    carrier_id,
    (now.rate - was.rate)::DECIMAL(38,10)::DECIMAL(18,2) AS network_points,
    ((new_share + old_share) * (new_rate - old_rate) / 2)::DECIMAL(38,10)::DECIMAL(18,2)
        AS performance_points,
    ((new_share - old_share) * (new_rate - now.rate + old_rate - was.rate) / 2)
        ::DECIMAL(38,10)::DECIMAL(18,2) AS mix_points
FROM pairs
JOIN network AS now ON now.month = pairs.month
JOIN network AS was ON was.month = pairs.month - INTERVAL 1 MONTH
