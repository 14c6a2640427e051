-- uses: order_lifecycle
WITH timed AS (
    SELECT *, date_diff('microsecond', shipped_ts, delivered_ts) AS transit FROM order_lifecycle
),
quartiles AS (
    SELECT
        lane_id AS lane, carrier_id AS carrier,
        list_sort(list(transit))[ceil(count(*) / 4)::BIGINT] AS q1,
        list_sort(list(transit))[ceil(3 * count(*) / 4)::BIGINT] AS q3
    FROM timed
    GROUP BY ALL
)
SELECT
    shipment_id, lane_id, carrier_id, transit_days, q1 / 86400e6 AS q1_days, q3 / 86400e6 AS q3_days
FROM timed
JOIN quartiles ON lane = lane_id AND carrier IS NOT DISTINCT FROM carrier_id
WHERE transit > q3 + 1.5 * (q3 - q1)
