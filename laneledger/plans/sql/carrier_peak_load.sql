-- uses: order_lifecycle
WITH moves AS (
    SELECT carrier_id, unnest([shipped_ts, delivered_ts]) AS moment, unnest([1, -1]) AS change
    FROM order_lifecycle
    WHERE carrier_id IS NOT NULL
),
loads AS (
    SELECT
        carrier_id,
        count(*) OVER (PARTITION BY carrier_id) // 2 AS shipments,
        sum(change) OVER (PARTITION BY carrier_id ORDER BY moment)::BIGINT AS peak_in_transit,
        moment AS peak_ts
    FROM moves
)
SELECT *
FROM loads
QUALIFY row_number() OVER (PARTITION BY carrier_id ORDER BY peak_in_transit DESC, peak_ts) = 1
