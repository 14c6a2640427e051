-- uses: order_lifecycle
WITH spans AS (
    SELECT
        warehouse_id,
        unnest(['PICKED', 'PACKED', 'SHIPPED', 'IN_TRANSIT', 'DELIVERED']) AS to_stage,
        unnest([ordered_ts, picked_ts, packed_ts, shipped_ts, in_transit_ts]) AS began,
        unnest([picked_ts, packed_ts, shipped_ts, in_transit_ts, delivered_ts]) AS ended
    FROM order_lifecycle
),
lengths AS (
    SELECT
        warehouse_id, to_stage, count(*) AS legs,
        sum(date_diff('microsecond', began, ended)) / 3600e6 AS total,
        list_sort(list(date_diff('microsecond', began, ended) / 3600e6)) AS hours
    FROM spans
    WHERE began IS NOT NULL AND ended IS NOT NULL
    GROUP BY ALL
)
SELECT
    warehouse_id, to_stage, legs,
    (total / legs)::DECIMAL(38,10)::DECIMAL(18,2) AS avg_hours,
    hours[ceil(legs / 2)::BIGINT]::DECIMAL(38,10)::DECIMAL(18,2) AS median_hours,
    hours[ceil(9 * legs / 10)::BIGINT]::DECIMAL(38,10)::DECIMAL(18,2) AS p90_hours,
    (sum(total) OVER fleet / sum(legs) OVER fleet)::DECIMAL(38,10)::DECIMAL(18,2) AS fleet_avg_hours
FROM lengths
WINDOW fleet AS (PARTITION BY to_stage)
