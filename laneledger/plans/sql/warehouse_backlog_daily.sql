-- uses: order_lifecycle
WITH stays AS (
    SELECT warehouse_id, ordered_ts::DATE AS came, shipped_ts::DATE AS went
    FROM order_lifecycle
    WHERE ordered_ts <= shipped_ts
),
calendar AS (
    SELECT
        warehouse_id,
        unnest(generate_series(min(came), max(went), INTERVAL 1 DAY))::DATE AS calendar_date
    FROM stays
    GROUP BY warehouse_id
)
SELECT
    calendar.warehouse_id, calendar_date,
    count(*) FILTER (came = calendar_date) AS entered,
    count(*) FILTER (went = calendar_date) AS shipped,
    count(*) FILTER (went > calendar_date) AS backlog
FROM calendar
LEFT JOIN stays
    ON stays.warehouse_id = calendar.warehouse_id AND calendar_date BETWEEN came AND went
GROUP BY ALL
