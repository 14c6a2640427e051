-- uses: scanned_journeys
WITH failures AS (
    SELECT shipment_id, max(event_ts) AS failed_ts
    FROM stage_events
    WHERE stage IN ('RETURNED', 'CANCELLED', 'LOST')
    GROUP BY ALL
),
parcels AS (
    SELECT
        strftime(shipped_ts, '%Y-%m') AS year_month,
        CASE
            WHEN delivered_ts > shipped_ts THEN {outcome: 'delivered', moment: delivered_ts}
            WHEN actual_delivery_ts > shipped_ts
                THEN {outcome: 'delivered', moment: actual_delivery_ts}
            WHEN actual_delivery_ts IS NOT NULL THEN NULL
            WHEN failed_ts >= shipped_ts THEN {outcome: 'failed', moment: failed_ts}
            ELSE {outcome: 'under way', moment: (SELECT max(event_ts) FROM stage_events)}
        END AS ending,
        shipped_ts
    FROM scanned_journeys
    LEFT JOIN shipments USING (shipment_id)
    LEFT JOIN failures USING (shipment_id)
    WHERE shipped_ts IS NOT NULL
),
days AS (
    SELECT DISTINCT
        year_month,
        date_diff('microsecond', shipped_ts, ending.moment) // 86400000000 + 1 AS day,
        count(*) OVER (PARTITION BY year_month ORDER BY day DESC) AS on_the_road,
        count(*) FILTER (ending.outcome = 'delivered') OVER same_day AS delivered,
        count(*) FILTER (ending.outcome = 'failed') OVER same_day AS failed
    FROM parcels
    WHERE ending IS NOT NULL
    WINDOW same_day AS (PARTITION BY year_month, day)
),
steps AS (
    SELECT *, coalesce(product(1 - (delivered + failed) / on_the_road) OVER earlier, 1) AS at_dawn
    FROM days
    WHERE delivered + failed > 0
    WINDOW earlier AS (
        PARTITION BY year_month ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT
    * EXCLUDE (at_dawn),
    (100 * sum(at_dawn * delivered / on_the_road) OVER (PARTITION BY year_month ORDER BY day))
        ::DECIMAL(38,10)::DECIMAL(18,2) AS delivered_pct
FROM steps
