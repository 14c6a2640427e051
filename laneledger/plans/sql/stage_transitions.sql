-- uses: scan_sequence
SELECT
    known_shipment, stage AS from_stage, next_stage AS to_stage,
    count(*) AS transitions,
    favg(hours)::DECIMAL(38,10)::DECIMAL(18,2) AS avg_hours,
    max(hours)::DECIMAL(38,10)::DECIMAL(18,2) AS max_hours
FROM (
    SELECT
        *,
        shipment_id IN (SELECT shipment_id FROM shipments) AS known_shipment,
        date_diff('microsecond', event_ts, next_ts) / 3600e6 AS hours
    FROM scan_sequence
    WHERE next_ts IS NOT NULL
)
GROUP BY ALL
