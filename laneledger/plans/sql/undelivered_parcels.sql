-- uses: scan_sequence
SELECT
    stage AS last_stage,
    count(*) AS parcels,
    count(*) FILTER (event_ts + INTERVAL 7 DAYS < log_end) AS quiet_parcels,
    (avg(date_diff('microsecond', event_ts, log_end)) / 86400e6)::DECIMAL(38,10)::DECIMAL(18,2)
        AS avg_silent_days
FROM (SELECT *, max(event_ts) OVER () AS log_end FROM scan_sequence)
ANTI JOIN shipments USING (shipment_id)
WHERE next_ts IS NULL
GROUP BY ALL
