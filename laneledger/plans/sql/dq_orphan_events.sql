SELECT
    shipment_id,
    count(*) AS events,
    count(DISTINCT stage) AS stages,
    min(event_ts) AS first_event_ts,
    max(event_ts) AS last_event_ts
FROM stage_events
ANTI JOIN shipments USING (shipment_id)
GROUP BY ALL
