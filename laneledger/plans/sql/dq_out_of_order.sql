SELECT
    shipment_id,
    min(event_ts) FILTER (stage = 'DELIVERED') AS first_delivered_ts,
    max(event_ts) FILTER (stage = 'SHIPPED') AS last_shipped_ts,
    count(*) FILTER (stage = 'DELIVERED') AS delivered_events,
    count(*) FILTER (stage = 'SHIPPED') AS shipped_events
FROM stage_events
GROUP BY shipment_id
HAVING first_delivered_ts < last_shipped_ts
