-- Every scan with the one that follows it for the same parcel.
SELECT *, lead(stage) OVER journey AS next_stage, lead(event_ts) OVER journey AS next_ts
FROM stage_events
WINDOW journey AS (PARTITION BY shipment_id ORDER BY event_ts, event_id)
