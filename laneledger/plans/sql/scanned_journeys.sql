SELECT
    shipment_id,
    max(if(stage = 'ORDERED', event_ts, NULL)) AS ordered_ts,
    max(if(stage = 'PICKED', event_ts, NULL)) AS picked_ts,
    max(if(stage = 'PACKED', event_ts, NULL)) AS packed_ts,
    max(if(stage = 'SHIPPED', event_ts, NULL)) AS shipped_ts,
    max(if(stage = 'IN_TRANSIT', event_ts, NULL)) AS in_transit_ts,
    max(if(stage = 'DELIVERED', event_ts, NULL)) AS delivered_ts,
    count(*) AS event_count
FROM stage_events
GROUP BY ALL
