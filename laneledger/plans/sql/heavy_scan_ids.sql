SELECT shipment_id, count(*) AS estimated_events, sum(count(*)) OVER ()::BIGINT AS total_events
FROM stage_events
GROUP BY shipment_id
QUALIFY estimated_events * 1000 > total_events
