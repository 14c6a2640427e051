SELECT
    shipment_id,
    (base_cost + 0.8 * baseline_transit_days)::DECIMAL(18,2) AS rated_cost,
    shipping_cost,
    (shipping_cost - rated_cost)::DECIMAL(18,2) AS surcharge
FROM shipments
LEFT JOIN carriers USING (carrier_id)
LEFT JOIN lanes USING (lane_id)
