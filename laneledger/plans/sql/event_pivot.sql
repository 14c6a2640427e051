-- uses: scanned_journeys
SELECT *
FROM scanned_journeys
SEMI JOIN shipments USING (shipment_id)
