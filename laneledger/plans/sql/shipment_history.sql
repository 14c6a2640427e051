WITH entries AS (
    SELECT *, 'STORED' AS change_kind FROM shipments
    UNION BY NAME
    SELECT * EXCLUDE (note)
    FROM shipment_updates
    WHERE change_kind = 'DELETE'
    UNION BY NAME
    SELECT * EXCLUDE (note)
    FROM shipment_updates
    WHERE change_kind = 'UPSERT' AND COLUMNS(* EXCLUDE (carrier_id, note)) IS NOT NULL
)
SELECT
    * EXCLUDE (change_kind, update_id, issued_ts),
    count(*) FILTER (change_kind <> 'DELETE') OVER timeline::INT AS version,
    update_id,
    issued_ts AS valid_from,
    lead(issued_ts) OVER timeline AS valid_to
FROM entries
WINDOW timeline AS (PARTITION BY shipment_id ORDER BY issued_ts NULLS FIRST, update_id)
QUALIFY change_kind <> 'DELETE'
