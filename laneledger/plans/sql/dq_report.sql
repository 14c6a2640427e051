-- uses: orders_dedup, dq_orphan_events, dq_out_of_order, dq_shipment_failures
WITH failures (test_id, failed) AS (
    SELECT 'T1', events FROM dq_orphan_events
    UNION ALL
    SELECT 'T2', 1 FROM dq_out_of_order
    UNION ALL
    SELECT 'T5', count(*) - 1 FROM orders_dedup GROUP BY order_id
    UNION ALL
    SELECT test_id, 1 FROM dq_shipment_failures WHERE fails_before
)
SELECT
    test_id,
    rule,
    coalesce(sum(failed), 0)::BIGINT AS bad_rows,
    expected::BIGINT AS expected_failures,
    if(bad_rows = expected, 'PASS', 'FAIL') AS status
FROM (VALUES
    ('T1', 'Every scan belongs to a known shipment', 8),
    ('T2', 'No parcel is scanned as delivered before it is scanned as shipped', 10),
    ('T3', 'No shipment is delivered before it was ordered', 6),
    ('T4', 'Every shipment names a carrier', 12),
    ('T5', 'Every order id occurs once', 0),
    ('T6', 'The on-time flag agrees with the delivery dates', 0),
    ('T7', 'Every shipment flagged late carries a penalty', 0)
) AS rules (test_id, rule, expected)
LEFT JOIN failures USING (test_id)
GROUP BY test_id, rule, expected
ORDER BY test_id
