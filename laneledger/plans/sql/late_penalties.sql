SELECT
    shipment_id,
    greatest(date_diff('microsecond', promised_delivery_ts, actual_delivery_ts), 0) / 86400e6
        AS days_late,
    if(days_late = 0, 0, 5 + 3.5 * least(days_late, 10))::DECIMAL(38,12)::DECIMAL(18,2)
        AS penalty_due,
    late_penalty_cost AS penalty_billed,
    (penalty_billed - penalty_due)::DECIMAL(18,2) AS overbilled
FROM shipments
