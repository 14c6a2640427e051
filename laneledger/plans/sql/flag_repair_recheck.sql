-- uses: remediate_flags
SELECT
    'T6' AS test_id,
    'The on-time flag agrees with the delivery dates' AS rule,
    count(*) FILTER (on_time_flag = (actual_delivery_ts > promised_delivery_ts)::INT) AS bad_rows,
    if(bad_rows = 0, 'PASS', 'FAIL') AS status
FROM remediate_flags
