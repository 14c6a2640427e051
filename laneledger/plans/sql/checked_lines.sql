-- Every data line with its unquoted fields, and with the reason why it is bad if it is.
-- uses: checked_fields
SELECT
    line_id, drop_id, file_name, line_no,
    CASE
        WHEN count(place) = 0 THEN 'MALFORMED'
        WHEN bool_or(checked_fields.reason = 'MISSING') THEN 'MISSING'
        WHEN bool_or(checked_fields.reason = 'BAD_VALUE') THEN 'BAD_VALUE'
        WHEN bool_or(checked_fields.reason = 'TOO_LONG') THEN 'TOO_LONG'
    END AS reason,
    line_text,
    list(field ORDER BY place) AS fields
FROM landing_lines
LEFT JOIN checked_fields USING (line_id)
WHERE line_no > 1
GROUP BY line_id, drop_id, file_name, line_no, line_text
