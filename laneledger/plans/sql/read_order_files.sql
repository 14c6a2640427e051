-- uses: checked_lines
SELECT
    line_id,
    drop_id,
    fields[1] AS order_id,
    TRY_CAST(fields[2] AS TIMESTAMP) AS order_ts,
    fields[3] AS warehouse_id,
    fields[4] AS dest_region,
    fields[5] AS product_category,
    TRY_CAST(fields[6] AS DECIMAL(10,2)) AS order_value,
    TRY_CAST(fields[7] AS INT) AS units
FROM checked_lines
WHERE file_name = 'orders.csv' AND reason IS NULL
