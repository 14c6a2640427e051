-- Every unquoted field of a well-formed data line, with the reason why it is bad if it is.
WITH layouts (file_name, layout) AS (
    -- A number is a text limit, and "?" marks the one optional field.
    VALUES
        ('orders.csv', MAP {
            'order_id': '15', 'order_ts': 'time', 'warehouse_id': '10', 'dest_region': '20',
            'product_category': '30', 'order_value': 'value', 'units': 'int'
        }),
        ('shipments.csv', MAP {
            'shipment_id': '15', 'order_id': '15', 'carrier_id': '10?', 'lane_id': '10',
            'promised_delivery_ts': 'time', 'actual_delivery_ts': 'time', 'shipping_cost': 'cost',
            'late_penalty_cost': 'cost', 'on_time_flag': 'int'
        }),
        ('stage_events.csv', MAP {
            'event_id': '20', 'shipment_id': '15', 'stage': '20', 'event_ts': 'time'
        })
),
split AS (
    SELECT *, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS quoted
    FROM landing_lines
    JOIN layouts USING (file_name)
    WHERE line_no > 1
),
fields AS (
    SELECT
        line_id,
        unnest(range(len(quoted))) AS place,
        unnest([if(f[1] = '"', replace(f[2:-2], '""', '"'), f) FOR f IN quoted]) AS field,
        unnest(map_keys(layout)) AS column_name,
        unnest(map_values(layout)) AS kind
    FROM split
    WHERE array_to_string(quoted, ',') = line_text AND len(quoted) = cardinality(layout)
)
SELECT
    line_id, place, column_name, field,
    CASE
        WHEN field = '' THEN if(kind = '10?', NULL, 'MISSING')
        WHEN NOT CASE kind
            WHEN 'time' THEN coalesce(
                strftime(try_strptime(field, '%Y-%m-%dT%H:%M:%S'), '%Y-%m-%dT%H:%M:%S') = field
                    AND field >= '0001',
                false
            )
            WHEN 'int' THEN field SIMILAR TO '-?\d+' AND TRY_CAST(field AS INT) NOTNULL
            WHEN 'value' THEN
                field SIMILAR TO '-?\d+(\.\d+)?' AND abs(TRY_CAST(field AS DOUBLE)) < 99999999.995
            WHEN 'cost' THEN
                field SIMILAR TO '-?\d+(\.\d+)?' AND abs(TRY_CAST(field AS DOUBLE)) < 999999.995
        END THEN 'BAD_VALUE'
        WHEN length(field) > TRY_CAST(rtrim(kind, '?') AS INT) THEN 'TOO_LONG'
    END AS reason
FROM fields
