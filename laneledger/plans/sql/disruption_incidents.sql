-- uses: order_lifecycle
WITH RECURSIVE slow AS (
    SELECT
        date_trunc('week', order_ts)::DATE AS week, warehouse_id, dest_region,
        count(*) AS parcels, sum(late_penalty_cost) AS penalty,
        row_number() OVER (ORDER BY week, warehouse_id, dest_region) AS cell
    FROM (
        SELECT *, favg(transit_days) OVER (PARTITION BY lane_id, carrier_id) AS usual
        FROM order_lifecycle
    )
    GROUP BY week, warehouse_id, dest_region
    HAVING fsum(transit_days) > 1.4 * fsum(usual) + 1e-10
),
links AS (
    SELECT a.cell, b.cell AS neighbour
    FROM slow AS a
    JOIN slow AS b ON b.week BETWEEN a.week - 7 AND a.week + 7
    WHERE a.warehouse_id = b.warehouse_id OR a.dest_region = b.dest_region
),
reached (origin, cell) AS (
    SELECT cell, cell FROM links GROUP BY cell HAVING min(neighbour) = cell
    UNION
    SELECT origin, neighbour FROM reached JOIN links USING (cell)
)
SELECT
    min(week) AS week_start,
    arg_min(warehouse_id, cell) AS warehouse_id,
    arg_min(dest_region, cell) AS dest_region,
    max(week) AS last_week_start,
    count(*) AS cells,
    sum(parcels)::BIGINT AS shipments,
    sum(penalty)::DECIMAL(18,2) AS penalty_usd
FROM slow
JOIN (SELECT cell, min(origin) AS incident FROM reached GROUP BY cell) USING (cell)
GROUP BY incident
