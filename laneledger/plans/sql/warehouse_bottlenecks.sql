-- uses: ranked_warehouses
SELECT * EXCLUDE (warehouse_id, position)
FROM ranked_warehouses
ORDER BY position
