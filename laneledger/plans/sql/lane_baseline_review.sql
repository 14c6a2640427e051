-- uses: order_lifecycle
SELECT
    lane_id, baseline_transit_days,
    count(*) AS shipments,
    (100 * avg((transit_days::DECIMAL(38,13) <= baseline_transit_days)::INT))
        ::DECIMAL(38,10)::DECIMAL(18,2) AS within_baseline_pct,
    list_sort(list(transit_days))[ceil(count(*) / 2)::BIGINT]::DECIMAL(38,13)::DECIMAL(18,2)
        AS median_transit_days,
    list_sort(list(transit_days))[ceil(9 * count(*) / 10)::BIGINT]::DECIMAL(38,13)::DECIMAL(18,2)
        AS p90_transit_days
FROM order_lifecycle
GROUP BY lane_id, baseline_transit_days
