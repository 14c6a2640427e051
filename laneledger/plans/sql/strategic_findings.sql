-- uses: ranked_carriers, ranked_warehouses, service_level_comparison, ranked_lanes, lane_pareto
-- uses: monthly_otd_trend, headline_impact
SELECT finding, position::INT AS position, label, value::DECIMAL(18,2) AS value
FROM (
    SELECT 'carrier_scorecard', position, carrier_name, on_time_pct
    FROM ranked_carriers
    UNION ALL
    SELECT 'warehouse_bottlenecks', position, warehouse_name, avg_dwell_hours
    FROM ranked_warehouses
    UNION ALL
    SELECT
        'service_level_comparison',
        row_number() OVER (ORDER BY avg_otd_pct DESC, service_level NULLS LAST),
        service_level,
        avg_otd_pct
    FROM service_level_comparison
    UNION ALL
    SELECT 'top_penalty_lanes', position, origin_warehouse, total_penalty_paid
    FROM ranked_lanes
    WHERE position <= 5
    UNION ALL
    SELECT
        'lane_pareto',
        row_number() OVER (ORDER BY penalty_usd DESC, lane_group),
        lane_group,
        penalty_usd
    FROM lane_pareto
    UNION ALL
    SELECT 'monthly_otd_trend', row_number() OVER (ORDER BY year_month), year_month, otd_pct
    FROM monthly_otd_trend
    UNION ALL
    SELECT 'headline_impact', 1, 'ALL', annualized_penalty_run_rate
    FROM headline_impact
) AS answers (finding, position, label, value)
