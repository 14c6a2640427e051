-- uses: headline_impact, monthly_otd_trend, mart_warehouse_performance, mart_carrier_performance
-- uses: lowest_otd_lanes
SELECT
    page,
    unnest(map_keys(figures)) AS measure,
    member,
    unnest(map_values(figures))::DECIMAL(18,2) AS value
FROM (
    SELECT 1, 'ALL', MAP {
        'total_shipments': total_shipments,
        'overall_otd_pct': overall_otd_pct,
        'total_shipping_spend': total_shipping_spend,
        'total_late_penalties': total_late_penalties,
        'penalty_pct_of_spend': penalty_pct_of_spend
    }
    FROM headline_impact
    UNION ALL
    SELECT 1, year_month, MAP {'otd_pct': otd_pct}
    FROM monthly_otd_trend
    UNION ALL
    SELECT 1, warehouse_id, MAP {'total_penalty_paid': total_penalty_paid}
    FROM mart_warehouse_performance
    UNION ALL
    SELECT 2, warehouse_id, MAP {
        'avg_dwell_hours': avg_dwell_hours,
        'on_time_pct': on_time_pct,
        'avg_total_fulfilment_days': avg_total_fulfilment_days
    }
    FROM mart_warehouse_performance
    UNION ALL
    SELECT 3, carrier_id, MAP {
        'shipments': shipments,
        'on_time_pct': on_time_pct,
        'avg_breach_days': avg_breach_days,
        'avg_shipping_cost': avg_shipping_cost,
        'total_penalty_paid': total_penalty_paid
    }
    FROM mart_carrier_performance
    UNION ALL
    SELECT 3, lane_id || '/' || origin_warehouse_id, MAP {'worst_lane_on_time_pct': on_time_pct}
    FROM lowest_otd_lanes
) AS panels (page, member, figures)
