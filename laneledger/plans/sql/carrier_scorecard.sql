-- uses: ranked_carriers
SELECT
    carrier_name, service_level, shipments, on_time_pct AS otd_pct,
    avg_breach_days AS avg_days_late, total_penalty_paid AS penalty_usd,
    penalty_pct_of_spend AS penalty_pct
FROM ranked_carriers
ORDER BY position
