-- uses: ranked_lanes
SELECT
    if(position <= ceil(all_lanes / 5), 'Top 20% of lanes (worst)', 'Other 80% of lanes')
        AS lane_group,
    count(*) AS lane_count,
    sum(total_penalty_paid)::DECIMAL(18,0) AS penalty_usd,
    (100 * penalty_usd / min(all_penalties))::DECIMAL(38,10)::DECIMAL(18,1) AS pct_of_total
FROM ranked_lanes
GROUP BY lane_group
ORDER BY penalty_usd DESC, lane_group
