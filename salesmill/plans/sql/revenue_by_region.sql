SELECT min(region) AS region, sum(revenue)::DECIMAL(22,2) AS total_revenue,
       coalesce(100 * sum(revenue) / nullif(sum(sum(revenue)) OVER (), 0), 0) AS share_pct
FROM matched
GROUP BY region_key
