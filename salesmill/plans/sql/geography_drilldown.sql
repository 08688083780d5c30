WITH places AS (
    SELECT region_key, state_key, city_key,
           CASE WHEN city_key IS NOT NULL THEN 'city' WHEN state_key IS NOT NULL THEN 'state'
                WHEN region_key IS NOT NULL THEN 'region' END AS geo_level,
           min(region) AS region,
           CASE WHEN state_key IS NOT NULL THEN min(state) END AS state,
           CASE WHEN city_key IS NOT NULL THEN min(city) END AS city,
           sum(revenue)::DECIMAL(22,2) AS total_revenue, count(*) AS total_orders, count(DISTINCT customer_id) AS buyers
    FROM matched
    GROUP BY ROLLUP (region_key, state_key, city_key)
)
SELECT p.geo_level, p.region, p.state, p.city, p.total_revenue, p.total_orders, p.buyers,
       coalesce(100 * p.total_revenue / nullif(above.total_revenue, 0), 0) AS parent_share_pct
FROM places p
JOIN places above
  ON above.city_key IS NULL
 AND above.state_key IS NOT DISTINCT FROM (CASE WHEN p.geo_level = 'city' THEN p.state_key END)
 AND above.region_key IS NOT DISTINCT FROM (CASE WHEN p.geo_level <> 'region' THEN p.region_key END)
WHERE p.geo_level IS NOT NULL
