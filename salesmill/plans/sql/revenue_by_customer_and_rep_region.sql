SELECT sale_month, min(region) AS region,
       sum(by_customer)::DECIMAL(22,2) AS customer_revenue, sum(by_rep)::DECIMAL(22,2) AS rep_revenue
FROM (
    SELECT sale_month, region, revenue AS by_customer, NULL AS by_rep FROM matched
    UNION ALL
    SELECT sale_month::DATE, region, NULL, actual_revenue FROM rep_view
) sides
GROUP BY sale_month, lower(strip_accents(rtrim(sides.region, ' ')))
