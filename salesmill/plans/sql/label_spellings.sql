SELECT table_name, column_name, spelling, count(*) AS row_count,
       min(spelling) OVER same_label AS label, (sum(count(*)) OVER same_label)::BIGINT AS label_rows
FROM (
    SELECT 'products' AS table_name, unnest(['category', 'sub_category']) AS column_name,
           unnest([category, sub_category]) AS spelling
    FROM products
    UNION ALL
    SELECT 'customers', unnest(['city', 'state', 'region', 'segment']), unnest([city, state, region, segment])
    FROM customers
    UNION ALL
    SELECT 'sales_reps', unnest(['rep_name', 'department', 'region']), unnest([rep_name, department, region])
    FROM sales_reps
    UNION ALL
    SELECT 'sale_facts', unnest(['status', 'channel']), unnest([status, channel])
    FROM sale_facts
)
WHERE spelling IS NOT NULL
GROUP BY table_name, column_name, spelling
WINDOW same_label AS (PARTITION BY table_name, column_name, lower(strip_accents(rtrim(spelling, ' '))))
