SELECT 'sale_facts' AS table_name, count(*) AS row_count,
       sum(revenue)::DECIMAL(22,2) AS total_revenue, sum(profit)::DECIMAL(22,2) AS total_profit
FROM priced
UNION ALL SELECT 'products', count(*), NULL, NULL FROM products
UNION ALL SELECT 'customers', count(*), NULL, NULL FROM customers
UNION ALL SELECT 'sales_reps', count(*), NULL, NULL FROM sales_reps
UNION ALL SELECT 'rep_targets', count(*), NULL, NULL FROM rep_targets
