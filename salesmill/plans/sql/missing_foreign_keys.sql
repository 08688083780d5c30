SELECT child_table, key_column, missing_id, count(*) AS row_count
FROM (
    SELECT 'sale_facts' AS child_table, unnest(['customer_id', 'product_id', 'rep_id']) AS key_column,
           unnest([customer_id, product_id, rep_id]) AS missing_id
    FROM sale_facts
    UNION ALL
    SELECT 'sale_feed', unnest(['customer_id', 'product_id', 'rep_id']), unnest([customer_id, product_id, rep_id])
    FROM feed_lines
    UNION ALL SELECT 'rep_targets', 'rep_id', rep_id FROM rep_targets
    UNION ALL SELECT 'new_targets', 'rep_id', rep_id FROM new_targets
)
WHERE missing_id IS NOT NULL
  AND CASE key_column WHEN 'customer_id' THEN missing_id NOT IN (SELECT customer_id FROM customers)
                      WHEN 'product_id' THEN missing_id NOT IN (SELECT product_id FROM products)
                      ELSE missing_id NOT IN (SELECT rep_id FROM sales_reps) END
GROUP BY ALL
