WITH texts AS (
    SELECT 'customers' AS table_name, load_id, line_id,
           unnest(['customer_name', 'email', 'city', 'state', 'region', 'segment']) AS field_name,
           unnest([customer_name, email, city, state, region, segment]) AS text,
           unnest([150, 150, 100, 50, 50, 50]) AS max_length
    FROM new_customers
    UNION ALL
    SELECT 'products', load_id, line_id,
           unnest(['product_name', 'category', 'sub_category', 'unit_price', 'cost_price']),
           unnest([product_name, category, sub_category, unit_price, cost_price]),
           unnest([100, 50, 50, NULL, NULL])
    FROM new_products
),
checked AS (
    SELECT table_name, load_id, line_id, field_name,
           CASE WHEN text IS NULL THEN CASE WHEN field_name NOT IN ('email', 'sub_category') THEN 'null' END
                WHEN max_length IS NOT NULL THEN CASE WHEN length(text) > max_length THEN 'length' END
                WHEN NOT regexp_full_match(text, ' *[+-]?[0-9]+(\.[0-9]+)? *') THEN 'type'
                WHEN (abs(round(try_cast(text AS DECIMAL(38,18)), 2)) < 100000000) IS NOT TRUE THEN 'range'
           END AS violation
    FROM texts
    UNION ALL
    SELECT 'rep_targets', load_id, line_id, unnest(['rep_id', 'revenue_target', 'unit_target']),
           unnest([CASE WHEN t.rep_id IS NULL THEN 'null' WHEN r.rep_id IS NULL THEN 'unknown' END,
                   CASE WHEN revenue_target IS NULL THEN 'null' WHEN abs(revenue_target) >= 1e10 THEN 'range' END,
                   CASE WHEN unit_target IS NULL THEN 'null' END])
    FROM new_targets t LEFT JOIN sales_reps r ON r.rep_id = t.rep_id
)
SELECT * FROM checked WHERE violation IS NOT NULL
