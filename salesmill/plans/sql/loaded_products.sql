WITH typed AS (
    SELECT *, list_transform(
        [unit_price, cost_price],
        lambda text: CASE WHEN regexp_full_match(text, ' *[+-]?[0-9]+(\.[0-9]+)? *')
                          THEN try_cast(round(try_cast(text AS DECIMAL(38,18)), 2) AS DECIMAL(10,2)) END
    ) AS prices
    FROM new_products
)
SELECT line_id,
       (SELECT coalesce(max(product_id), 0) FROM products) + row_number() OVER (ORDER BY line_id) AS product_id,
       product_name, category, sub_category, prices[1] AS unit_price, prices[2] AS cost_price, true AS is_active,
       TIMESTAMP '2025-03-19 18:00:00' AS created_at
FROM typed
WHERE load_id NOT IN (
    SELECT load_id
    FROM typed
    WHERE (list_count(prices) = 2 AND length(product_name) <= 100 AND length(category) <= 50
           AND coalesce(length(sub_category), 0) <= 50) IS NOT TRUE
)
