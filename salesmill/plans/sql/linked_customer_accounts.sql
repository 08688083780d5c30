WITH RECURSIVE identities AS (
    SELECT customer_id, [lower(strip_accents(rtrim(email, ' ')))] AS who FROM customers WHERE rtrim(email, ' ') <> ''
    UNION ALL
    SELECT customer_id,
           list_transform([customer_name, city, state], lambda text: lower(strip_accents(rtrim(text, ' '))))
    FROM customers
),
-- The accounts that share an identity all link to the first of them, in both directions.
links AS (
    SELECT unnest([customer_id, first_id]) AS customer_id, unnest([first_id, customer_id]) AS linked_id
    FROM (SELECT customer_id, min(customer_id) OVER (PARTITION BY who) AS first_id FROM identities)
),
reach (customer_id, other_id) AS (
    SELECT customer_id, customer_id FROM customers
    UNION
    SELECT linked_id, other_id FROM reach JOIN links USING (customer_id) WHERE other_id < linked_id
)
SELECT customer_id, group_id, count(*) OVER same_group AS group_size,
       coalesce(sum(revenue) OVER same_group, 0)::DECIMAL(22,2) AS group_revenue
FROM (SELECT customer_id, min(other_id) AS group_id FROM reach GROUP BY customer_id)
LEFT JOIN (SELECT customer_id, sum(revenue) AS revenue FROM priced GROUP BY customer_id) USING (customer_id)
WINDOW same_group AS (PARTITION BY group_id)
