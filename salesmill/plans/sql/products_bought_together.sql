WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM (SELECT DISTINCT customer_id, rep_id, sale_day, product_id FROM priced)
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets_both,
       a.baskets AS baskets_a, b.baskets AS baskets_b,
       count(*) * (SELECT count(DISTINCT (customer_id, rep_id, sale_day)) FROM items) / (a.baskets * b.baskets) AS lift
FROM items a JOIN items b USING (customer_id, rep_id, sale_day)
WHERE a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets
HAVING count(*) >= 3
