SELECT sale_date::DATE AS sale_day, min(p.category) AS category, min(p.sub_category) AS sub_category,
       min(c.region) AS region, min(c.state) AS state, min(c.city) AS city, min(c.segment) AS segment,
       min(r.rep_name) AS rep_name, min(r.department) AS department, min(s.channel) AS channel, min(s.status) AS status,
       count(*) AS total_orders, sum(quantity)::BIGINT AS total_units,
       sum(revenue)::DECIMAL(22,2) AS total_revenue, sum(profit)::DECIMAL(22,2) AS total_profit,
       (sign(sum(discount)) * (((abs(sum(discount)) * 20000)::HUGEINT + count(*)) // (2 * count(*)))::BIGINT
           * 0.0001)::DECIMAL(7,4) AS avg_discount,
       if(count(sale_id) > 0, 'update', 'insert') AS merge_action
FROM (SELECT * FROM priced UNION ALL BY NAME SELECT * FROM accepted_lines WHERE NOT looked_up) s
JOIN products p USING (product_id)
JOIN customers c USING (customer_id)
JOIN sales_reps r USING (rep_id)
GROUP BY sale_date::DATE, list_transform(
    [p.category, p.sub_category, c.region, c.state, c.city, c.segment, r.rep_name, r.department, s.channel, s.status],
    lambda label: lower(strip_accents(rtrim(label, ' '))))
HAVING count(burst_id) > 0
