-- Relations that the definitions in this folder share. A column ending in _key is a label
-- without case, accents and trailing spaces.
WITH priced AS (
    SELECT *,
           sale_date::DATE AS sale_day,
           date_trunc('month', sale_date)::DATE AS sale_month,
           round(quantity::DECIMAL(20,0) * unit_price * (1 - discount), 2)::DECIMAL(12,2) AS revenue,
           round(quantity::DECIMAL(20,0) * (unit_price * (1 - discount) - cost_price), 2)::DECIMAL(12,2) AS profit,
           lower(strip_accents(rtrim(status, ' '))) AS status_key,
           lower(strip_accents(rtrim(channel, ' '))) AS channel_key
    FROM sale_facts
),
matched AS (
    SELECT s.*, p.product_name, p.category, p.sub_category, p.unit_price AS list_price,
           c.customer_name, c.city, c.state, c.region, c.segment,
           r.rep_name, r.department, r.region AS rep_region,
           lower(strip_accents(rtrim(p.category, ' '))) AS category_key,
           lower(strip_accents(rtrim(p.sub_category, ' '))) AS sub_category_key,
           lower(strip_accents(rtrim(c.region, ' '))) AS region_key,
           lower(strip_accents(rtrim(c.state, ' '))) AS state_key,
           lower(strip_accents(rtrim(c.city, ' '))) AS city_key,
           lower(strip_accents(rtrim(c.segment, ' '))) AS segment_key,
           lower(strip_accents(rtrim(r.rep_name, ' '))) AS rep_name_key,
           lower(strip_accents(rtrim(r.department, ' '))) AS department_key
    FROM priced s
    JOIN products p USING (product_id)
    JOIN customers c USING (customer_id)
    JOIN sales_reps r USING (rep_id)
),
-- Decimal division is not exact here, so quotients go to their last place in integers.
summary_view AS (
    SELECT sale_day, min(category) AS category, min(sub_category) AS sub_category, min(region) AS region,
           min(state) AS state, min(city) AS city, min(segment) AS segment, min(rep_name) AS rep_name,
           min(department) AS department, min(channel) AS channel, min(status) AS status,
           count(*) AS total_orders, sum(quantity)::BIGINT AS total_units,
           sum(revenue)::DECIMAL(22,2) AS total_revenue, sum(profit)::DECIMAL(22,2) AS total_profit,
           (sign(sum(discount)) * (((abs(sum(discount)) * 20000)::HUGEINT + count(*)) // (2 * count(*)))::BIGINT
               * 0.0001)::DECIMAL(7,4) AS avg_discount
    FROM matched
    GROUP BY sale_day, category_key, sub_category_key, region_key, state_key, city_key, segment_key,
             rep_name_key, department_key, channel_key, status_key
),
rep_view AS (
    SELECT r.rep_id, r.rep_name, r.region, r.department, strftime(s.sale_month, '%Y-%m-01') AS sale_month,
           sum(revenue)::DECIMAL(22,2) AS actual_revenue, sum(profit)::DECIMAL(22,2) AS actual_profit,
           count(*) AS total_orders, t.revenue_target, t.unit_target,
           (sign(sum(revenue)) * sign(t.revenue_target)
               * (((abs(sum(revenue)) * 2000000)::HUGEINT + (abs(t.revenue_target) * 100)::HUGEINT)
                   // nullif((abs(t.revenue_target) * 200)::HUGEINT, 0))::DECIMAL(26,0)
               * 0.01)::DECIMAL(26,2) AS target_achieved_pct
    FROM priced s
    JOIN sales_reps r ON r.rep_id = s.rep_id
    LEFT JOIN rep_targets t ON t.rep_id = s.rep_id AND date_trunc('month', t.target_month) = s.sale_month
    GROUP BY r.rep_id, r.rep_name, r.region, r.department, s.sale_month, t.revenue_target, t.unit_target
),
month_targets AS (
    SELECT rep_id, date_trunc('month', target_month)::DATE AS sale_month,
           sum(revenue_target)::DECIMAL(22,2) AS month_target, sum(unit_target)::BIGINT AS unit_target
    FROM rep_targets
    GROUP BY ALL
),
feed_lines AS (
    SELECT DISTINCT * FROM sale_feed
),
-- The feed twice: as it was sent, and with catalogue prices filled in.
feed_variants AS (
    SELECT *, false AS looked_up FROM feed_lines
    UNION ALL
    SELECT f.* REPLACE (coalesce(f.unit_price, p.unit_price) AS unit_price,
                        coalesce(f.cost_price, p.cost_price) AS cost_price), true
    FROM feed_lines f
    LEFT JOIN products p ON p.product_id = f.product_id
),
checked_lines AS (
    SELECT *,
           round(quantity::DECIMAL(20,0) * unit_price * (1 - discount), 2) AS revenue,
           round(quantity::DECIMAL(20,0) * (unit_price * (1 - discount) - cost_price), 2) AS profit,
           sale_date IS NULL OR customer_id IS NULL OR product_id IS NULL OR rep_id IS NULL OR quantity IS NULL
               OR unit_price IS NULL OR discount IS NULL OR cost_price IS NULL OR status IS NULL OR channel IS NULL
               AS has_null,
           (length(status) > 20 OR length(channel) > 30) IS TRUE AS is_long,
           (customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers))
               OR (product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products))
               OR (rep_id IS NOT NULL AND rep_id NOT IN (SELECT rep_id FROM sales_reps)) AS is_orphan,
           (abs(revenue) >= 10000000000 OR abs(profit) >= 10000000000) IS TRUE AS overflows
    FROM feed_variants
),
accepted_lines AS (
    SELECT looked_up, burst_id, line_no, sale_date, customer_id, product_id, rep_id, quantity, unit_price, discount,
           cost_price, status, channel,
           try_cast(revenue AS DECIMAL(12,2)) AS revenue, try_cast(profit AS DECIMAL(12,2)) AS profit
    FROM checked_lines
    QUALIFY NOT bool_or(has_null OR is_long OR is_orphan OR overflows) OVER (PARTITION BY looked_up, burst_id)
),
valid_edits AS (
    SELECT *
    FROM customer_edits
    WHERE length(customer_name) <= 150 AND coalesce(length(email), 0) <= 150 AND length(city) <= 100
      AND length(state) <= 50 AND length(region) <= 50 AND length(segment) <= 50
),
winning_edits AS (
    SELECT *
    FROM valid_edits
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY edited_at DESC, edit_id DESC) = 1
),
message_bodies AS (
    SELECT DISTINCT message_id, received_at,
           CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS body
    FROM sale_messages
),
message_fields AS (
    SELECT message_id, received_at, field_name,
           json_type(body, '$.' || field_name) AS kind,
           json_extract_string(body, '$.' || field_name) AS text,
           CASE
               WHEN kind IS NULL THEN
                   CASE WHEN field_name NOT IN ('sale_date', 'discount', 'status', 'channel') THEN 'missing' END
               WHEN kind = 'NULL' THEN 'null'
               WHEN field_name IN ('status', 'channel') THEN
                   CASE WHEN kind <> 'VARCHAR' THEN 'type'
                        WHEN length(text) > if(field_name = 'status', 20, 30) THEN 'length' END
               WHEN field_name = 'sale_date' THEN
                   CASE WHEN NOT regexp_full_match(text, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?')
                             OR try_cast(text AS TIMESTAMP) IS NULL THEN 'type' END
               WHEN field_name IN ('unit_price', 'cost_price', 'discount') THEN
                   CASE WHEN NOT regexp_full_match(text, '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?') THEN 'type'
                        WHEN (abs(round(try_cast(text AS DECIMAL(38,18)), 2))
                              < if(field_name = 'discount', 1000, 100000000)) IS NOT TRUE THEN 'range' END
               WHEN NOT regexp_full_match(text, '[+-]?\d+(\.0+)?') THEN 'type'
               WHEN try_cast(text AS BIGINT) IS NULL THEN 'range'
               WHEN field_name = 'quantity' AND try_cast(text AS INTEGER) IS NULL THEN 'range'
           END AS violation
    FROM (
        SELECT *, unnest(['sale_date', 'customer_id', 'product_id', 'rep_id', 'quantity', 'unit_price', 'discount',
                          'cost_price', 'status', 'channel']) AS field_name
        FROM message_bodies
        WHERE body IS NOT NULL
    )
)
