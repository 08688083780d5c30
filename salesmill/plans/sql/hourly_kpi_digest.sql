WITH figures AS (
    SELECT h.sale_day, h.sale_hour::INTEGER AS sale_hour,
           count(revenue) AS orders_today,
           coalesce(sum(revenue), 0)::DECIMAL(22,2) AS revenue_today,
           coalesce(sum(profit), 0)::DECIMAL(22,2) AS profit_today,
           coalesce(sign(sum(revenue)) * (((abs(sum(revenue)) * 2000000)::HUGEINT + count(*)) // (2 * count(*)))::BIGINT
               * 0.000001, 0)::DECIMAL(16,6) AS avg_order_value,
           sum((status_key = 'returned')::INTEGER)::BIGINT AS "returns"
    FROM (SELECT sale_day, unnest(range(24)) AS sale_hour FROM (SELECT DISTINCT sale_day FROM priced)) h
    LEFT JOIN priced s ON s.sale_day = h.sale_day AND hour(s.sale_date) <= h.sale_hour
    GROUP BY h.sale_day, h.sale_hour
),
shown AS (
    SELECT *,
           (abs(avg_order_value)::DECIMAL(30,6) * 1000000)::BIGINT AS micros,
           (micros + 4999 + micros // 10000 % 2) // 10000 AS half_even_cents,
           list_transform(
               [(revenue_today * 100)::BIGINT, (profit_today * 100)::BIGINT, sign(avg_order_value) * half_even_cents],
               lambda cents: format('{}{:,}.{:02d}', if(cents < 0, '-', ''), abs(cents) // 100, abs(cents) % 100)
           ) AS amounts
    FROM figures
)
SELECT sale_day, sale_hour, orders_today, revenue_today, profit_today, avg_order_value, "returns",
       format('TODAY KPI | Orders={} | Revenue=₹{} | Profit=₹{} | AvgOrder=₹{} | Returns={}',
              orders_today, amounts[1], amounts[2], amounts[3], coalesce("returns"::VARCHAR, 'None')) AS digest
FROM shown
