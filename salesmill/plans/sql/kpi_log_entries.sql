WITH fed_facts AS (
    SELECT * FROM sale_facts
    UNION ALL BY NAME
    SELECT * EXCLUDE (looked_up, burst_id, line_no, revenue, profit) FROM accepted_lines WHERE looked_up
),
figures AS (
    SELECT 'start' AS stage, * FROM (${today_kpi})
    UNION ALL
    SELECT 'final', * FROM (WITH sale_facts AS (FROM fed_facts) FROM (${shared_relations} ${today_kpi}))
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
SELECT stage, today, orders_today, revenue_today, profit_today, avg_order_value, "returns",
       format('TODAY KPI | Orders={} | Revenue=₹{} | Profit=₹{} | AvgOrder=₹{} | Returns={}',
              orders_today, amounts[1], amounts[2], amounts[3], coalesce("returns"::VARCHAR, 'None')) AS digest
FROM shown
