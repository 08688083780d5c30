SELECT *, 100 * total_orders / (SELECT count(*) FROM sale_facts) AS share_pct
FROM (
    SELECT 'status' AS attribute, min(status) AS label, count(*) AS total_orders FROM priced GROUP BY status_key
    UNION ALL
    SELECT 'channel', min(channel), count(*) FROM priced GROUP BY channel_key
    UNION ALL
    SELECT 'discount', discount::VARCHAR, count(*) FROM priced GROUP BY discount
)
