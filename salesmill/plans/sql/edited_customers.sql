SELECT e.customer_id, e.customer_name, e.email, e.city, e.state, e.region, e.segment,
       coalesce(c.created_at, e.edited_at) AS created_at,
       CASE WHEN c.customer_id IS NULL THEN 'insert'
            WHEN [e.customer_name, e.email, e.city, e.state, e.region, e.segment]
                 IS DISTINCT FROM [c.customer_name, c.email, c.city, c.state, c.region, c.segment] THEN 'update'
            ELSE 'keep' END AS merge_action
FROM winning_edits e LEFT JOIN customers c ON c.customer_id = e.customer_id
UNION ALL
SELECT *, 'keep' FROM customers ANTI JOIN winning_edits USING (customer_id)
