WITH fed_facts AS (
    SELECT * FROM sale_facts
    UNION ALL BY NAME
    SELECT * EXCLUDE (looked_up, burst_id, line_no, revenue, profit) FROM accepted_lines WHERE NOT looked_up
),
calendar AS (
    SELECT DATE '2025-03-19' AS today
)
SELECT 'before' AS stage, * FROM (${view_totals})
UNION ALL (
    -- The shared relations once more, over the sales with the feed.
    WITH sale_facts AS (FROM fed_facts)
    FROM (
        ${shared_relations}
        SELECT 'appended', * FROM (${view_totals})
        UNION ALL
        SELECT 'next_day', * FROM (WITH calendar AS (SELECT DATE '2025-03-20' AS today) ${view_totals})
    )
)
