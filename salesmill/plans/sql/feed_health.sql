SELECT date_trunc('hour', sent_at) AS sent_hour, count(*) AS delivered_rows,
       count(DISTINCT (burst_id, line_no)) AS line_count, count(DISTINCT burst_id) AS burst_count,
       count(DISTINCT (burst_id, line_no)) FILTER (sale_date::DATE < sent_at::DATE) AS late_lines,
       max(date_diff('second', sale_date, sent_at)) AS max_delay_seconds
FROM sale_feed
GROUP BY sent_hour
