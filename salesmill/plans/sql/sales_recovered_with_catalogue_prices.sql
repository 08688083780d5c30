SELECT burst_id, line_no,
       (SELECT coalesce(max(sale_id), 0) FROM sale_facts) + (SELECT count(*) FROM accepted_lines WHERE NOT looked_up)
           + row_number() OVER (ORDER BY burst_id, line_no) AS sale_id,
       * EXCLUDE (looked_up, burst_id, line_no)
FROM accepted_lines
WHERE looked_up AND burst_id NOT IN (SELECT burst_id FROM accepted_lines WHERE NOT looked_up)
