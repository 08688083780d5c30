SELECT burst_id, count(*) AS line_count, count(*) FILTER (is_bad) AS bad_lines,
       min(line_no) FILTER (is_bad) AS first_bad_line,
       count(*) FILTER (has_null) AS null_lines, count(*) FILTER (is_long) AS long_lines,
       count(*) FILTER (is_orphan) AS orphan_lines, count(*) FILTER (overflows) AS overflow_lines
FROM (SELECT *, has_null OR is_long OR is_orphan OR overflows AS is_bad FROM checked_lines WHERE NOT looked_up)
GROUP BY burst_id
HAVING bad_lines > 0
