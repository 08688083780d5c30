SELECT sale_id, sale_date, product_id, rep_id, s.unit_price, p.unit_price AS list_price,
       100 * (s.unit_price - p.unit_price) / nullif(p.unit_price, 0) AS deviation_pct
FROM sale_facts s JOIN products p USING (product_id)
WHERE s.unit_price NOT BETWEEN round(0.95 * p.unit_price, 2) AND round(1.05 * p.unit_price, 2)
  AND s.unit_price NOT BETWEEN round(1.05 * p.unit_price, 2) AND round(0.95 * p.unit_price, 2)
