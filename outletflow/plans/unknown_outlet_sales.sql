-- Lines and totals of sales by outlet ids missing from the outlet master.
SELECT partner_id,
       count(*) AS lines,
       CAST(sum(TRY_CAST(regexp_extract(quantity_sold, '^[\x09-\x0D\x20\x{A0}]*([+-]?[0-9]+)[\x09-\x0D\x20\x{A0}]*$', 1) AS INTEGER)) AS BIGINT) AS total_quantity,
       CAST(sum(TRY_CAST(regexp_extract(total_value, '^[\x09-\x0D\x20\x{A0}]*([+-]?[0-9]+)[\x09-\x0D\x20\x{A0}]*$', 1) AS INTEGER)) AS BIGINT) AS total_value
FROM outlet_sales s
WHERE s.partner_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM outlets o WHERE o.partner_id = s.partner_id)
GROUP BY partner_id
